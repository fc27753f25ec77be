"""Byte-level BPE encoding and decoding with a public tokenizer's vocabulary.

A batch of texts is cut into pre-tokens with array operations, each distinct
pre-token is encoded once, and all new ones together go through merge rounds: in
a round every word merges its lowest-ranked pair of neighbouring symbols, found by
binary search over the sorted pair keys of the merge table.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.llm.flat import SpanCache, hash_spans, map_texts, offsets_of, packed, ranges, text_chunks
from patchframe.session import ship_package

#: Slots for remembered pre-tokens, and ids kept for them; both bound an encoder's memory.
CACHE_SLOTS = 1 << 21
CACHED_IDS = 8_000_000

OTHER, LETTER, NUMBER, WHITE = 0, 1, 2, 3
_NONE = np.iinfo(np.int64).max


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    white = {0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0x20, *range(9, 14)}
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)),
                          dtype=np.uint8, count=0x110000)
    classes[sorted(white)] = WHITE
    return classes


def pretoken_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pre-tokens start; ``first`` marks the code points that begin a segment.

    A pre-token is an English contraction ending, or a run of letters, of numbers or of
    other characters, each with one space before it if there is one, or white space.
    """
    size = len(codes)
    kind = character_classes()[codes]
    white = kind == WHITE
    before = np.empty(size, np.uint8)
    before[1:], before[0] = kind[:-1], OTHER
    after_space = np.zeros(size, bool)
    after_space[1:] = codes[:-1] == 0x20
    leads = np.zeros(size, bool)  # followed by a visible character of the same segment
    leads[:-1] = ~white[1:] & ~first[1:]
    starts = np.where(white, (before != WHITE) | leads, (kind != before) & ~after_space) | first
    for p in np.flatnonzero((codes == 0x27) & starts & leads):
        ending = codes[p + 1: p + 3]
        if chr(ending[0]) in "stmd":
            length = 2
        elif len(ending) == 2 and not first[p + 2] and chr(ending[0]) + chr(ending[1]) in ("re", "ve", "ll"):
            length = 3
        else:
            continue
        starts[p + 1] = False
        if p + length < size:
            starts[p + length] = True
    return starts


class ByteBpe:
    """Encodes and decodes batches of texts with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.special = {t["content"].encode(): t["id"] for t in spec.get("added_tokens", [])}
        self.width = max([*vocab.values(), *self.special.values()]) + 1
        characters = byte_characters()
        self.byte_ids = np.zeros(256, np.int64)
        for character, byte in characters.items():
            self.byte_ids[byte] = vocab[character]
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)[order]
        pieces = [b""] * self.width
        for token, i in vocab.items():
            pieces[i] = bytes(characters[c] for c in token)
        for token, i in self.special.items():
            pieces[i] = token
        self.piece_lengths = np.array([len(p) for p in pieces], np.int64)
        self.piece_starts = offsets_of(self.piece_lengths)[:-1]
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.cache = SpanCache(CACHE_SLOTS, 2, np.int32)
        self._forget()

    def _forget(self) -> None:
        self.cache.clear()
        self.pool, self.used = np.zeros(1 << 16, np.int32), 0

    def merge(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run merge rounds over the symbols of many words laid end to end.

        ``words`` numbers the word of each symbol, in order.  Returns the merged
        symbols and their words.
        """
        done = []
        while len(symbols):
            pair = np.full(len(symbols), _NONE)
            same = np.flatnonzero(words[1:] == words[:-1])
            keys = symbols[same] * self.width + symbols[same + 1]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found = self.keys[at] == keys
            same, at = same[found], at[found]
            pair[same] = self.ranks[at]
            begins = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
            lengths = np.diff(np.r_[begins, len(words)])
            lowest = np.repeat(np.minimum.reduceat(pair, begins), lengths)
            over = lowest == _NONE
            if over.any():
                done.append((symbols[over], words[over]))
            hit = pair[same] == lowest[same]
            same, at = same[hit], at[hit]
            if len(same) > 1:  # of overlapping pairs (x x x), every other one from the left
                opens = np.r_[True, np.diff(same) > 1]
                run = np.maximum.accumulate(np.where(opens, same, 0))
                even = (same - run) % 2 == 0
                same, at = same[even], at[even]
            symbols = symbols.copy()
            symbols[same] = self.merged[at]
            keep = ~over
            keep[same + 1] = False
            symbols, words = symbols[keep], words[keep]
        if not done:
            return symbols, words
        symbols, words = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]

    def _learn(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Encode pre-tokens given as byte spans; returns where their ids lie in the pool."""
        symbols, words = self.merge(self.byte_ids[data[ranges(starts, lengths)]],
                                    np.repeat(np.arange(len(starts)), lengths))
        counts = np.bincount(words, minlength=len(starts))
        begins, end = self.used + offsets_of(counts)[:-1], self.used + len(symbols)
        if end > len(self.pool):
            self.pool = np.r_[self.pool, np.zeros(max(end - len(self.pool), len(self.pool)), np.int32)]
        self.pool[self.used: end], self.used = symbols, end
        return np.column_stack([begins, counts])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts given as UTF-8 bytes and offsets; returns flat ids and offsets."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        raw = data.tobytes()
        codes = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        byte_at = np.r_[np.flatnonzero((data & 0xC0) != 0x80), len(data)]
        first = np.zeros(len(codes) + 1, bool)
        text_at = np.searchsorted(byte_at, offsets)
        first[text_at] = True
        specials = []
        for content, token in self.special.items():
            at = raw.find(content)
            while at >= 0:
                if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + len(content) - 1, "right"):
                    begin = int(np.searchsorted(byte_at, at))
                    end = int(np.searchsorted(byte_at, at + len(content)))
                    first[[begin, end]] = True
                    specials.append((begin, end, token))
                    at = raw.find(content, at + len(content))
                else:  # the string runs over the end of a text
                    at = raw.find(content, at + 1)
        opens = pretoken_starts(codes, first[:-1])
        for begin, end, _ in specials:
            opens[begin + 1: end] = False
        starts = np.flatnonzero(opens)
        ends = np.r_[starts[1:], len(codes)]
        hashes = hash_spans(codes, starts, ends)
        if self.used > CACHED_IDS:
            self._forget()
        begin, end = byte_at[starts], byte_at[ends]
        places = self.cache.look_up(hashes, lambda new: self._learn(data, begin[new], end[new] - begin[new]))
        source, lengths = places[:, 0].astype(np.int64), places[:, 1].astype(np.int64)
        if specials:
            which = np.searchsorted(starts, [s[0] for s in specials])
            lengths[which] = 1
        before = offsets_of(lengths)
        ids = self.pool[ranges(source, lengths)]
        if specials:
            ids[before[which]] = [s[2] for s in specials]
        return ids, before[np.searchsorted(starts, text_at)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts' UTF-8 bytes and offsets of flat ids."""
        lengths = self.piece_lengths[ids]
        return self.piece_bytes[ranges(self.piece_starts[ids], lengths)], offsets_of(lengths)[offsets]


@lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteBpe:
    """The encoder of a vocabulary file, loaded once per Python worker."""
    return ByteBpe(path)


def default_vocabulary() -> str:
    """The 50,257-token byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(docs: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Token ids of every whole text.

    Returns the id column and ``ids``, the ids as little-endian unsigned 32-bit
    integers.  A null text counts as empty and has no ids; repeated rows give repeated
    results; other columns are ignored, whatever their names.  Strings of special tokens
    in a text become those tokens.
    """
    path = vocabulary or default_vocabulary()

    def kernel():
        encoder = load_bpe(path)

        def encode(data, offsets):
            ids, at = encoder.encode(data, offsets)
            return [packed(pa.binary(), ids.astype("<u4"), at)]
        return encode

    return map_texts(docs, text_column, [id_column], [T.StructField("ids", T.BinaryType())], kernel)


def decode_ids(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``decoded``, the text that each row's ``ids`` stand for (null: empty), to the columns."""
    path = vocabulary or default_vocabulary()
    ship_package(encoded.sparkSession)
    schema = T.StructType([f for f in encoded.schema if f.name != "decoded"] + [T.StructField("decoded", T.StringType())])
    names = schema.names

    def run(batches):
        decoder = load_bpe(path)
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("ids")):
                text, at = decoder.decode(data.view("<u4"), offsets // 4)
                columns = [batch.column(name).slice(first, end - first) for name in names[:-1]]
                yield pa.RecordBatch.from_arrays([*columns, packed(pa.string(), text, at)], names=names)

    return encoded.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode all documents, decode them again, and return digests of ids and text.

    One row per document: ``n_tokens``, the SHA-256 of its ids and that of the decoded
    text, so that another tokenizer's output can be compared without moving the ids.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    out = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    return out.select("doc_id", F.expr("CAST(length(ids) / 4 AS BIGINT)").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
