"""Benchmark passages inside documents, found by Wu-Manber multi-pattern search.

Texts and test items are brought to one form: lower-cased words between single spaces.
The search looks at the last bytes of a place where the start of a test string could end.
A shift table tells how far the next such place is, so most bytes are never looked at;
where the shift is zero, a bucket names the test strings to compare byte by byte
(Wu and Manber, "A fast algorithm for multi-pattern searching", 1994).
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.llm.components import written
from patchframe.llm.flat import LOWER, hash_spans, offsets_of, ranges, text_chunks, word_spans
from patchframe.session import ship_package

#: Consecutive words of a test item that make a match.
WINDOW_WORDS = 10

#: About the most bytes of item texts searched for in one pass over the documents; bounds what is broadcast.
PASS_BYTES = 8 << 20

#: Test strings are grouped by length, so that a short one does not shorten the skips of the others.
LENGTHS = (1, 8, 24)

#: Bytes that one cursor walks through; the cursors of a chunk of text move together.
STRETCH = 512

#: Pairs of place and test string compared at once.
PAIRS = 1 << 16

#: Digits, letters and all bytes of non-ASCII characters make words.
WORD = np.zeros(256, bool)
WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_PLAIN = np.where(WORD, LOWER, 0x20).astype(np.uint8)


def spaced_words(data: np.ndarray) -> np.ndarray:
    """A space, then the lower-cased (A-Z) words of ``data`` with one space after each, then 8 zero bytes."""
    plain = _PLAIN[np.concatenate([[0x20], data, [0x20]]).astype(np.uint8)]
    space = plain == 0x20
    return np.concatenate([plain[np.r_[True, ~(space[1:] & space[:-1])]], np.zeros(8, np.uint8)])


def _eight(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from every position on, as one number each."""
    return np.ndarray(len(data) - 7, "<u8", data.data, strides=(1,))


def _first_bytes(count: np.ndarray) -> np.ndarray:
    """Masks that keep the first ``count`` (at least 1, at most 8) of 8 bytes."""
    return np.uint64(0xFFFFFFFFFFFFFFFF) >> (64 - 8 * np.minimum(count, 8)).astype(np.uint64)


class WuManber:
    """Finds strings, given as spans of ``data``, in a pass that skips what cannot match."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.data, self.lengths = data, lengths
        self.shortest = int(lengths.min())
        self.size = min(8, (self.shortest + 1) // 2)
        self.mask = _first_bytes(np.array(self.size))
        self.bits = max(12, int(32 * len(starts)).bit_length())
        blocks, furthest = _eight(data), min(self.shortest - self.size + 1, 255)
        last = starts + self.shortest - self.size  # where the block that ends a string's start begins
        self.shift = np.full(1 << self.bits, furthest, np.uint8)
        for left in range(furthest - 1, -1, -1):  # what is nearer replaces what is further
            self.shift[self._slot(blocks[last - left] & self.mask)] = left
        order = np.argsort(blocks[last] & self.mask, kind="stable")
        self.bucket, self.members, self.starts = (blocks[last] & self.mask)[order], order, starts

    def _slot(self, block: np.ndarray) -> np.ndarray:
        return (block * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where strings begin in ``text``, and which; ``text`` ends with 8 zero bytes."""
        blocks, end = _eight(text), len(text) - 8 - self.size + 1
        cursor = np.arange(self.shortest - self.size, end, STRETCH)
        stop, standing = np.minimum(cursor + STRETCH, end), [np.zeros(0, np.int64)]
        while len(cursor):
            shift = self.shift[self._slot(blocks[cursor] & self.mask)]
            standing.append(cursor[shift == 0])
            cursor = cursor + np.maximum(shift, 1)
            left = cursor < stop
            if not left.all():
                cursor, stop = cursor[left], stop[left]
        found = [np.zeros((2, 0), np.int64), *self._compare(blocks, np.concatenate(standing))]
        return tuple(np.concatenate(found, axis=1))

    def _compare(self, text: np.ndarray, cursor: np.ndarray):
        """Confirm the strings whose start could end here, a bounded number of pairs at once."""
        block = text[cursor] & self.mask
        first = np.searchsorted(self.bucket, block, "left")
        count = np.searchsorted(self.bucket, block, "right") - first
        done, own_text = offsets_of(count), _eight(self.data)
        for a in range(0, int(done[-1]), PAIRS):
            pair = np.arange(a, min(a + PAIRS, int(done[-1])))
            place = np.searchsorted(done, pair, "right") - 1
            string = self.members[first[place] + pair - done[place]]
            at, step = cursor[place] - (self.shortest - self.size), 0
            fits = at + self.lengths[string] + 8 <= len(text) + 7
            at, string = at[fits], string[fits]
            while len(at):  # eight bytes more of every pair that still agrees
                mask = _first_bytes(self.lengths[string] - step)
                same = (text[at + step] ^ own_text[self.starts[string] + step]) & mask == 0
                at, string, step = at[same], string[same], step + 8
                over = self.lengths[string] <= step
                if over.any():
                    yield np.array([at[over], string[over]])
                    at, string = at[~over], string[~over]


class PassageFinder:
    """Searches texts for every run of ``words`` words of any item (for all its words, if it has fewer)."""

    def __init__(self, items: list[tuple[str | None, str]], words: int):
        parts = [np.frombuffer(text.encode(), np.uint8) for _, text in items]
        data = np.concatenate([part for text in parts for part in (text, np.array([0x20], np.uint8))])
        _, _, first = word_spans(data, offsets_of(np.array([len(p) + 1 for p in parts])), WORD)
        data = spaced_words(data)
        space, counts = np.flatnonzero(data == 0x20), np.diff(first)
        runs = np.where(counts > 0, np.maximum(counts - words, 0) + 1, 0)
        begin = ranges(first[:-1], runs)
        item = np.repeat(np.arange(len(items)), runs)
        size = np.minimum(counts, words)[item]
        starts, ends = space[begin], space[begin + size] + 1
        _, where, string = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        self.owners = [set() for _ in where]  # items often share strings
        for s, i in zip(string.tolist(), item.tolist()):
            self.owners[s].add(items[i][0])
        self.sizes, lengths = size[where], (ends - starts)[where]
        self.groups = []
        for low, high in zip(LENGTHS, [*LENGTHS[1:], np.inf]):
            own = np.flatnonzero((lengths >= low) & (lengths < high))
            if len(own):
                self.groups.append((own, WuManber(data, starts[where[own]], lengths[own])))

    def find(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict[int, set]]:
        """Each text's first word, whether each word is in a passage, and the items found by text.

        Every text must be empty or end with a byte outside words.
        """
        _, _, first = word_spans(data, offsets, WORD)
        plain = spaced_words(data)
        space = np.flatnonzero(plain == 0x20)  # the i-th precedes word i
        marks, items = np.zeros(first[-1] + 1, np.int64), defaultdict(set)
        for own, search in self.groups:
            at, string = search.search(plain)
            begin, string = np.searchsorted(space, at), own[string]
            text, end = np.searchsorted(first, begin, "right") - 1, begin + self.sizes[string]
            inside = end <= first[np.minimum(text + 1, len(first) - 1)]  # not over the end of a text
            np.add.at(marks, begin[inside], 1)
            np.add.at(marks, end[inside], -1)
            for t, s in np.unique(np.array([text[inside], string[inside]]), axis=1).T.tolist():
                items[t] |= self.owners[s]
        return first, np.cumsum(marks)[:-1] > 0, items


FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
                      T.StructField("items", T.ArrayType(T.StringType()))])


def _search_pass(docs: DataFrame, keep: list[str], finder: PassageFinder) -> DataFrame:
    """Search for some of the items; ``hits`` and ``items`` carry on what earlier passes found."""
    shared = docs.sparkSession.sparkContext.broadcast(finder)
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField("hits", T.BinaryType())] + FOUND.fields)
    names = schema.names

    def run(batches):
        search = shared.value
        for batch in batches:
            for begin, end, data, offsets in text_chunks(batch.column("text")):
                part = batch.slice(begin, end - begin)
                first, hit, found = search.find(data, offsets)
                hits, items = part.column("hits").to_pylist(), part.column("items").to_pylist()
                sums = offsets_of(hit)
                counts = sums[first[1:]] - sums[first[:-1]]
                for text in {*found, *(i for i, h in enumerate(hits) if h)}:
                    own = hit[first[text]: first[text + 1]]
                    if hits[text]:
                        own = own | np.unpackbits(np.frombuffer(hits[text], np.uint8), count=len(own)).astype(bool)
                    hits[text], counts[text] = np.packbits(own).tobytes(), own.sum()
                    items[text] = sorted({*items[text], *found.get(text, ())} - {None})
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), pa.array(hits, pa.binary()), pa.array(np.diff(first)),
                     pa.array(counts), pa.array(items, pa.list_(pa.string()))], names=names)

    return docs.mapInArrow(run, schema)


def find_passages(docs: DataFrame, items: DataFrame, words: int = WINDOW_WORDS, pass_bytes: int = PASS_BYTES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find where documents repeat passages of test items.

    ``items`` has ``item_id`` and ``text``.  A passage is ``words`` consecutive words of an
    item, or all words of one that has fewer; words are runs of digits, letters and
    non-ASCII characters, and only A-Z are lower-cased.  Returns one row per row of
    ``docs``: the id column, ``n_words``, ``n_hit`` (words inside a passage) and ``items``,
    the ids of the items found, as sorted strings.

    Null and empty texts have no words.  Repeated rows give repeated results, an item given
    twice counts once, and one without an id marks words but is not listed.  Without items
    nothing is found.  Other columns are ignored, whatever their names.  Memory grows with
    the longest text.  Items of more than about ``pass_bytes`` are dealt into several passes,
    each of which writes the texts again, with their finds, for the next.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = items.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("item_id"), "text")
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pass_bytes + 1
    # The line end keeps the words of neighbouring texts apart.
    found = docs.select(F.col(id_column).alias("id"), F.concat(F.col(text_column).cast("string"), F.lit("\n")).alias("text"),
                        F.lit(None).cast("binary").alias("hits"), F.array().cast("array<string>").alias("items"))
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        finder = PassageFinder([tuple(r) for r in own] or [(None, "")], words)
        if k == passes - 1:
            found = _search_pass(found, ["id"], finder)
        else:
            found = written(_search_pass(found, ["id", "text"], finder), "passages")
    return found.select(F.col("id").alias(id_column), *FOUND.names)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search all documents for passages of the benchmark; found items as a digest of their ids."""
    found = find_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
