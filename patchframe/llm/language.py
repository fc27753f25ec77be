"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.  A
word's probability in a language is the sum over all ways to cut it into pieces, which
the forward algorithm adds up byte by byte; a text's is the product over its words.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.llm.flat import (LOWER, SPACE, SpanCache, hash_spans, map_texts, mix, offsets_of, ranges, text_chunks,
                                 word_spans)
from patchframe.session import ship_package

#: A run of more bytes without white space is scored in parts of this length.
PART_BYTES = 4096

#: Bytes after which the sums over segmentations are scaled, so that they stay within a double.
SCALED_BYTES = 32

#: Labelled texts per language that the piece probabilities are learned from, on average.
TEXTS_PER_LANGUAGE = 3000

#: The answer for texts without a letter.
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """Languages in order, and for each piece (last: no piece) its probability in each."""

    languages: list[str]
    probabilities: np.ndarray
    vocabulary: str


def default_pieces() -> str:
    """The multilingual byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _next_key(key: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """The key of a byte string from that of all but its last byte; different strings have different keys."""
    return mix(key * np.uint64(257) + byte + np.uint64(1))


@lru_cache(maxsize=2)
def load_pieces(path: str) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each piece length, the sorted keys of the pieces, and their numbers.

    A piece may begin with a space, which stands before a word, and has no other white space.
    """
    with open(path, "rb") as file:
        pieces = {base64.b64decode(line.split()[0]).lower() for line in file if line.strip()}
    pieces = sorted({p for p in pieces if not SPACE[np.frombuffer(p[1:], np.uint8)].any()} | {bytes([b]) for b in range(256)})
    lengths, out = np.array([len(p) for p in pieces]), {}
    for length in np.unique(lengths).tolist():
        numbers = np.flatnonzero(lengths == length).astype(np.int32)
        data = np.frombuffer(b"".join(pieces[i] for i in numbers), np.uint8).reshape(-1, length)
        keys = np.zeros(len(numbers), np.uint64)
        for byte in data.T:
            keys = _next_key(keys, byte)
        order = np.argsort(keys)
        out[length] = keys[order], numbers[order]
    return out


def piece_count(pieces: dict) -> int:
    return sum(len(keys) for keys, _ in pieces.values())


def _word_parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words, very long ones cut into parts, and each text's first part."""
    starts, ends, first = word_spans(data, offsets)
    if len(starts) and int((ends - starts).max()) > PART_BYTES:
        parts = (ends - starts - 1) // PART_BYTES + 1
        before = offsets_of(parts)
        starts = np.repeat(starts, parts) + (np.arange(before[-1]) - np.repeat(before[:-1], parts)) * PART_BYTES
        ends = np.minimum(starts + PART_BYTES, np.repeat(ends, parts))
        first = before[first]
    return starts, ends, first


def _like_sized(lengths: np.ndarray) -> list[np.ndarray]:
    """Positions of the words in groups that differ in length by less than a factor of two, longest first."""
    sizes = np.frexp(lengths)[1]
    return [own[np.argsort(-lengths[own], kind="stable")] for own in (np.flatnonzero(sizes == k) for k in np.unique(sizes))]


def _matches(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pieces: dict, none: int) -> dict[int, np.ndarray]:
    """Which piece begins at each byte of each word, from the space before it on, by piece length."""
    width = int(lengths.max()) + 1
    rows = np.zeros((len(starts), width), np.uint8)
    rows[:, 0] = 0x20
    row = np.repeat(np.arange(len(starts)), lengths)
    flat = ranges(starts, lengths)
    rows[row, flat - starts[row] + 1] = data[flat]
    key, found = np.zeros(rows.shape, np.uint64), {}
    for length in range(1, min(max(pieces), width) + 1):
        key = _next_key(key[:, : width - length + 1], rows[:, length - 1:])
        if length in pieces:
            keys, numbers = pieces[length]
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            inside = np.arange(key.shape[1]) + length <= lengths[:, None] + 1
            piece = np.where(inside & (keys[at] == key), numbers[at], np.int32(none))
            if (piece != none).any():
                found[length] = piece
    return found


def word_scores(data, starts, ends, model: LanguageModel) -> np.ndarray:
    """Log-probability of each word in each language, over all its segmentations."""
    pieces, table = load_pieces(model.vocabulary), model.probabilities
    out = np.empty((len(starts), table.shape[1]))
    for own in _like_sized(ends - starts):
        lengths = (ends - starts)[own]
        found = _matches(data, starts[own], lengths, pieces, len(table) - 1)
        longest, reach = int(lengths[0]) + 1, max(found)
        total = np.zeros((longest + 1, len(own), table.shape[1]))
        scale = np.zeros((len(own), table.shape[1]))
        total[0] = 1
        for end in range(1, longest + 1):
            active = int(np.searchsorted(-lengths, -(end - 1), side="right"))  # words that reach this byte
            for length, piece in found.items():
                if length <= end:
                    total[end, :active] += total[end - length, :active] * table[piece[:active, end - length]]
            if end % SCALED_BYTES == 0:
                size = total[end, :active].copy()
                scale[:active] += np.log(size)
                total[max(end - reach, 0): end + 1, :active] /= size
        out[own] = np.log(total[lengths + 1, np.arange(len(own))]) + scale
    return out


def held_out(id_column: Column) -> Column:
    """A fixed fifth of all ids, which nothing is learned from."""
    return F.crc32(id_column.cast("string").cast("binary")) % 5 == 0


def learn_languages(docs: DataFrame, vocabulary: str | None = None,
                    texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn piece probabilities from rows with ``doc_id``, ``text`` and ``lang``.

    Takes every labelled text of a language with up to ``texts_per_language`` of them,
    and a fixed hash sample of about that many otherwise.  A piece counts wherever it
    occurs in a word.  Without any labelled text the model has no language.
    """
    spark, path = docs.sparkSession, vocabulary or default_pieces()
    ship_package(spark)
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("texts of lang"))
    draw = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = (labelled.join(F.broadcast(sizes), "lang").where(draw * F.col("texts of lang") < texts_per_language)
              .select("lang", "text"))

    def count(batches):
        pieces = load_pieces(path)
        none = piece_count(pieces)
        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, _, data, offsets in text_chunks(batch.column(1)):
                data = LOWER[data]
                starts, ends, at = _word_parts(data, offsets)
                for lang in sorted(set(names[first: first + len(at) - 1])):
                    own = np.flatnonzero([n == lang for n in names[first: first + len(at) - 1]])
                    words = ranges(at[own], at[own + 1] - at[own])
                    if not len(words):
                        continue
                    _, where, counts = np.unique(hash_spans(data, starts[words], ends[words]),
                                                 return_index=True, return_counts=True)
                    one, total = words[where], np.zeros(none + 1)
                    for like in _like_sized(ends[one] - starts[one]):
                        alike = one[like]
                        for found in _matches(data, starts[alike], (ends - starts)[alike], pieces, none).values():
                            total += np.bincount(found.ravel(), np.repeat(counts[like], found.shape[1]), minlength=none + 1)
                    seen = np.flatnonzero(total[:-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(seen)), pa.array(seen), pa.array(total[seen])], ["lang", "piece", "n"])

    counts = (sample.mapInArrow(count, "lang string, piece long, n double")
              .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow())  # at most languages x pieces rows
    languages = sorted(set(counts["lang"].to_pylist()))
    pieces = piece_count(load_pieces(path))
    table = np.full((pieces, len(languages)), 0.5)
    if languages:
        column = np.array([languages.index(x) for x in counts["lang"].to_pylist()])
        table[counts["piece"].to_numpy(), column] += counts["n"].to_numpy()
        table /= table.sum(axis=0)
    return LanguageModel(languages, np.vstack([table, np.zeros(len(languages))]), path)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """Predict the language of every whole ``text``.

    Returns the ``keep`` columns, ``lang_pred`` and ``score``, the predicted language's
    share of the text's probability.  A text that is null or has no letter is
    ``und`` with score 0, as is any text if the model has no language.  Ties go to the
    language that sorts first; repeated rows get the same answer.  Words are summed over all
    segmentations however long they are, except that runs of more than ``PART_BYTES`` bytes
    without white space are scored in parts, one after the other.
    """
    model_of = docs.sparkSession.sparkContext.broadcast(model)
    lettered = "text has letters"
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]

    def kernel():
        model = model_of.value
        count = len(model.languages)
        cache = SpanCache(1 << max(12, 20 - max(count // 4, 1).bit_length()), max(count, 1), np.float32)

        def predict(data, offsets):
            texts = len(offsets) - 1
            if not count:
                return [[UNDETERMINED] * texts, [0.0] * texts]
            data = LOWER[data]
            starts, ends, first = _word_parts(data, offsets)
            hashes = hash_spans(data, starts, ends)
            scores = cache.look_up(hashes, lambda new: word_scores(data, starts[new], ends[new], model))
            sums = np.zeros((len(starts) + 1, count))
            np.cumsum(scores, axis=0, dtype=np.float64, out=sums[1:])
            total = sums[first[1:]] - sums[first[:-1]]
            best = total.argmax(axis=1)
            share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            return [[model.languages[i] for i in best.tolist()], share]
        return predict

    source = docs.withColumn(lettered, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    found = map_texts(source, "text", [*keep, lettered], fields, kernel)
    return found.select(*keep, F.when(F.col(lettered), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col(lettered), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model learned from four fifths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), model, ["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
