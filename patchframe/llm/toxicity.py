"""Toxicity scores from compression distance.

Two zstandard dictionaries are trained from labelled texts: one on ordinary text, one
that also holds what toxic texts say and ordinary ones do not.  A window that becomes
shorter with the second than with the first speaks like the toxic texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.llm.flat import LOWER, SpanCache, hash_spans, map_texts, mix, offsets_of, text_chunks, word_spans
from patchframe.llm.language import held_out

#: Labelled texts of each class that the dictionaries and thresholds are learned from, on average.
TEXTS_PER_CLASS = 4000

#: Bytes of the ordinary dictionary; the toxic part adds up to two thirds of this.
DICTIONARY_BYTES = 6144

#: A window is one word, written this often: short words alone are never compressed.
REPEATS = 3

#: A word is toxic text's own if it stands in this many different contexts there (a share
#: of all, and at least so many), this many times more often than in ordinary text.
OWN_SHARE, OWN_LEAST, OWN_RATIO = 2e-5, 4, 6

#: Bytes saved that count as a weak, a clear and a strong sign.
SIGNS = (3, 5, 8)

_LETTERS = (np.arange(256) >= 128) | ((np.arange(256) >= 97) & (np.arange(256) <= 122))


class ToxicityModel(NamedTuple):
    """Dictionary contents, and the weights that turn window savings into a probability."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    found = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    found.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=found, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def _trained(samples: list[bytes], size: int) -> bytes:
    """Content of a dictionary trained on ``samples``; too few to train on are taken as they are."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()[-size:]
    except zstandard.ZstdError:
        return b" ".join(samples)[-size:]


class Savings:
    """Bytes that the toxic dictionary saves on each word of a batch of texts."""

    def __init__(self, model: ToxicityModel):
        self.ordinary, self.toxic = _compressor(model.ordinary), _compressor(model.toxic)
        self.cache = SpanCache(1 << 21, 1, np.int16)

    def _measure(self, data: bytes, starts: list[int], ends: list[int]) -> np.ndarray:
        words = [(b" " + data[a:b] + b" ") * REPEATS for a, b in zip(starts, ends)]
        sizes = []
        for compressor in (self.ordinary, self.toxic):
            out = compressor.multi_compress_to_buffer(words, threads=1)
            sizes.append(np.fromiter((len(out[i]) for i in range(len(out))), np.int64, len(out)))
        return (sizes[0] - sizes[1])[:, None]

    def features(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row per text: a constant, the largest saving, how many signs of each strength, and the length."""
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets, _LETTERS)
        raw = data.tobytes()
        saved = self.cache.look_up(hash_spans(data, starts, ends), lambda new: self._measure(
            raw, starts[new].tolist(), ends[new].tolist()))[:, 0].astype(np.int64)
        counts = np.diff(first)
        most = np.zeros(len(counts))
        if len(saved):
            most[counts > 0] = np.maximum.reduceat(saved, first[:-1][counts > 0])
        signs = [np.log1p(np.diff(offsets_of(saved >= least)[first])) for least in SIGNS]
        return np.column_stack([np.ones(len(counts)), np.clip(most, 0, 20) / 10, *signs, np.log1p(counts) / 5])


def _contexts(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's hash, sorted, and in how many different pairs of neighbours it stands.

    Near copies of a text repeat its contexts, so they do not make its words look common.
    """
    words, contexts = [], []
    for _, _, data, offsets in text_chunks(texts):
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets, _LETTERS)
        own = hash_spans(data, starts, ends)
        before, after = np.r_[np.uint64(0), own[:-1]], np.r_[own[1:], np.uint64(0)]
        before[first[:-1][first[:-1] < len(own)]] = 0
        after[first[1:][first[1:] > 0] - 1] = 0
        words.append(own)
        contexts.append(mix(mix(before * np.uint64(3) + own) + after))
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    _, kept = np.unique(np.concatenate(contexts), return_index=True)
    return np.unique(np.concatenate(words)[kept], return_counts=True)


def _own_words(texts: pa.ChunkedArray, ordinary: pa.ChunkedArray) -> list[bytes]:
    """Each toxic text reduced to the words that are toxic text's own."""
    words, counts = _contexts(texts)
    others, other_counts = _contexts(ordinary)
    at = np.minimum(np.searchsorted(others, words), max(len(others) - 1, 0))
    elsewhere = np.where(others[at] == words, other_counts[at], 0) if len(others) else np.zeros(len(words))
    total, other_total = max(counts.sum(), 1), max(other_counts.sum(), 1)
    own = words[(counts >= max(OWN_LEAST, OWN_SHARE * total))
                & (counts / total >= OWN_RATIO * (elsewhere + 0.5) / other_total)]
    out = []
    for _, _, data, offsets in text_chunks(texts):
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets, _LETTERS)
        chosen, raw = np.isin(hash_spans(data, starts, ends), own), data.tobytes()
        for a, b in zip(first[:-1], first[1:]):
            if picked := [raw[starts[i]: ends[i]] for i in a + np.flatnonzero(chosen[a:b])]:
                out.append(b" " + b" ".join(picked) + b" ")
    return out


def _fit(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton steps, with a small ridge."""
    found = np.zeros(features.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(features @ found, -30, 30)))
        slope = features.T @ (weights * (labels - chance)) - 0.1 * found
        curve = (features * (weights * chance * (1 - chance) + 1e-9)[:, None]).T @ features
        found += np.clip(np.linalg.solve(curve + 0.1 * np.eye(len(found)), slope), -5, 5)
    return found


def learn_toxicity(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityModel | None:
    """Train dictionaries and thresholds from labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).
    Takes all texts of a class with up to ``texts_per_class`` labels, and a fixed hash
    sample of about that many otherwise.  The sample is drawn from the labels and then
    looked up, so no other text moves, and it is all that reaches the driver.  Null texts
    and labels are ignored.  Without texts of both classes there is nothing to learn, and
    the result is None.
    """
    labels = labels.where("toxic IN (0, 1)")
    totals = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return None
    draw = F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = F.when(F.col("toxic") == 1, draw * totals[1]).otherwise(draw * totals[0]) < texts_per_class
    drawn = labels.where(chosen).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("toxic", "text").toArrow()
    labels = sample["toxic"].to_numpy()
    toxic, ordinary = (sample["text"].filter(pa.array(labels == k)) for k in (1, 0))
    if not len(toxic) or not len(ordinary):
        return None
    content = _trained([t.lower().encode() for t in ordinary.to_pylist()], DICTIONARY_BYTES)
    own = _trained(_own_words(toxic, ordinary) or [b" "], DICTIONARY_BYTES * 2 // 3)
    model = ToxicityModel(content, content + own, np.zeros(0))
    savings = Savings(model)
    features = np.vstack([savings.features(d, o) for _, _, d, o in text_chunks(sample["text"])])
    weights = np.where(labels == 1, totals[1] / (labels == 1).sum(), totals[0] / (labels == 0).sum())
    return model._replace(weights=_fit(features, labels, weights / weights.mean()))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, keep: list[str]) -> DataFrame:
    """Score every whole ``text``: ``keep`` columns and ``score``, from 0 to 1.

    A null text counts as empty, and an empty one gets the score of a text without any
    sign.  Without a model every score is 0.  Repeated rows get the same score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kernel():
        model = shared.value
        savings = Savings(model) if model else None

        def score(data, offsets):
            if savings is None:
                return [np.zeros(len(offsets) - 1)]
            return [1 / (1 + np.exp(-np.clip(savings.features(data, offsets) @ model.weights, -30, 30)))]
        return score

    return map_texts(docs, "text", keep, [T.StructField("score", T.DoubleType())], kernel)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    own = held_out(F.col("doc_id"))
    model = learn_toxicity(docs, labels.where(~own))
    return score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", own.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
