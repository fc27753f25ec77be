"""Importance resampling of documents towards a target text distribution.

Words and word pairs are counted in hashed buckets over the corpus and over the target
texts.  A document's weight is the mean log ratio of its features' buckets; adding Gumbel
noise and keeping the highest scores draws documents without replacement in proportion
to their weights.  Exact ranks come from parallel sorting by regular sampling: every
partition sorts its own run and gives regularly spaced keys, the splitters chosen among
them deal the runs into segments, each segment is sorted on its own, and the sizes of the
segments before it complete its ranks (Shi and Schaeffer, 1992).
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.llm.components import written
from patchframe.llm.decontamination import WORD
from patchframe.llm.flat import LOWER, map_texts, text_chunks, word_spans
from patchframe.session import ship_package

BUCKETS = 10_000

#: Documents with fewer words are never drawn.
LEAST_WORDS = 20

#: Rows of one sorted segment, and the most regular samples that all runs send to the driver.
SEGMENT_ROWS = 1_000_000
SAMPLES = 100_000

#: Words up to this many bytes are hashed together, longer ones one by one.
SHORT = 48


def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 by byte, and for 0 to ``SHORT`` bytes the effect of appending as many, by byte of the CRC."""
    index = np.arange(256, dtype=np.uint32)
    table = index.copy()
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    append = np.empty((SHORT + 1, 4, 256), np.uint32)
    append[0] = [index << np.uint32(8 * k) for k in range(4)]
    for size in range(1, SHORT + 1):
        append[size] = table[append[size - 1] & 0xFF] ^ (append[size - 1] >> 8)
    return table, append


_TABLE, _APPEND = _crc_tables()


def word_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every span of bytes."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    state = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    long = int(np.searchsorted(-lengths, -SHORT, "left"))
    for k in range(SHORT):  # the words longer than k come first
        n = int(np.searchsorted(-lengths, -k, "left"))
        if n == long:
            break
        own = state[long:n]
        state[long:n] = _TABLE[(own ^ data[starts[long:n] + k]) & 0xFF] ^ (own >> 8)
    out = np.empty(len(starts), np.uint32)
    out[order] = ~state
    for i, a, n in zip(order[:long].tolist(), starts.tolist(), lengths.tolist()):
        out[i] = zlib.crc32(data[a: a + n])
    return out


def joined_crcs(left: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings end to end, from their own CRCs and the length of the right one (up to ``SHORT``)."""
    return (_APPEND[sizes, 0, left & 0xFF] ^ _APPEND[sizes, 1, (left >> 8) & 0xFF]
            ^ _APPEND[sizes, 2, (left >> 16) & 0xFF] ^ _APPEND[sizes, 3, left >> 24] ^ right)


def text_features(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features of the texts, the text of each, and the number of words per text."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, WORD)
    words = np.diff(first)
    text = np.repeat(np.arange(len(words)), words)
    own, sizes = word_crcs(data, starts, ends), ends - starts
    pair = np.flatnonzero(text[1:] == text[:-1])
    one = np.ones(len(pair), np.int64)
    spaced = joined_crcs(own[pair], np.full(len(pair), zlib.crc32(b" "), np.uint32), one)
    short = sizes[pair + 1] <= SHORT
    both = joined_crcs(spaced, own[pair + 1], np.where(short, sizes[pair + 1], 0))
    for i in np.flatnonzero(~short).tolist():
        both[i] = zlib.crc32(data[starts[pair[i] + 1]: ends[pair[i] + 1]], int(spaced[i]))
    features = np.concatenate([own, both]) % np.uint32(buckets)
    return features.astype(np.int64), np.concatenate([text, text[pair]]), words


def count_features(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    ship_package(texts.sparkSession)

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                total += np.bincount(text_features(data, offsets, buckets)[0], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    counts = texts.select(F.col(text_column).cast("string")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the target's and the corpus's smoothed shares, per bucket."""
    s, t, buckets = corpus.astype(float), target.astype(float), len(corpus)
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _score_texts(docs: DataFrame, gains: np.ndarray, id_column: str, text_column: str, seed: int) -> DataFrame:
    """Per document: ``n_words``, ``n_features``, ``weight`` and ``score``."""
    def kernel():
        def weigh(data, offsets):
            features, text, words = text_features(data, offsets, len(gains))
            counts = np.bincount(text, minlength=len(words))
            sums = np.bincount(text, gains[features], len(words)).astype(np.int64)
            return [words, counts, sums // np.maximum(counts, 1)]
        return weigh

    fields = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")).cast("binary"), 256), 1, 8),
                  16, 10).cast("long")
    noise = F.floor(-1000 * F.ln(-F.ln((draw + 0.5) / 4294967296.0)))
    return map_texts(docs, text_column, [id_column], fields, kernel).withColumn("score", F.col("weight") + noise)


def _sort_keys(batch: pa.RecordBatch) -> np.ndarray:
    """Keys whose byte order is that of the ranks: highest score first, then the smallest id."""
    top = np.uint64(1 << 63)
    pair = np.empty((batch.num_rows, 2), ">u8")
    pair[:, 0] = ~(np.asarray(batch.column(0), np.int64).view(np.uint64) ^ top)
    pair[:, 1] = np.asarray(batch.column(1), np.int64).view(np.uint64) ^ top
    return pair.view("S16").ravel()


def rank_highest(rows: DataFrame, total: int, count: int, id_column: str = "doc_id") -> DataFrame:
    """Add ``rank`` (1, 2, 3...) to the ``count`` rows of highest ``score``, ties to the smaller id.

    ``total`` is the number of rows.  ``rows`` is read several times and should be a written
    table.  The driver gets at most about ``SAMPLES`` sample keys, and one count per segment.
    """
    spark = rows.sparkSession
    segments = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // SEGMENT_ROWS + 1)
    step = total // SAMPLES + 1

    def sample(batches):
        before = TaskContext.get().partitionId() * 7919 % step  # runs shorter than a step take turns
        for batch in batches:
            own = np.arange((-before) % step, batch.num_rows, step)
            before += batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(_sort_keys(batch)[own].tolist(), pa.binary())], names=["key"])

    runs = rows.select("score", F.col(id_column).alias("id")).sortWithinPartitions(F.desc("score"), "id")
    keys = np.sort(np.array([r[0].ljust(16, b"\0") for r in runs.mapInArrow(sample, "key binary").collect()], "S16"))
    splitters = keys[np.arange(1, segments) * len(keys) // segments] if len(keys) else keys

    own = rows.select("score", F.col(id_column).alias("id"), F.struct(*rows.columns).alias("row"))
    schema = T.StructType([*own.schema, T.StructField("segment", T.LongType())])

    def deal(batches):
        for batch in batches:
            segment = np.searchsorted(splitters, _sort_keys(batch), "right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment)], names=schema.names)

    dealt = own.mapInArrow(deal, schema)
    sizes = np.zeros(segments, np.int64)
    for segment, size in dealt.groupBy("segment").count().collect():
        sizes[segment] = size
    before = np.cumsum(sizes) - sizes
    # Segments behind the last rank that is asked for need no sorting.
    wanted = int(np.searchsorted(before, count, "left"))
    starts = spark.createDataFrame([(i, int(n)) for i, n in enumerate(before[:wanted])], "segment long, before long")
    place = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("score"), "id")) + F.col("before")
    ranked = dealt.where(F.col("segment") < wanted).join(F.broadcast(starts), "segment").select("row", place.alias("rank"))
    rest = dealt.where(F.col("segment") >= wanted).select("row", F.lit(None).cast("long").alias("rank"))
    return ranked.unionByName(rest).select("row.*", F.when(F.col("rank") <= count, F.col("rank")).alias("rank"))


def resample_documents(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7,
                       least_words: int = LEAST_WORDS, buckets: int = BUCKETS, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Draw ``percent`` % of the documents, those like the ``target`` texts more often.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case; features
    are all words and all pairs of neighbouring words.  Returns one row per row of ``docs``:
    the id column, ``n_features``, ``weight`` (thousandths, 0 without features), ``score``
    (weight plus noise that depends on ``seed`` and the id) and ``rank``, which is null for
    documents that are not drawn.

    Only documents of ``least_words`` words or more are drawn, and the share is of their
    number.  Null and empty texts have no words.  A document without an id has no score and
    is not drawn.  Repeated rows are weighed and ranked one by one, in any order among
    themselves.  Other columns are ignored, whatever their names.  Memory grows with the
    longest text.
    """
    gains = bucket_gains(count_features(docs, text_column, buckets), count_features(target, text_column, buckets))
    scored = written(_score_texts(docs, gains, id_column, text_column, seed), "scored-documents")
    eligible = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    total = scored.where(eligible).count()
    ranked = rank_highest(scored.where(eligible), total, percent * total // 100, id_column)
    rest = scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop("n_words")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of all documents towards the benchmark's texts; every document with its rank, if drawn."""
    return resample_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                              spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
