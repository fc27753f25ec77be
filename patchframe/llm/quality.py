"""Quality rules for documents: fixed limits, and robust outliers per language and source.

The outlier rule compares a document's text statistics with those of its own language
and source.  Centre and spread come from the minimum covariance determinant: the
estimate is refined on the half of each group closest to it, so junk in the group does
not widen what counts as usual.  Copies count once, and small groups lean on their language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.llm.components import written
from patchframe.llm.flat import SPACE, hash_spans, map_texts, mix, offsets_of, windows, word_spans
from patchframe.session import ship_package

#: Fewest words of a document, and largest share of words in repeated windows.
MIN_WORDS = 20
MAX_REPEATED = 0.3
REPEAT_WINDOW = 8

#: Share of each group that the estimate rests on, and how often it is refined.
CORE_SHARE = 0.5
REFINEMENTS = 3

#: Ratio of a normal distribution's covariance to that of its central half, in five dimensions.
CONSISTENCY = 1.91

#: The estimate over a whole language counts as much as this many core documents of a group.
LANGUAGE_WEIGHT = 10

#: Spread of each transformed statistic between ordinary documents of any group, added to
#: the estimate: it steadies small groups and statistics that hardly vary within a group.
FEATURES = ("symbols", "capitals", "punctuation", "echoes", "word_length")
USUAL_SPREAD = (0.05, 0.06, 0.06, 0.08, 0.12)

#: Squared Mahalanobis distance beyond which a document is an outlier.
MAX_DISTANCE = 28.0

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_PUNCTUATION = np.isin(np.arange(256), np.frombuffer(b"!\"'()+,-./:;=?@[\\]^_`{}~", np.uint8))
_CHARACTERS = (np.arange(256) & 0xC0) != 0x80  # the first byte of every character

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The columns of ``COUNTS``, then capitals, punctuation marks and words like the one before."""
    texts = len(offsets) - 1
    count = lambda table: np.diff(offsets_of(table[data])[offsets])
    starts, ends, first = word_spans(data, offsets)
    salt = mix(np.arange(1, texts + 1, dtype=np.uint64))

    breaks = np.flatnonzero(data == 0x0A)
    begins = np.unique(np.r_[offsets[:-1][np.diff(offsets) > 0], breaks + 1])
    begins = begins[begins < len(data)]
    closes = np.r_[begins[1:], len(data)]
    closes = closes - (data[closes - 1] == 0x0A) if len(begins) else begins
    worded = np.searchsorted(starts, closes) > np.searchsorted(starts, begins)
    begins, closes = begins[worded], closes[worded]
    text = np.searchsorted(offsets, begins, side="right") - 1
    _, kept = np.unique(hash_spans(data, begins, closes) ^ salt[text], return_index=True)
    repeated_lines = np.bincount(text, minlength=texts) - np.bincount(text[kept], minlength=texts)

    words = hash_spans(data, starts, ends)
    hashes, at, first_window = windows(words, first, REPEAT_WINDOW)
    hashes ^= np.repeat(salt, np.diff(first_window))
    order = np.argsort(hashes)
    twin = hashes[order][1:] == hashes[order][:-1]
    twin = at[order[np.r_[twin, False] | np.r_[False, twin]]] if len(order) else at
    cover = np.bincount(twin, minlength=len(starts) + 1) - np.bincount(
        twin + REPEAT_WINDOW, minlength=len(starts) + 1)[: len(starts) + 1]
    repeated = offsets_of(np.cumsum(cover)[: len(starts)] > 0)
    echo = offsets_of(np.r_[False, words[1:] == words[:-1]][: len(starts)])
    return [np.diff(first), count(_CHARACTERS & ~SPACE), count(_SYMBOLS), repeated_lines,
            np.diff(repeated[first]), count(_CAPITALS), count(_PUNCTUATION), np.diff(echo[first])]


def _text_stats(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, the counts as longs, and the transformed statistics as an array."""
    fields = [T.StructField(name, T.LongType()) for name in COUNTS]
    fields.append(T.StructField("features", T.ArrayType(T.DoubleType())))

    def kernel():
        def stats(data, offsets):
            words, chars, symbols, lines, repeats, capitals, marks, echoes = (
                c.astype(np.int64) for c in text_counts(data, offsets))
            share = lambda n, of: np.arcsin(np.sqrt(np.minimum((n + 0.375) / (of + 0.75), 1)))
            table = np.column_stack([share(symbols, chars), share(capitals, chars), share(marks, chars),
                                     share(echoes, words), np.log((chars + 5) / (words + 1))])
            features = pa.ListArray.from_arrays(
                pa.array(np.arange(0, table.size + 1, table.shape[1], dtype=np.int32)), pa.array(table.ravel()))
            return [words, chars, symbols, lines, repeats, features]
        return stats

    return map_texts(docs, "text", keep, fields, kernel)


def _distance() -> Column:
    """Squared Mahalanobis distance of ``features`` from ``centre`` under ``precision``."""
    size = len(FEATURES)
    apart = [F.col("features")[i] - F.col("centre")[i] for i in range(size)]
    total = F.lit(0.0)
    for i in range(size):
        for j in range(i + 1):
            total += apart[i] * apart[j] * F.col("precision")[i * size + j] * (1.0 if i == j else 2.0)
    return total


def _estimates(sums: DataFrame) -> DataFrame:
    """Centre and inverse covariance per group from counts, sums and sums of products.

    The sums of the group's language follow its own; the fewer documents a group has, the
    closer its estimate is drawn to that of the language.
    """
    size = len(FEATURES)

    def moments(columns):
        n, *sums = (c.to_numpy(zero_copy_only=False).astype(float) for c in columns)
        sums = np.column_stack(sums) / n[:, None]
        centre, products = sums[:, :size], np.empty((len(n), size, size))
        for k, (i, j) in enumerate((i, j) for i in range(size) for j in range(i + 1)):
            products[:, i, j] = products[:, j, i] = sums[:, size + k]
        return n, centre, products - centre[:, :, None] * centre[:, None, :]

    def solve(batches):
        usual = np.diag(np.square(USUAL_SPREAD))
        for batch in batches:
            half = (batch.num_columns - 1) // 2
            n, centre, scatter = moments(batch.columns[1: 1 + half])
            _, language_centre, language_scatter = moments(batch.columns[1 + half:])
            own = (n / (n + LANGUAGE_WEIGHT))[:, None]
            centre = own * centre + (1 - own) * language_centre
            scatter = own[:, :, None] * scatter + (1 - own[:, :, None]) * language_scatter
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(centre), pa.list_(pa.float64())),
                 pa.array(list(np.linalg.inv(CONSISTENCY * scatter + usual).reshape(len(n), -1)),
                          pa.list_(pa.float64()))],
                ["group", "centre", "precision"])

    return sums.mapInArrow(solve, "group string, centre array<double>, precision array<double>")


def usual_statistics(stats: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate of ``features`` per ``group`` and ``language``.

    Starts from each group's medians and the usual spread.  Every refinement takes the
    ``CORE_SHARE`` of the group closest to the estimate, whose limit is an approximate
    quantile, and estimates again from their sums, so a group of any size is handled by
    partial aggregates.  Documents with equal features count once, so a text copied often
    is not what is usual.  Returns ``group`` (languages are groups too), ``centre`` and
    ``precision``.
    """
    size = len(FEATURES)
    stats = written(stats.select(F.explode(F.array("group", "language")).alias("group"), "language", "features")
                    .distinct(), "distinct-stats")
    medians = F.array(*(F.percentile_approx(F.col("features")[i], 0.5, 1000) for i in range(size)))
    flat = np.diag(1 / np.square(USUAL_SPREAD)).ravel().tolist()
    current = written(stats.groupBy("group").agg(medians.alias("centre"))
                      .withColumn("precision", F.array(*map(F.lit, flat))), "usual")
    for _ in range(REFINEMENTS):
        near = stats.join(current, "group").withColumn("distance", _distance())
        limits = near.groupBy("group").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        core = near.join(written(limits, "limits"), "group").where("distance <= limit")
        value = [F.col("features")[i] for i in range(size)]
        sums = written(core.groupBy("group", "language").agg(
            F.count("*").alias("n"), *(F.sum(value[i]).alias(f"s{i}") for i in range(size)),
            *(F.sum(value[i] * value[j]).alias(f"p{i}_{j}") for i in range(size) for j in range(i + 1))), "sums")
        whole = sums.where("group = language").drop("group")
        whole = whole.select("language", *(F.col(c).alias(f"language {c}") for c in whole.columns[1:]))
        current = written(_estimates(sums.join(whole, "language").drop("language")), "usual")
    return current


def judge_quality(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Count each whole ``text``'s flaws and decide whether to keep the document.

    Words are runs without ASCII white space.  Returns the ``keep`` columns and
    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``
    (words inside eight-word windows that occur twice or more), ``base_failed`` (too few
    words or too many repeated ones) and ``kept``.  Documents are compared within their
    ``lang`` and ``source``, small groups also with the rest of their ``lang``; nulls there
    form groups like any other value.  The only document of a language has nothing to be
    compared with and passes this rule.  A null text has no words and fails.  Repeated rows are judged alike.
    """
    ship_package(docs.sparkSession)
    groups = {"group": F.to_json(F.array("lang", "source")), "language": F.to_json(F.array("lang"))}
    stats = written(_text_stats(docs.withColumns(groups), [*keep, *groups]), "text-stats")
    long_enough = stats.where(F.col("n_words") >= MIN_WORDS)
    usual = usual_statistics(long_enough)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > round(100 * MAX_REPEATED) * F.col("n_words"))
    judged = stats.join(usual, "group", "left").withColumn("base_failed", failed)
    return judged.select(*keep, *COUNTS, "base_failed",
                         (~F.col("base_failed") & (F.coalesce(_distance(), F.lit(0.0)) <= MAX_DISTANCE)).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the quality of all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_quality(docs, ["doc_id"])
