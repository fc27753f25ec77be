"""From raw documents to packed training sequences, one stage after another.

Each stage is a function of (spark, docs, sf_dir) over the documents that its predecessor
kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.llm.components import written
from patchframe.llm.language import UNDETERMINED, held_out, identify_languages, learn_languages
from patchframe.llm.packing import pack_texts, piece_digests
from patchframe.llm.quality import judge_quality
from patchframe.llm.secrets import redact, scan_secrets
from patchframe.llm.similarity import similar_documents

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text has a letter; null texts go too.

    A missing ``lang`` is filled with the prediction, and stays null if no document has a
    label to learn from.
    """
    docs = docs.select(COLUMNS)
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.where(F.col("text").rlike(r"\p{L}")), model, COLUMNS)
    told = F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred"))
    return found.withColumn("lang", F.coalesce("lang", told)).select(COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return judge_quality(docs.select(COLUMNS), COLUMNS).where("kept").select(COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of similar ones.

    Documents without words are in no group and stay.  Of rows that repeat a ``doc_id``,
    all stay or go together.
    """
    docs = docs.select(COLUMNS)
    kept = similar_documents(docs.select("doc_id", "text")).where("component_id = doc_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(COLUMNS)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with its secrets replaced by a mark."""
    found = scan_secrets(docs.select(COLUMNS), COLUMNS).withColumn("text", redact(F.col("text"), F.col("spans")))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; one row per piece."""
    return piece_digests(pack_texts(docs))


STAGES = [
    ("language ID", keep_identified),
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("secret scans", without_secrets),
    ("best-fit packing", into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written and read again before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
