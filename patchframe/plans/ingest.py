"""Ingest jobs: clean labels, decode images, parse trial documents.

Each job writes its table and its quarantine to fresh folders under the
shared folder and returns the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.operators import images as I
from patchframe.operators import labels as L
from patchframe.operators import tuning as TU
from patchframe.plans.common import CURRENT_LABELS_SQL, table, write_parquet
from patchframe.plans.tuning import CURRENT_TRIALS_SQL
from patchframe.sources import model_store

LABEL_OUT = ["image_name", "patient_id", "cell_type", "cell_type_name", "is_cancerous",
             "dataset", "received_at"]


def ingest_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean label rows to one current valid label per image; quarantine the rest."""
    good, bad = L.clean_labels(table(spark, tables_dir, "cell_labels"))
    write_parquet(spark, bad, "label_quarantine")
    return write_parquet(spark, good, "labels").select(*LABEL_OUT)


def ingest_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode PNG files to 27x27 RGB pixel rows; quarantine files that do not decode.

    Files are decoded once: the decoded rows, good and bad, are written in
    one pass partitioned by outcome, and the two tables are read back from
    their partitions.
    """
    decoded = I.decode_files(table(spark, tables_dir, "patch_files")).withColumn(
        "outcome", F.when(F.col("error").isNull(), F.lit("decoded")).otherwise(F.lit("quarantined")))
    written = write_parquet(spark, decoded, "patches", partition_by=["outcome"])
    return written.where(F.col("outcome") == "decoded").select(*I.PIXEL_COLUMNS)


def ingest_trial_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse trial documents to one current row per trial; quarantine torn documents."""
    parsed, torn = TU.parse_trials(table(spark, tables_dir, "trial_records"))
    write_parquet(spark, torn, "trial_quarantine")
    current = TU.current_trials(parsed).select(*TU.TRIAL_COLUMNS)
    return write_parquet(spark, current, "trials")


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined label keys, image files and trial documents, counted by source and reason.

    One data-quality table over the three ingest steps; each count is a
    hash aggregate of that step's quarantine.
    """
    _, labels_bad = L.clean_labels(table(spark, tables_dir, "cell_labels"))
    _, files_bad = I.ingest_patches(table(spark, tables_dir, "patch_files"))
    _, torn = TU.parse_trials(table(spark, tables_dir, "trial_records"))
    parts = [("cell_labels", labels_bad), ("patch_files", files_bad), ("trial_records", torn)]
    out = None
    for source, bad in parts:
        counted = bad.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(source).alias("source"), "reason", "rows")
        out = counted if out is None else out.unionByName(counted)
    return out


def model_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save every model's tensors to a store and load them back unchanged."""
    from patchframe.session import new_output_dir
    path = new_output_dir(spark, "model_store")
    model_store.save_models(table(spark, tables_dir, "model_tensors"), path)
    loaded = model_store.with_size(model_store.load_models(spark, path))
    return loaded.select("model_name", "tensor", "shape", "values", "size")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above with an exact answer.

INGEST_LABELS_SQL = CURRENT_LABELS_SQL

INGEST_TRIAL_RECORDS_SQL = f"""
SELECT search_name, trial_id, status, score, best_step, message, hp_values, executions,
       written_at AT TIME ZONE 'UTC' AS written_at
FROM ({CURRENT_TRIALS_SQL})
"""
