"""Jobs that keep the label collection in order: history, withdrawn patients, what to label next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.operators import curation as C
from patchframe.operators import reliability as RL
from patchframe.plans.common import labels, pixels, scores, table, write_parquet

HOLDINGS = ["cell_labels", "patch_files", "score_log"]


def label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which label each image had from when to when, to restore the data behind any past training."""
    return C.label_history(table(spark, tables_dir, "cell_labels"))


def withdraw_patients(spark: SparkSession, tables_dir: str, patients: list[int] | None = None) -> DataFrame:
    """Write labels, image files and scores without everything held about ``patients``; report what went.

    By default the patient with the most label rows is withdrawn.
    """
    raw = table(spark, tables_dir, "cell_labels")
    patients = C.patient_with_most_rows(raw) if patients is None else patients
    withdrawn = write_parquet(spark, C.withdrawn_images(raw, patients), "withdrawn-images")
    report = []
    for name in HOLDINGS:
        rows = table(spark, tables_dir, name)
        kept, removed = C.keep_and_withdraw(rows, withdrawn, patients)
        before, after = rows.count(), write_parquet(spark, kept, f"{name}-kept").count()
        report.append((name, before, before - after, removed.count()))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_removed long, images_removed long")


def annotation_queue(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The images that experts should label next: those on whose cell type the models are least sure."""
    cell_types = scores(spark, tables_dir).where(F.col("task") == "cell_type")
    return C.annotation_queue(labels(spark, tables_dir), pixels(spark, tables_dir), RL.ensemble_scores(cell_types), n)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above.

_KEY = r"regexp_replace({0}, '\.[^./]*$', '') || lower(regexp_extract({0}, '\.[^./]*$'))".format(
    r"regexp_replace({0}, '^\s+|\s+$', '', 'g')")

WITHDRAW_PATIENTS_SQL = f"""
WITH held AS (
  SELECT 'cell_labels' AS table_name, {_KEY.format('image_name')} AS image FROM cell_labels
  UNION ALL SELECT 'patch_files', {_KEY.format("regexp_extract(path, '[^/]*$')")} FROM patch_files
  UNION ALL SELECT 'score_log', {_KEY.format('image_name')} FROM score_log
), withdrawn AS (
  SELECT DISTINCT {_KEY.format('image_name')} AS image FROM cell_labels WHERE patient_id = (
    SELECT patient_id FROM cell_labels WHERE patient_id IS NOT NULL GROUP BY patient_id ORDER BY count(*) DESC, patient_id LIMIT 1)
)
SELECT h.table_name, count(*) AS rows_before, count(w.image) AS rows_removed, count(DISTINCT w.image) AS images_removed
FROM held h LEFT JOIN withdrawn w USING (image) GROUP BY h.table_name
"""
