"""Shared steps of the jobs: reading inputs and writing outputs once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patchframe.operators import images as I
from patchframe.operators import labels as L
from patchframe.operators import metrics as M
from patchframe.operators import tuning as TU
from patchframe.session import new_output_dir
from patchframe.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder, read with its declared schema."""
    return read_table(spark, tables_dir, name)


def write_parquet(spark: SparkSession, df: DataFrame, name: str, partition_by=None) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    Reading back the written table cuts the lineage, so later steps never
    recompute the upstream plan, and a lost executor costs one task of reads.
    """
    path = new_output_dir(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current valid label table (lazy)."""
    return L.clean_labels(table(spark, tables_dir, "cell_labels"))[0]


def pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable images as pixel rows (lazy)."""
    return I.ingest_patches(table(spark, tables_dir, "patch_files"))[0]


def labelled_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main labels that have a decodable image, with pixels (lazy)."""
    return L.labelled_images(labels(spark, tables_dir), pixels(spark, tables_dir))


def labelled_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main labels that have a decodable image, without the pixels (lazy).

    The same rows as :func:`labelled_images`, found by a semi-join on the
    decodable names, so no pixel bytes are shuffled for jobs that only need
    names and labels (splits, samples).
    """
    names = I.decodable_names(table(spark, tables_dir, "patch_files"))
    return L.main_labels(labels(spark, tables_dir)).join(names, "image_name", "left_semi")


def scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current score per (run, image) with prediction and confidence (lazy)."""
    return M.current_scores(table(spark, tables_dir, "score_log"))


def pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current scores paired with the current labels' truth (lazy)."""
    return M.evaluation_pairs(scores(spark, tables_dir), labels(spark, tables_dir))


def confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed (run, task, actual, predicted) cells with counts (lazy)."""
    return M.confusion_counts(pairs(spark, tables_dir))


def confusion_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The confusion table computed once and written: at most 16 rows per run.

    Jobs that derive several metrics from it read the small written table,
    so the scan, dedupe and label join of the scored rows run a single time
    however many metric branches follow.
    """
    return write_parquet(spark, confusion(spark, tables_dir), "confusion")


def trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest readable trial document per (search, trial), flattened (lazy)."""
    parsed, _ = TU.parse_trials(table(spark, tables_dir, "trial_records"))
    return TU.current_trials(parsed)


# ---------------------------------------------------------------------------
# Reference SQL.  Each query below that has an exact answer also states it as
# SQL over the input tables (registered as views under their own names); the
# tests run that SQL in DuckDB and compare it with the Spark job.  These
# fragments are the shared steps, written once and embedded by name.

#: The current valid label of every image key: the cleaned label table.
CURRENT_LABELS_SQL = r"""
WITH named AS (
  SELECT *, regexp_replace(image_name, '^\s+|\s+$', '', 'g') AS trimmed_name FROM cell_labels
), keyed AS (
  SELECT *, regexp_replace(trimmed_name, '\.[^./]*$', '')
            || lower(regexp_extract(trimmed_name, '\.[^./]*$')) AS image_key
  FROM named
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY image_key
      ORDER BY received_at DESC NULLS LAST, annotated_at DESC NULLS LAST,
               image_name DESC NULLS LAST, patient_id DESC NULLS LAST, cell_type DESC NULLS LAST,
               cell_type_name DESC NULLS LAST, is_cancerous DESC NULLS LAST,
               dataset DESC NULLS LAST) AS row_rank
  FROM keyed
), current_rows AS (
  SELECT *, CASE cell_type WHEN 0 THEN 'fibroblast' WHEN 1 THEN 'inflammatory'
                           WHEN 2 THEN 'epithelial' WHEN 3 THEN 'others' END AS canonical
  FROM ranked WHERE row_rank = 1
)
SELECT image_key AS image_name, patient_id, cell_type,
       CASE WHEN dataset = 'main' THEN canonical END AS cell_type_name,
       is_cancerous, dataset, received_at AT TIME ZONE 'UTC' AS received_at
FROM current_rows
WHERE patient_id IS NOT NULL AND is_cancerous IN (0, 1)
  AND ((dataset = 'extra' AND cell_type IS NULL)
       OR (dataset = 'main' AND canonical IS NOT NULL
           AND lower(regexp_replace(cell_type_name, '^\s+|\s+$', '', 'g')) = canonical))
"""

#: One current model output per (run, image) with its prediction and confidence.
CURRENT_SCORES_SQL = r"""
SELECT run_id, image_name, task, probabilities,
       CASE WHEN len(probabilities) = 1 THEN CAST(probabilities[1] > 0.5 AS INTEGER)
            ELSE CAST(list_position(probabilities, list_max(probabilities)) - 1 AS INTEGER)
       END AS prediction,
       CASE WHEN len(probabilities) = 1 THEN greatest(probabilities[1], 1 - probabilities[1])
            ELSE list_max(probabilities) END AS confidence
FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, image_name
                               ORDER BY scored_at DESC, score_id DESC) AS row_rank
  FROM score_log WHERE probabilities IS NOT NULL
) WHERE row_rank = 1
"""

#: Current scores paired with the current label's truth for the run's task.
EVALUATION_PAIRS_SQL = f"""
SELECT * FROM (
  SELECT s.run_id, s.task, s.image_name, s.probabilities, s.prediction,
         CAST(CASE s.task WHEN 'is_cancerous' THEN l.is_cancerous
                          WHEN 'cell_type' THEN l.cell_type END AS INTEGER) AS truth
  FROM ({CURRENT_SCORES_SQL}) s JOIN ({CURRENT_LABELS_SQL}) l USING (image_name)
) WHERE truth IS NOT NULL
"""

#: Observed (run, task, actual, predicted) cells of the confusion table.
CONFUSION_COUNTS_SQL = f"""
SELECT run_id, task, truth AS actual, prediction AS predicted, count(*) AS images
FROM ({EVALUATION_PAIRS_SQL}) GROUP BY run_id, task, truth, prediction
"""

#: One-versus-rest counts and ratios per (run, class seen in truths or predictions).
PER_CLASS_SQL = f"""
WITH counts AS ({CONFUSION_COUNTS_SQL}),
classes AS (
  SELECT DISTINCT run_id, task, actual AS k FROM counts
  UNION SELECT DISTINCT run_id, task, predicted AS k FROM counts
), sums AS (
  SELECT c.run_id, c.task, c.k,
         CAST(coalesce(sum(CASE WHEN n.actual = c.k AND n.predicted = c.k THEN n.images END), 0) AS BIGINT) AS tp,
         CAST(coalesce(sum(CASE WHEN n.actual <> c.k AND n.predicted = c.k THEN n.images END), 0) AS BIGINT) AS fp,
         CAST(coalesce(sum(CASE WHEN n.actual = c.k AND n.predicted <> c.k THEN n.images END), 0) AS BIGINT) AS fn
  FROM classes c JOIN counts n ON c.run_id = n.run_id
  GROUP BY c.run_id, c.task, c.k
)
SELECT run_id, task, k, tp, fp, fn, tp + fn AS support,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM sums
"""
