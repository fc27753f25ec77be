"""Review jobs: compare runs, choose thresholds, find labels to check and models to retrain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patchframe.operators import metrics as M
from patchframe.operators import review as RV
from patchframe.plans.common import CURRENT_LABELS_SQL, EVALUATION_PAIRS_SQL, labels, pairs, scores, table


def run_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task and two runs, images on which both, only one or neither is right."""
    return RV.run_comparison(pairs(spark, tables_dir))


def recall_thresholds(spark: SparkSession, tables_dir: str, recall: float = 0.95) -> DataFrame:
    """Per cancer run, the decision threshold that reaches a wanted recall, and its precision."""
    return RV.recall_thresholds(pairs(spark, tables_dir), recall)


def suspect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled images whose label most runs contradict in the same way."""
    return RV.suspect_labels(M.evaluation_pairs(scores(spark, tables_dir), labels(spark, tables_dir), ("patient_id",)))


def labels_changed_since_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per completed run, how many labels were corrected, withdrawn or added since it started."""
    return RV.labels_changed_since_run(table(spark, tables_dir, "cell_labels"), table(spark, tables_dir, "model_runs"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above.

RUN_COMPARISON_SQL = f"""
WITH graded AS (SELECT run_id, task, image_name, coalesce(prediction = truth, false) AS hit
                FROM ({EVALUATION_PAIRS_SQL}))
SELECT a.task, a.run_id AS run_a, b.run_id AS run_b, count(*) AS images,
       count(*) FILTER (a.hit AND b.hit) AS both_right, count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
       count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right, count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong
FROM graded a JOIN graded b ON a.task = b.task AND a.image_name = b.image_name AND a.run_id < b.run_id
GROUP BY a.task, a.run_id, b.run_id
"""

RECALL_THRESHOLDS_SQL = f"""
WITH scored AS (SELECT run_id, probabilities[1] AS p, truth FROM ({EVALUATION_PAIRS_SQL}) WHERE task = 'is_cancerous'),
per_value AS (
  SELECT run_id, p, sum(count(*)) OVER down AS flagged, sum(count(*) FILTER (truth = 1)) OVER down AS found,
         sum(count(*) FILTER (truth = 1)) OVER (PARTITION BY run_id) AS cancerous
  FROM scored GROUP BY run_id, p WINDOW down AS (PARTITION BY run_id ORDER BY p DESC)
)
SELECT run_id, p AS threshold, CAST(cancerous AS BIGINT) AS cancerous, CAST(flagged AS BIGINT) AS flagged,
       CAST(found AS BIGINT) AS found, found / cancerous AS recall, found / flagged AS precision
FROM per_value WHERE cancerous > 0 AND found / cancerous >= 0.95
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY p DESC) = 1
"""

SUSPECT_LABELS_SQL = f"""
WITH votes AS (
  SELECT task, image_name, truth AS label, prediction AS suggested, count(*) AS votes,
         CAST(sum(count(*)) OVER (PARTITION BY task, image_name) AS BIGINT) AS runs
  FROM ({EVALUATION_PAIRS_SQL}) GROUP BY task, image_name, truth, prediction
)
SELECT v.task, v.image_name, l.patient_id, v.label, v.suggested, v.votes, v.runs
FROM votes v JOIN ({CURRENT_LABELS_SQL}) l USING (image_name)
WHERE v.votes >= 2 AND 2 * v.votes > v.runs AND v.suggested <> v.label
"""
