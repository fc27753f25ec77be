"""Jobs that tell how far scores can be trusted: calibration, intervals over patients, ensembles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.operators import metrics as M
from patchframe.operators import reliability as RL
from patchframe.plans.common import EVALUATION_PAIRS_SQL, labels, pairs, scores, write_parquet


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cancer run, the rising step function that turns its scores into honest probabilities."""
    return RL.calibrate_scores(pairs(spark, tables_dir))


def metric_intervals(spark: SparkSession, tables_dir: str, resamples: int = 1000, seed: int = 7) -> DataFrame:
    """Accuracy, precision, recall and F1 per run, each with a 95% interval over patients."""
    return RL.metric_intervals(M.evaluation_pairs(scores(spark, tables_dir), labels(spark, tables_dir), ("patient_id",)),
                               resamples, seed)


def ensemble_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the combined prediction of all models per task and image; compare each model with it."""
    scored = write_parquet(spark, pairs(spark, tables_dir), "evaluation-pairs")
    ensemble = write_parquet(spark, RL.ensemble_scores(scored), "ensemble")
    both = scored.join(ensemble.select("task", "image_name", F.col("prediction").alias("ensemble")), ["task", "image_name"])
    cells = both.groupBy("run_id", "task", "truth", "prediction", "ensemble").agg(F.count(F.lit(1)).alias("images"))
    return RL.ensemble_gain(write_parquet(spark, cells, "ensemble-cells"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above.

#: The value at a probability is the largest, over starts below it, of the smallest mean truth
#: from that start to any end above it.
CALIBRATE_SCORES_SQL = f"""
WITH counted AS (
  SELECT run_id, probabilities[1] AS p, count(*) AS n, count(*) FILTER (truth = 1) AS c
  FROM ({EVALUATION_PAIRS_SQL}) WHERE task = 'is_cancerous' GROUP BY run_id, probabilities[1]
), summed AS (
  SELECT *, sum(n) OVER up AS upto_n, sum(c) OVER up AS upto_c FROM counted WINDOW up AS (PARTITION BY run_id ORDER BY p)
), least AS (
  SELECT a.run_id, b.p, b.n, b.c,
         min((b.upto_c - a.upto_c + a.c) / (b.upto_n - a.upto_n + a.n)) OVER (PARTITION BY a.run_id, a.p ORDER BY b.p DESC) AS low
  FROM summed a JOIN summed b ON a.run_id = b.run_id AND a.p <= b.p
), fitted AS (SELECT run_id, p, n, c, max(low) AS calibrated FROM least GROUP BY run_id, p, n, c)
SELECT run_id, min(p) AS p_low, max(p) AS p_high, CAST(sum(n) AS BIGINT) AS images, CAST(sum(c) AS BIGINT) AS cancerous, calibrated
FROM fitted GROUP BY run_id, calibrated
"""

ENSEMBLE_MODELS_SQL = f"""
WITH pairs AS ({EVALUATION_PAIRS_SQL}),
means AS (
  SELECT task, image_name, round(avg(probabilities[1]), 9) AS a, round(avg(probabilities[2]), 9) AS b,
         round(avg(probabilities[3]), 9) AS c, round(avg(probabilities[4]), 9) AS d
  FROM pairs GROUP BY task, image_name
), ensemble AS (
  SELECT task, image_name, CASE WHEN b IS NULL THEN CAST(a > 0.5 AS INTEGER) WHEN a >= greatest(b, c, d) THEN 0
                                WHEN b >= greatest(c, d) THEN 1 WHEN c >= d THEN 2 ELSE 3 END AS prediction
  FROM means
), guesses AS (
  SELECT 'own' AS who, run_id, task, truth, prediction FROM pairs
  UNION ALL SELECT 'ensemble', p.run_id, p.task, p.truth, e.prediction FROM pairs p JOIN ensemble e USING (task, image_name)
), classes AS (
  SELECT DISTINCT who, run_id, task, truth AS k FROM guesses UNION SELECT DISTINCT who, run_id, task, prediction FROM guesses
  UNION SELECT DISTINCT who, run_id, task, 1 FROM guesses WHERE task = 'is_cancerous'
), per_class AS (
  SELECT who, run_id, task, k, coalesce(2 * count(*) FILTER (truth = k AND prediction = k)
         / nullif(count(*) FILTER (truth = k) + count(*) FILTER (prediction = k), 0), 0) AS f1
  FROM classes JOIN guesses USING (who, run_id, task) GROUP BY who, run_id, task, k
), f1s AS (SELECT who, run_id, avg(f1) AS f1 FROM per_class WHERE task = 'cell_type' OR k = 1 GROUP BY who, run_id),
shares AS (SELECT who, run_id, task, count(*) AS images, avg(CAST(truth = prediction AS INTEGER)) AS accuracy
           FROM guesses GROUP BY who, run_id, task)
SELECT o.run_id, o.task, o.images, o.accuracy, e.accuracy AS ensemble_accuracy, f.f1, g.f1 AS ensemble_f1
FROM shares o JOIN shares e ON e.run_id = o.run_id AND e.who = 'ensemble'
JOIN f1s f ON f.run_id = o.run_id AND f.who = 'own' JOIN f1s g ON g.run_id = o.run_id AND g.who = 'ensemble'
WHERE o.who = 'own'
"""
