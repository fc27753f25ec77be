"""Jobs over tuning trial documents, training logs and run configs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.functions import params as PR
from patchframe.functions.draws import DEFAULT_SEED
from patchframe.operators import runs as RU
from patchframe.operators import tuning as TU
from patchframe.plans.common import table, trials


def trial_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trial's score recomputed from its observations, compared with the stored score."""
    return TU.trial_scores(trials(spark, tables_dir))


def best_trials(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """Top n completed trials of each search by score, ties by trial id."""
    return TU.best_trials(trials(spark, tables_dir), n)


def resume_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trials of each search that must run again because they never completed."""
    return TU.resume_search(table(spark, tables_dir, "trial_records"), trials(spark, tables_dir))


def search_candidates(spark: SparkSession, tables_dir: str, search_name: str | None = None,
                      k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Draw k configurations from a search's declared space (default: the first search by name)."""
    current = trials(spark, tables_dir)
    if search_name is None:
        search_name = current.agg(F.min("search_name")).first()[0] or ""
    space = TU.declared_space(current, search_name)
    return TU.search_candidates(spark, space, k, seed, tag=f"search:{search_name}")


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and epoch, the current training and validation metrics."""
    return RU.learning_curve(table(spark, tables_dir, "epoch_log"), table(spark, tables_dir, "model_runs"))


def stalled_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed or running runs with the epoch each must resume from."""
    return RU.stalled_runs(table(spark, tables_dir, "model_runs"), table(spark, tables_dir, "epoch_log"))


def normalize_model_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Config text (JSON or Python literal) as canonical JSON, with layer count and learning rate."""
    runs = table(spark, tables_dir, "model_runs").select("run_id", "params")
    js = runs.select("run_id", PR.params_json("params").alias("params_json"))
    return js.select("run_id", "params_json", PR.layer_count(F.col("params_json")).alias("layers"),
                     PR.learning_rate(F.col("params_json")).alias("learning_rate"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above with an exact answer.

#: The latest readable document per (search_name, trial_id), flattened.
CURRENT_TRIALS_SQL = r"""
WITH readable AS (
  SELECT * FROM trial_records WHERE json_valid(body) AND ltrim(body) LIKE '{%'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY search_name, trial_id
                               ORDER BY written_at DESC, body DESC) AS row_rank
  FROM readable
)
SELECT search_name, trial_id,
       body ->> '$.status' AS status,
       CAST(body ->> '$.score' AS DOUBLE) AS score,
       CAST(body ->> '$.best_step' AS INTEGER) AS best_step,
       body ->> '$.message' AS message,
       CAST(json_extract(body, '$.hyperparameters.values') AS MAP(VARCHAR, DOUBLE)) AS hp_values,
       CAST(list_max(list_transform(
           json_extract(body, '$.metrics.metrics.*.observations[*].value'),
           lambda v: json_array_length(v))) AS INTEGER) AS executions,
       written_at,
       CAST(json_extract(body, '$.metrics.metrics.val_accuracy.observations[*].value') AS DOUBLE[][])
         AS observations
FROM ranked WHERE row_rank = 1
"""

TRIAL_SCORES_SQL = f"""
WITH cur AS ({CURRENT_TRIALS_SQL}),
steps AS (SELECT search_name, trial_id, unnest(observations) AS step_values FROM cur),
cells AS (
  SELECT search_name, trial_id, unnest(step_values) AS v,
         generate_subscripts(step_values, 1) AS execution
  FROM steps
), best AS (
  SELECT search_name, trial_id, execution,
         max(v) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS b
  FROM cells GROUP BY search_name, trial_id, execution
), recomputed AS (
  SELECT search_name, trial_id, avg(b) AS score FROM best GROUP BY search_name, trial_id
)
SELECT c.search_name, c.trial_id, c.executions, r.score, c.score AS stored_score,
       CASE WHEN r.score IS NOT NULL AND c.score IS NOT NULL THEN abs(r.score - c.score) <= 1e-9 END
         AS matches
FROM cur c LEFT JOIN recomputed r USING (search_name, trial_id)
"""

BEST_TRIALS_SQL = f"""
SELECT search_name, CAST(rank AS INTEGER) AS rank, trial_id, score, hp_values FROM (
  SELECT *, row_number() OVER (PARTITION BY search_name ORDER BY score DESC, trial_id ASC) AS rank
  FROM ({CURRENT_TRIALS_SQL}) WHERE status = 'COMPLETED' AND score IS NOT NULL
) WHERE rank <= 1
"""

RESUME_SEARCH_SQL = f"""
SELECT k.search_name, k.trial_id,
       CASE WHEN upper(c.status) = 'RUNNING' THEN 'running'
            WHEN upper(c.status) = 'FAILED' THEN 'failed' ELSE 'unreadable' END AS reason
FROM (SELECT DISTINCT search_name, trial_id FROM trial_records) k
LEFT JOIN ({CURRENT_TRIALS_SQL}) c USING (search_name, trial_id)
WHERE c.status IS NULL OR c.status <> 'COMPLETED'
"""

#: The current line of every (run, epoch): latest logged_at, metric values breaking exact ties.
CURRENT_EPOCHS_SQL = """
SELECT run_id, epoch, logged_at, loss, accuracy, val_loss, val_accuracy FROM (
  SELECT *, row_number() OVER (
      PARTITION BY run_id, epoch
      ORDER BY logged_at DESC NULLS LAST, loss DESC NULLS LAST, accuracy DESC NULLS LAST,
               val_loss DESC NULLS LAST, val_accuracy DESC NULLS LAST) AS row_rank
  FROM epoch_log
) WHERE row_rank = 1
"""

LEARNING_CURVE_SQL = f"""
SELECT e.run_id, r.model_name, r.task, e.epoch, e.loss, e.accuracy, e.val_loss, e.val_accuracy
FROM ({CURRENT_EPOCHS_SQL}) e LEFT JOIN model_runs r USING (run_id)
"""

STALLED_RUNS_SQL = """
SELECT r.run_id, r.task, r.status, CAST(l.last_epoch AS INTEGER) AS last_epoch,
       CAST(coalesce(l.last_epoch + 1, 1) AS INTEGER) AS resume_from
FROM model_runs r
LEFT JOIN (SELECT run_id, max(epoch) AS last_epoch FROM epoch_log GROUP BY run_id) l USING (run_id)
WHERE r.status IN ('failed', 'running')
"""

RUN_PROGRESS_SQL = f"""
SELECT run_id, count(DISTINCT epoch) AS epochs, max(epoch) AS last_epoch,
       max(val_accuracy) FILTER (WHERE val_accuracy IS NOT NULL AND NOT isnan(val_accuracy))
         AS best_val_accuracy,
       arg_max(loss, epoch) AS last_loss, max(logged_at) AT TIME ZONE 'UTC' AS last_logged_at
FROM ({CURRENT_EPOCHS_SQL}) GROUP BY run_id
"""
