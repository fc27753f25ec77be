"""Scoring and evaluation jobs over the model score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.operators import metrics as M
from patchframe.operators import reports as R
from patchframe.operators import selftrain as ST
from patchframe.plans.common import (CONFUSION_COUNTS_SQL, CURRENT_LABELS_SQL, CURRENT_SCORES_SQL,
                                     EVALUATION_PAIRS_SQL, PER_CLASS_SQL, confusion, confusion_table,
                                     labels, pairs,
                                     scores, table, write_parquet)
from patchframe.session import new_output_dir
from patchframe.sources import reports as csv_reports

REPORT_COLUMNS = ["run_id", "model_name", "task", "precision", "recall", "f1", "auc", "model_params"]


def current_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current model output per run and image, with its predicted class and confidence."""
    return scores(spark, tables_dir)


def threshold_predictions(spark: SparkSession, tables_dir: str, t: float = 0.5) -> DataFrame:
    """Cancer probabilities as 0/1 predictions, 1 only strictly above the threshold."""
    s = scores(spark, tables_dir).where(F.col("task") == "is_cancerous")
    p = F.col("probabilities")[0]
    return s.select("run_id", "image_name", p.alias("probability"), M.threshold(p, t).alias("prediction"))


def argmax_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell type predictions: position of the largest probability, the first on ties."""
    s = scores(spark, tables_dir).where(F.col("task") == "cell_type")
    return s.select("run_id", "image_name", M.argmax("probabilities").alias("prediction"),
                    F.array_max("probabilities").alias("probability"))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, images per actual and predicted class, zero cells included."""
    return M.confusion_matrix(confusion(spark, tables_dir)).select(
        "run_id", "actual", "predicted", "images")


def binary_prf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, precision, recall and F1 of the cancerous class per cancer run."""
    return M.binary_prf(confusion(spark, tables_dir))


def macro_prf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted means of per-class precision, recall and F1 per cell type run."""
    return M.macro_prf(confusion(spark, tables_dir))


def binary_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard-label AUC per cancer run: the mean of the true positive and true negative rates."""
    return M.binary_auc(confusion(spark, tables_dir))


def macro_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean one-versus-rest hard-label AUC over the four cell types per run."""
    return M.macro_auc(confusion(spark, tables_dir))


def ranking_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True ROC AUC from probabilities per run (one-versus-rest mean for cell types)."""
    return M.ranking_auc(pairs(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per run, with accuracy, macro and weighted rows."""
    return M.classification_report(confusion_table(spark, tables_dir))


def evaluate_loss_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean clipped cross-entropy and accuracy of each run's scores against the labels."""
    return M.loss_accuracy(pairs(spark, tables_dir)).select("run_id", "task", "images", "loss", "accuracy")


def report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The evaluation report over the written confusion table."""
    return R.evaluation_report(confusion_table(spark, tables_dir), table(spark, tables_dir, "model_runs"))


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return one report row per scored run."""
    return write_parquet(spark, report(spark, tables_dir), "evaluation_report").select(*REPORT_COLUMNS)


def report_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the report as CSV with a header and read it back with a declared schema."""
    path = new_output_dir(spark, "evaluation_report_csv")
    csv_reports.write_csv(report(spark, tables_dir).select(*REPORT_COLUMNS), path)
    return csv_reports.read_csv(spark, path)


def format_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report metrics as percentages rounded half-to-even to two decimals."""
    return R.format_percent(report(spark, tables_dir))


def model_metrics(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Metric rows of one run; by default the first run of the report by run id."""
    rep = report(spark, tables_dir)
    if run_id is None:
        first = rep.agg(F.min("run_id")).first()[0]
        run_id = first if first is not None else ""
    return R.model_metrics(rep, run_id)


def best_model_per_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task and metric, the run or runs with the highest value."""
    return R.best_model_per_metric(report(spark, tables_dir))


def published_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published metrics, one row per study and model with one column per metric."""
    return R.published_results(table(spark, tables_dir, "published_scores"))


def compare_with_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Own run metrics stacked with published ones, marked by origin."""
    return R.compare_with_published(report(spark, tables_dir),
                                    R.published_results(table(spark, tables_dir, "published_scores")))


def pseudo_labels(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Pseudo-labels of the extra images.

    The run is looked up first, so that the scan of the score log reads that run only.
    """
    if run_id is None:
        run_id = ST.default_labelling_run(table(spark, tables_dir, "model_runs"))
    log = table(spark, tables_dir, "score_log").where(F.col("run_id") == F.lit(run_id))
    return ST.pseudo_label(labels(spark, tables_dir), M.current_scores(log))


def pseudo_label(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Write and return the pseudo-labelled extra images."""
    return write_parquet(spark, pseudo_labels(spark, tables_dir, run_id), "pseudo_labels")


def per_patient_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and patient: scored images, correct predictions and accuracy.

    Shows whether a model's accuracy holds across patients or rests on a
    few large ones.  A hash aggregate with partial aggregation, so a patient
    holding a tenth of the images is merged from small partial counts.
    """
    paired = M.evaluation_pairs(scores(spark, tables_dir), labels(spark, tables_dir), ("patient_id",))
    return M.group_accuracy(paired, "patient_id").select(
        "run_id", "task", "patient_id", "images", "correct", "accuracy")


def calibration_bins(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Per run, how often predictions in each confidence band are right (reliability table)."""
    return M.calibration_bins(pairs(spark, tables_dir), bins).select(
        "run_id", "task", "bin", "images", "mean_confidence", "accuracy")


def combine_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return main labels stacked with the pseudo-labelled extra images."""
    combined = ST.combine_datasets(labels(spark, tables_dir), pseudo_labels(spark, tables_dir))
    return write_parquet(spark, combined, "combined_labels")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above with an exact answer.

CURRENT_SCORES_REFERENCE_SQL = CURRENT_SCORES_SQL

THRESHOLD_PREDICTIONS_SQL = f"""
SELECT run_id, image_name, probabilities[1] AS probability,
       CAST(probabilities[1] > 0.5 AS INTEGER) AS prediction
FROM ({CURRENT_SCORES_SQL}) WHERE task = 'is_cancerous'
"""

ARGMAX_PREDICTIONS_SQL = f"""
SELECT run_id, image_name,
       CAST(list_position(probabilities, list_max(probabilities)) - 1 AS INTEGER) AS prediction,
       list_max(probabilities) AS probability
FROM ({CURRENT_SCORES_SQL}) WHERE task = 'cell_type'
"""

CONFUSION_MATRIX_SQL = f"""
WITH counts AS ({CONFUSION_COUNTS_SQL}),
runs AS (
  SELECT run_id, task,
         max(CASE task WHEN 'is_cancerous' THEN 2 WHEN 'cell_type' THEN 4
                       ELSE greatest(actual, predicted) + 1 END) AS k
  FROM counts GROUP BY run_id, task
), actuals AS (
  SELECT run_id, task, k, unnest(range(k)) AS actual FROM runs
), grid AS (
  SELECT run_id, task, actual, unnest(range(k)) AS predicted FROM actuals
)
SELECT coalesce(g.run_id, c.run_id) AS run_id,
       CAST(coalesce(g.actual, c.actual) AS INTEGER) AS actual,
       CAST(coalesce(g.predicted, c.predicted) AS INTEGER) AS predicted,
       coalesce(c.images, 0) AS images
FROM grid g FULL JOIN counts c
  ON g.run_id = c.run_id AND g.task = c.task AND g.actual = c.actual AND g.predicted = c.predicted
"""

BINARY_COUNTS_SQL = f"""
SELECT run_id,
       CAST(coalesce(sum(CASE WHEN actual = 1 AND predicted = 1 THEN images END), 0) AS BIGINT) AS tp,
       CAST(coalesce(sum(CASE WHEN actual = 0 AND predicted = 1 THEN images END), 0) AS BIGINT) AS fp,
       CAST(coalesce(sum(CASE WHEN actual = 1 AND predicted <> 1 THEN images END), 0) AS BIGINT) AS fn,
       CAST(coalesce(sum(CASE WHEN actual = 0 AND predicted <> 1 THEN images END), 0) AS BIGINT) AS tn
FROM ({CONFUSION_COUNTS_SQL}) WHERE task = 'is_cancerous' GROUP BY run_id
"""

BINARY_PRF_SQL = f"""
SELECT run_id, tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM ({BINARY_COUNTS_SQL})
"""

BINARY_AUC_SQL = f"""
SELECT run_id,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS auc
FROM ({BINARY_COUNTS_SQL})
"""

MACRO_PRF_SQL = f"""
SELECT run_id, CAST(count(*) AS INTEGER) AS classes, avg(precision) AS precision,
       avg(recall) AS recall, avg(f1) AS f1
FROM ({PER_CLASS_SQL}) WHERE task = 'cell_type' GROUP BY run_id
"""

MACRO_AUC_SQL = f"""
WITH counts AS (SELECT * FROM ({CONFUSION_COUNTS_SQL}) WHERE task = 'cell_type'),
per_k AS (
  SELECT run_id, k,
         CAST(coalesce(sum(CASE WHEN actual = k AND predicted = k THEN images END), 0) AS BIGINT) AS tp,
         CAST(coalesce(sum(CASE WHEN actual <> k AND predicted = k THEN images END), 0) AS BIGINT) AS fp,
         CAST(coalesce(sum(CASE WHEN actual = k AND predicted <> k THEN images END), 0) AS BIGINT) AS fn,
         CAST(coalesce(sum(CASE WHEN actual <> k AND predicted <> k THEN images END), 0) AS BIGINT) AS tn
  FROM counts, (SELECT unnest(range(4)) AS k) GROUP BY run_id, k
), aucs AS (
  SELECT run_id,
         CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS a
  FROM per_k
)
SELECT run_id, CASE WHEN count(a) = 4 THEN avg(a) END AS auc FROM aucs GROUP BY run_id
"""

RANKING_AUC_SQL = f"""
WITH pairs AS ({EVALUATION_PAIRS_SQL}),
scored AS (
  SELECT run_id, task, k, probabilities[k + 1] AS score,
         CASE WHEN len(probabilities) = 1 THEN CAST(truth = 1 AS BIGINT)
              ELSE CAST(truth = k AS BIGINT) END AS pos
  FROM (SELECT *, unnest(range(CASE WHEN len(probabilities) = 1 THEN 1
                                    ELSE len(probabilities) END)) AS k FROM pairs)
), per_value AS (
  SELECT run_id, task, k, score, sum(pos) AS pos, sum(1 - pos) AS neg
  FROM scored WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY run_id, task, k, score
), wins AS (
  SELECT run_id, task, k, pos, neg,
         pos * coalesce(sum(neg) OVER (PARTITION BY run_id, task, k ORDER BY score
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         + pos * neg * 0.5 AS w
  FROM per_value
), per_class AS (
  SELECT run_id, task, k,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(w) / (sum(pos) * sum(neg)) END AS a
  FROM wins GROUP BY run_id, task, k
)
SELECT run_id, first(task) AS task,
       CASE WHEN count(a) = CASE WHEN first(task) = 'cell_type' THEN 4 ELSE 1 END
            THEN avg(a) END AS auc
FROM per_class GROUP BY run_id
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH per AS ({PER_CLASS_SQL}),
counts AS ({CONFUSION_COUNTS_SQL}),
totals AS (
  SELECT run_id, CAST(sum(images) AS BIGINT) AS n,
         CAST(coalesce(sum(CASE WHEN actual = predicted THEN images END), 0) AS BIGINT) AS correct
  FROM counts GROUP BY run_id
), summary AS (
  SELECT run_id, avg(precision) AS mp, avg(recall) AS mr, avg(f1) AS mf,
         sum(precision * support) / sum(support) AS wp,
         sum(recall * support) / sum(support) AS wr,
         sum(f1 * support) / sum(support) AS wf
  FROM per GROUP BY run_id
)
SELECT run_id, CAST(k AS VARCHAR) AS row_label, precision, recall, f1, support FROM per
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE correct / n END, n
FROM totals
UNION ALL
SELECT s.run_id, 'macro avg', mp, mr, mf, n FROM summary s JOIN totals USING (run_id)
UNION ALL
SELECT s.run_id, 'weighted avg', wp, wr, wf, n FROM summary s JOIN totals USING (run_id)
"""

EVALUATE_LOSS_ACCURACY_SQL = f"""
SELECT run_id, first(task) AS task, count(*) AS images,
       avg(-ln(least(greatest(
           CASE WHEN len(probabilities) = 1
                THEN CASE WHEN truth = 1 THEN probabilities[1] ELSE 1 - probabilities[1] END
                ELSE probabilities[truth + 1] END, 1e-7), 1 - 1e-7))) AS loss,
       avg(CASE WHEN prediction = truth THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({EVALUATION_PAIRS_SQL}) GROUP BY run_id
"""

EVALUATION_REPORT_SQL = f"""
WITH scored AS (
  SELECT p.run_id, p.precision, p.recall, p.f1, a.auc
  FROM ({BINARY_PRF_SQL}) p JOIN ({BINARY_AUC_SQL}) a USING (run_id)
  UNION ALL
  SELECT p.run_id, p.precision, p.recall, p.f1, a.auc
  FROM ({MACRO_PRF_SQL}) p JOIN ({MACRO_AUC_SQL}) a USING (run_id)
)
SELECT s.run_id, r.model_name, r.task, s.precision, s.recall, s.f1, s.auc, r.params AS model_params
FROM scored s JOIN model_runs r USING (run_id)
"""

FORMAT_PERCENT_SQL = f"""
SELECT run_id, round_even(precision * 100, 2) AS precision_pct, round_even(recall * 100, 2) AS recall_pct,
       round_even(f1 * 100, 2) AS f1_pct, round_even(auc * 100, 2) AS auc_pct
FROM ({EVALUATION_REPORT_SQL})
"""

#: Metric rows of the default run: the report's first run by run id.
MODEL_METRICS_SQL = f"""
WITH report AS ({EVALUATION_REPORT_SQL}),
chosen AS (SELECT * FROM report WHERE run_id = (SELECT min(run_id) FROM report))
SELECT 'precision' AS metric, precision AS value FROM chosen
UNION ALL SELECT 'recall', recall FROM chosen
UNION ALL SELECT 'f1', f1 FROM chosen
UNION ALL SELECT 'auc', auc FROM chosen
"""

BEST_MODEL_PER_METRIC_SQL = f"""
WITH report AS ({EVALUATION_REPORT_SQL}),
long AS (
  SELECT task, 'precision' AS metric, run_id, model_name, precision AS value FROM report
  UNION ALL SELECT task, 'recall', run_id, model_name, recall FROM report
  UNION ALL SELECT task, 'f1', run_id, model_name, f1 FROM report
  UNION ALL SELECT task, 'auc', run_id, model_name, auc FROM report
), ranked AS (
  SELECT *, max(value) OVER (PARTITION BY task, metric) AS best FROM long WHERE value IS NOT NULL
)
SELECT task, metric, run_id, model_name, value FROM ranked WHERE value = best
"""

PUBLISHED_RESULTS_SQL = r"""
WITH named AS (
  SELECT origin, model_name, value,
         replace(lower(regexp_replace(metric, '^\s+|\s+$', '', 'g')), '-', '_') AS m
  FROM published_scores
), canonical AS (
  SELECT origin, model_name, value, CASE WHEN m = 'f1_score' THEN 'f1' ELSE m END AS metric FROM named
)
SELECT origin, model_name,
       max(CASE WHEN metric = 'accuracy' THEN value END) AS accuracy,
       max(CASE WHEN metric = 'precision' THEN value END) AS precision,
       max(CASE WHEN metric = 'recall' THEN value END) AS recall,
       max(CASE WHEN metric = 'f1' THEN value END) AS f1,
       max(CASE WHEN metric = 'auc' THEN value END) AS auc
FROM canonical GROUP BY origin, model_name
"""

COMPARE_WITH_PUBLISHED_SQL = f"""
SELECT 'own' AS origin, run_id, model_name, CAST(NULL AS DOUBLE) AS accuracy, precision, recall, f1, auc
FROM ({EVALUATION_REPORT_SQL})
UNION ALL
SELECT origin, CAST(NULL AS VARCHAR) AS run_id, model_name, accuracy, precision, recall, f1, auc
FROM ({PUBLISHED_RESULTS_SQL})
"""

PSEUDO_LABEL_SQL = f"""
WITH chosen AS (
  SELECT arg_max(run_id, (started_at, run_id)) AS run_id FROM model_runs
  WHERE status = 'completed' AND preset = 'cnn_tuned' AND kind = 'train' AND task = 'cell_type'
)
SELECT l.image_name, l.patient_id, l.is_cancerous, s.prediction AS cell_type,
       CASE s.prediction WHEN 0 THEN 'fibroblast' WHEN 1 THEN 'inflammatory'
                         WHEN 2 THEN 'epithelial' WHEN 3 THEN 'others' END AS cell_type_name,
       list_max(s.probabilities) AS confidence
FROM ({CURRENT_LABELS_SQL}) l
JOIN ({CURRENT_SCORES_SQL}) s USING (image_name)
WHERE l.dataset = 'extra' AND s.run_id = (SELECT run_id FROM chosen)
"""

COMBINE_DATASETS_SQL = f"""
SELECT image_name, patient_id, dataset, cell_type, cell_type_name, is_cancerous,
       'annotated' AS label_source
FROM ({CURRENT_LABELS_SQL}) WHERE dataset = 'main'
UNION ALL
SELECT image_name, patient_id, 'extra', cell_type, cell_type_name, is_cancerous, 'predicted'
FROM ({PSEUDO_LABEL_SQL})
"""

LIVE_EVALUATION_SQL = f"""
SELECT run_id, count(*) AS images,
       CAST(sum(CASE WHEN prediction = truth THEN 1 ELSE 0 END) AS BIGINT) AS correct,
       avg(CASE WHEN prediction = truth THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({EVALUATION_PAIRS_SQL}) GROUP BY run_id
"""

PER_PATIENT_ACCURACY_SQL = f"""
SELECT p.run_id, p.task, l.patient_id, count(*) AS images,
       CAST(sum(CASE WHEN p.prediction = p.truth THEN 1 ELSE 0 END) AS BIGINT) AS correct,
       avg(CASE WHEN p.prediction = p.truth THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({EVALUATION_PAIRS_SQL}) p JOIN ({CURRENT_LABELS_SQL}) l USING (image_name)
GROUP BY p.run_id, p.task, l.patient_id
"""

CALIBRATION_BINS_SQL = f"""
WITH graded AS (
  SELECT run_id, task,
         CASE WHEN len(probabilities) = 1 THEN greatest(probabilities[1], 1 - probabilities[1])
              ELSE list_max(probabilities) END AS confidence,
         CASE WHEN prediction = truth THEN 1.0 ELSE 0.0 END AS right_answer
  FROM ({EVALUATION_PAIRS_SQL})
)
SELECT run_id, task, CAST(least(floor(confidence * 10), 9) AS INTEGER) AS bin, count(*) AS images,
       avg(confidence) AS mean_confidence, avg(right_answer) AS accuracy
FROM graded GROUP BY ALL
"""
