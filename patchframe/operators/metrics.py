"""Scores, predictions and evaluation metrics.

Model outputs are reduced to one current score per (run, image), paired
with the current labels, and then counted once into a confusion table of
(run, actual, predicted, images).  Every metric except the ranking AUC is
arithmetic on that table, which has at most 16 rows per run however many
images were scored, so the scan and the one shuffle of scored rows happen
once per report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TASK_CLASSES = {"is_cancerous": 2, "cell_type": 4}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def threshold(p: Column | str, t: float = 0.5) -> Column:
    """1 when the probability is strictly above ``t``, else 0."""
    return (_c(p) > F.lit(t)).cast("int")


def argmax(values: Column | str) -> Column:
    """Zero-based position of the largest value, the first on ties."""
    values = _c(values)
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def predict(probabilities: Column | str, t: float = 0.5) -> Column:
    """One probability: threshold; several: argmax."""
    p = _c(probabilities)
    return F.when(F.size(p) == 1, threshold(p[0], t)).otherwise(argmax(p))


def confidence(probabilities: Column | str) -> Column:
    """max(p, 1 - p) for one probability, the largest value for several."""
    p = _c(probabilities)
    return F.when(F.size(p) == 1, F.greatest(p[0], 1 - p[0])).otherwise(F.array_max(p))


def binarize(label: Column | str, classes: int = 4) -> Column:
    """One-versus-rest indicators: 1 at the label's position, 0 elsewhere."""
    label = _c(label)
    return F.transform(F.sequence(F.lit(0), F.lit(classes - 1)), lambda k: (k == label).cast("int"))


def one_hot(label: Column | str, classes: Column) -> Column:
    """1.0 at the label's position in ``classes`` (an array column), 0.0 elsewhere."""
    label = _c(label)
    return F.transform(classes, lambda k: F.when(k == label, 1.0).otherwise(0.0))


def current_scores(score_log: DataFrame, t: float = 0.5) -> DataFrame:
    """One current output per (run, image): the latest scored_at, then the largest score_id.

    Rows without probabilities are ignored.  A hash aggregate with partial
    aggregation, so retried rows collapse before the shuffle.
    """
    latest = score_log.where(F.col("probabilities").isNotNull()).groupBy("run_id", "image_name").agg(
        F.max(F.struct("scored_at", "score_id", "task", "probabilities")).alias("r"))
    return latest.select(
        "run_id", "image_name", F.col("r.task").alias("task"),
        F.col("r.probabilities").alias("probabilities"),
        predict("r.probabilities", t).alias("prediction"),
        confidence("r.probabilities").alias("confidence"),
    )


def evaluation_pairs(scores: DataFrame, labels: DataFrame, keep: tuple = ()) -> DataFrame:
    """Current scores joined to labels; ``truth`` by task; unlabelled or NULL truths dropped.

    ``keep`` names further label columns to carry along (for example ``patient_id``).
    """
    truth = (F.when(F.col("task") == "is_cancerous", F.col("is_cancerous"))
             .when(F.col("task") == "cell_type", F.col("cell_type")))
    joined = scores.join(labels.select("image_name", "is_cancerous", "cell_type", *keep), "image_name")
    return joined.withColumn("truth", truth.cast("int")).where(F.col("truth").isNotNull()).select(
        "run_id", "task", "image_name", "probabilities", "prediction", "truth", *keep)


def group_accuracy(pairs: DataFrame, group: str) -> DataFrame:
    """Images, correct predictions and accuracy per (run, task, group value)."""
    right = (F.col("prediction") == F.col("truth")).cast("long")
    return pairs.groupBy("run_id", "task", group).agg(
        F.count(F.lit(1)).alias("images"), F.sum(right).alias("correct"),
        F.avg(right.cast("double")).alias("accuracy"))


def calibration_bins(pairs: DataFrame, bins: int = 10) -> DataFrame:
    """Reliability table: per run and confidence bin, images, mean confidence and accuracy.

    Confidence is the probability of the predicted class; bin ``b`` covers
    ``[b / bins, (b + 1) / bins)``, the top bin including 1.
    """
    conf = confidence("probabilities")
    binned = pairs.select("run_id", "task", conf.alias("confidence"),
                          F.least(F.floor(conf * bins), F.lit(bins - 1)).cast("int").alias("bin"),
                          (F.col("prediction") == F.col("truth")).cast("double").alias("right"))
    return binned.groupBy("run_id", "task", "bin").agg(
        F.count(F.lit(1)).alias("images"), F.avg("confidence").alias("mean_confidence"),
        F.avg("right").alias("accuracy"))


def confusion_counts(pairs: DataFrame) -> DataFrame:
    """Observed (run, task, actual, predicted) cells with their counts."""
    return pairs.groupBy("run_id", "task", F.col("truth").alias("actual"),
                         F.col("prediction").alias("predicted")).agg(F.count("*").alias("images"))


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Every (actual, predicted) class cell per run, zero cells included.

    Classes are 0-1 or 0-3 by task; a cell outside that grid that was
    observed is kept as well.
    """
    ncls = F.when(F.col("task") == "is_cancerous", 2).when(F.col("task") == "cell_type", 4) \
        .otherwise(F.greatest(F.col("actual"), F.col("predicted")) + 1)
    runs = counts.groupBy("run_id", "task").agg(F.max(ncls).alias("k"))
    classes = F.sequence(F.lit(0), F.col("k") - 1)
    grid = runs.select("run_id", "task", F.explode(classes).alias("actual"), "k").select(
        "run_id", "task", "actual", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("predicted"))
    full = grid.join(counts, ["run_id", "task", "actual", "predicted"], "full")
    return full.select("run_id", "task", F.col("actual").cast("int"), F.col("predicted").cast("int"),
                       F.coalesce("images", F.lit(0)).cast("long").alias("images"))


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def binary_counts(counts: DataFrame) -> DataFrame:
    """tp, fp, fn, tn per binary run, class 1 positive."""
    a, p, n = F.col("actual"), F.col("predicted"), F.col("images")

    def cnt(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")
    return counts.where(F.col("task") == "is_cancerous").groupBy("run_id").agg(
        cnt((a == 1) & (p == 1)).alias("tp"), cnt((a == 0) & (p == 1)).alias("fp"),
        cnt((a == 1) & (p != 1)).alias("fn"), cnt((a == 0) & (p != 1)).alias("tn"))


def binary_prf(counts: DataFrame) -> DataFrame:
    """Precision, recall and F1 of class 1; a zero denominator gives 0."""
    b = binary_counts(counts)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return b.select("run_id", "tp", "fp", "fn", "tn",
                    _ratio(tp, tp + fp).alias("precision"),
                    _ratio(tp, tp + fn).alias("recall"),
                    _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def _hard_auc(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """(TPR + TNR) / 2: the area under the ROC curve of hard 0/1 predictions.

    This is balanced accuracy, not a ranking measure; NULL when the truths
    hold only one class.
    """
    pos, neg = tp + fn, tn + fp
    return F.when((pos > 0) & (neg > 0), (tp / pos + tn / neg) / 2)


def binary_auc(counts: DataFrame) -> DataFrame:
    b = binary_counts(counts)
    return b.select("run_id", _hard_auc(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")).alias("auc"))


def per_class_counts(counts: DataFrame) -> DataFrame:
    """One-versus-rest tp, fp, fn and support per (run, class seen in truths or predictions)."""
    roles = F.when(F.col("actual") == F.col("predicted"), F.array(
        F.struct(F.col("actual").alias("k"), F.col("images").alias("tp"), F.lit(0).cast("long").alias("fp"),
                 F.lit(0).cast("long").alias("fn")))).otherwise(F.array(
        F.struct(F.col("predicted").alias("k"), F.lit(0).cast("long").alias("tp"), F.col("images").alias("fp"),
                 F.lit(0).cast("long").alias("fn")),
        F.struct(F.col("actual").alias("k"), F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"),
                 F.col("images").alias("fn"))))
    seen = counts.where(F.col("images") > 0)
    exploded = seen.select("run_id", "task", F.explode(roles).alias("r")).select("run_id", "task", "r.*")
    per = exploded.groupBy("run_id", "task", "k").agg(
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return per.select("run_id", "task", F.col("k").cast("int").alias("k"), "tp", "fp", "fn",
                      (tp + fn).alias("support"),
                      _ratio(tp, tp + fp).alias("precision"),
                      _ratio(tp, tp + fn).alias("recall"),
                      _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def macro_prf(counts: DataFrame, task: str = "cell_type") -> DataFrame:
    """Plain means of per-class precision, recall and F1 over the classes seen."""
    per = per_class_counts(counts.where(F.col("task") == task))
    return per.groupBy("run_id").agg(
        F.count("*").cast("int").alias("classes"),
        F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"))


def macro_auc(counts: DataFrame, task: str = "cell_type", classes: int = 4) -> DataFrame:
    """Mean over classes 0..k-1 of the hard one-versus-rest AUC; NULL if any is undefined."""
    c = counts.where(F.col("task") == task)
    ks = F.explode(F.sequence(F.lit(0), F.lit(classes - 1))).alias("k")
    per_k = c.select("run_id", "actual", "predicted", "images", ks)
    a = F.col("actual") == F.col("k")
    p = F.col("predicted") == F.col("k")
    n = F.col("images")

    def cnt(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0))
    sums = per_k.groupBy("run_id", "k").agg(
        cnt(a & p).alias("tp"), cnt(~a & p).alias("fp"), cnt(a & ~p).alias("fn"), cnt(~a & ~p).alias("tn"))
    aucs = sums.select("run_id", _hard_auc(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")).alias("a"))
    return aucs.groupBy("run_id").agg(
        F.when(F.count("a") == classes, F.avg("a")).alias("auc"))


def classification_report(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted rows."""
    per = per_class_counts(counts)
    classes = per.select("run_id", F.col("k").cast("string").alias("row_label"),
                         "precision", "recall", "f1", F.col("support").cast("long"))
    totals = counts.groupBy("run_id").agg(
        F.sum("images").cast("long").alias("n"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("images"))).alias("correct"))
    summary = per.groupBy("run_id").agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
    ).join(totals, "run_id")
    rows = F.array(
        F.struct(F.lit("accuracy").alias("row_label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"),
                 _ratio(F.coalesce("correct", F.lit(0)), F.col("n")).alias("f1")),
        F.struct(F.lit("macro avg").alias("row_label"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1")),
        F.struct(F.lit("weighted avg").alias("row_label"), F.col("wp").alias("precision"),
                 F.col("wr").alias("recall"), F.col("wf").alias("f1")),
    )
    summaries = summary.select("run_id", "n", F.explode(rows).alias("r")).select(
        "run_id", "r.row_label", "r.precision", "r.recall", "r.f1", F.col("n").alias("support"))
    return classes.unionByName(summaries)


def p_true(probabilities: Column | str, truth: Column | str) -> Column:
    """Probability given to the true class."""
    p, t = _c(probabilities), _c(truth)
    return F.when(F.size(p) == 1, F.when(t == 1, p[0]).otherwise(1 - p[0])).otherwise(
        F.try_element_at(p, (t + 1).cast("int")))


def loss_accuracy(pairs: DataFrame, eps: float = 1e-7) -> DataFrame:
    """Mean cross-entropy (probabilities clipped to [eps, 1 - eps]) and accuracy per run."""
    pt = F.least(F.greatest(p_true("probabilities", "truth"), F.lit(eps)), F.lit(1 - eps))
    return pairs.groupBy("run_id").agg(
        F.first("task").alias("task"),
        F.count("*").alias("images"),
        F.avg(-F.ln(pt)).alias("loss"),
        F.avg((F.col("prediction") == F.col("truth")).cast("double")).alias("accuracy"),
        F.sum((F.col("prediction") == F.col("truth")).cast("long")).alias("correct"),
    )


def score_bucket(p: Column | str) -> Column:
    """Bucket number of a probability, rising with it: the whole part of 64 times its log-odds.

    Buckets narrow towards 0 and 1, where the scores of a confident model lie.
    """
    p = _c(p)
    return (F.when(p <= 0, F.lit(-50_000)).when(p >= 1, F.lit(50_000))
            .otherwise(F.floor(F.ln(p / (1 - p)) * 64)).cast("int"))


def ranking_auc(pairs: DataFrame) -> DataFrame:
    """Exact ROC AUC from probabilities: P(score of a positive > score of a negative), ties 1/2.

    Scores are first counted per distinct value (a hash aggregate, so a run
    holding most rows collapses map-side).  The count of negatives below each
    value is then a prefix sum computed in two levels: over log-odds
    buckets per (run, class), and within each bucket.  No run is ever sorted
    in one task.  Cell type runs average the one-versus-rest AUC of classes
    0-3 and are NULL if any class is absent or fills all truths.
    """
    k_col = F.explode(F.sequence(F.lit(0), F.when(F.size("probabilities") == 1, 0)
                                 .otherwise(F.size("probabilities") - 1))).alias("k")
    exploded = pairs.select("run_id", "task", "probabilities", "truth", k_col)
    single = F.size("probabilities") == 1
    scored = exploded.select(
        "run_id", "task", "k",
        F.col("probabilities")[F.col("k")].alias("score"),
        F.when(single, F.col("truth") == 1).otherwise(F.col("truth") == F.col("k")).cast("long").alias("pos"),
    ).where(~F.isnan("score") & F.col("score").isNotNull())
    groups = ["run_id", "task", "k"]
    per_value = scored.groupBy(*groups, "score").agg(
        F.sum("pos").alias("pos"), F.sum(1 - F.col("pos")).alias("neg"))
    per_value = per_value.withColumn("b", score_bucket("score"))
    below_bucket = per_value.groupBy(*groups, "b").agg(F.sum("neg").alias("bneg")).select(
        *groups, "b", F.coalesce(F.sum("bneg").over(
            Window.partitionBy(*groups).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("neg_before"))
    inner = Window.partitionBy(*groups, "b").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    contrib = per_value.join(below_bucket, [*groups, "b"]).select(
        *groups, "pos", "neg",
        (F.col("pos").cast("double") * (F.col("neg_before") + F.coalesce(F.sum("neg").over(inner), F.lit(0)))
         + F.col("pos").cast("double") * F.col("neg") * 0.5).alias("wins"))
    per_class = contrib.groupBy(*groups).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum("wins").alias("W"))
    auc_k = per_class.select(*groups, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                             F.col("W") / (F.col("P").cast("double") * F.col("N"))).alias("a"))
    need = F.when(F.first("task") == "cell_type", 4).otherwise(1)
    return auc_k.groupBy("run_id").agg(
        F.first("task").alias("task"),
        F.when(F.count("a") == need, F.avg("a")).alias("auc"))
