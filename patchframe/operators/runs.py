"""Training logs: learning curves, progress and stalled runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = ["loss", "accuracy", "val_loss", "val_accuracy"]

#: Order deciding which log line of a (run, epoch) is current; later wins.
#: The metric values only break exact ties, so the choice never depends on row order.
LOG_ORDER = ["logged_at", *METRIC_COLUMNS]


def current_epochs(epoch_log: DataFrame) -> DataFrame:
    """One line per (run_id, epoch): the latest logged_at; resumed runs overwrite earlier values."""
    latest = epoch_log.groupBy("run_id", "epoch").agg(F.max(F.struct(*LOG_ORDER)).alias("r"))
    return latest.select("run_id", "epoch", *[F.col(f"r.{c}").alias(c) for c in LOG_ORDER])


def learning_curve(epoch_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and epoch the current metrics, with model name and task (NULL for unknown runs)."""
    cur = current_epochs(epoch_log)
    return cur.join(runs.select("run_id", "model_name", "task"), "run_id", "left").select(
        "run_id", "model_name", "task", "epoch", *METRIC_COLUMNS)


def run_progress(current: DataFrame) -> DataFrame:
    """Per run: epochs logged, last epoch, best validation accuracy, last loss, last log time."""
    valid_acc = F.when(~F.isnan("val_accuracy"), F.col("val_accuracy"))
    return current.groupBy("run_id").agg(
        F.count_distinct("epoch").alias("epochs"),
        F.max("epoch").alias("last_epoch"),
        F.max(valid_acc).alias("best_val_accuracy"),
        F.max_by("loss", "epoch").alias("last_loss"),
        F.max("logged_at").alias("last_logged_at"),
    )


def stalled_runs(runs: DataFrame, epoch_log: DataFrame) -> DataFrame:
    """Failed or running runs with their last logged epoch and the epoch to resume from."""
    last = epoch_log.groupBy("run_id").agg(F.max("epoch").alias("last_epoch"))
    open_runs = runs.where(F.col("status").isin("failed", "running")).select("run_id", "task", "status")
    return open_runs.join(last, "run_id", "left").select(
        "run_id", "task", "status", F.col("last_epoch").cast("int"),
        F.coalesce(F.col("last_epoch") + 1, F.lit(1)).cast("int").alias("resume_from"))
