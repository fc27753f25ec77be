"""Streaming jobs: label upserts, live evaluation, training progress and patient screening.

Each job streams one table from a folder of tables.  The first three keep the
latest row per key in a changelog (see :mod:`patchframe.streaming.latest`).
All return the table derived from it once the available input is processed.  Passing the same
``state_dir`` again resumes from the checkpoint: batches already committed
are not applied again, and new input files are picked up.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.functions.keys import CELL_TYPE_NAMES, image_key
from patchframe.operators import images as I
from patchframe.operators import labels as L
from patchframe.operators import metrics as M
from patchframe.operators import runs as RU
from patchframe.operators import train as TR
from patchframe.plans.common import CURRENT_LABELS_SQL
from patchframe.plans.common import labels as current_labels
from patchframe.plans.common import write_parquet
from patchframe.plans.evaluation import LIVE_EVALUATION_SQL
from patchframe.plans.modeling import load_dense_models
from patchframe.plans.tuning import RUN_PROGRESS_SQL
from patchframe.session import new_output_dir
from patchframe.sources import tables
from patchframe.streaming.latest import compact, complete_attempts, read_latest, run_latest_stream

LABEL_KEYS = ["image_key"]
LABEL_ORDER = ["received_at", "annotated_at"]
LABEL_VALUES = [c for c in L.CURRENT_ORDER if c not in LABEL_ORDER]

SCORE_KEYS = ["run_id", "image_name"]
SCORE_ORDER = ["scored_at", "score_id"]
SCORE_VALUES = ["task", "probabilities"]

EPOCH_KEYS = ["run_id", "epoch"]

#: Micro-batches after which a stream's changelog gets a snapshot, so reads
#: stay bounded by one snapshot plus at most this many batch folders.
COMPACT_EVERY = 20

#: Most input files of one micro-batch.
FILES_PER_BATCH = 1000


def _dirs(spark: SparkSession, name: str, state_dir: str | None) -> tuple[str, str]:
    base = state_dir or new_output_dir(spark, name)
    return f"{base}/changelog", f"{base}/checkpoint"


def label_stream_tables(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                        max_files_per_trigger: int = FILES_PER_BATCH, compact_every: int = COMPACT_EVERY
                        ) -> tuple[DataFrame, DataFrame]:
    """Run the label upsert stream; return (current label table, quarantine)."""
    changelog, checkpoint = _dirs(spark, "label_stream", state_dir)
    stream = tables.read_stream(spark, tables_dir, "cell_labels", max_files_per_trigger)
    stream = stream.withColumn("image_key", image_key("image_name"))
    run_latest_stream(stream, LABEL_KEYS, LABEL_ORDER, LABEL_VALUES, changelog, checkpoint)
    schema = stream.schema
    compact(spark, changelog, schema, LABEL_KEYS, LABEL_ORDER, LABEL_VALUES, compact_every)
    current = read_latest(spark, changelog, schema, LABEL_KEYS, LABEL_ORDER, LABEL_VALUES)
    return L.validate_current(current)


def upsert_labels_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                         compact_every: int = COMPACT_EVERY) -> DataFrame:
    """The label table kept current by a stream of label rows and corrections.

    Keys whose current row is invalid are written to a quarantine table with
    their reason; the returned label table holds the valid keys.
    """
    current, quarantine = label_stream_tables(spark, tables_dir, state_dir, compact_every=compact_every)
    write_parquet(spark, quarantine, "label_stream_quarantine")
    return current


def current_scores_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                          max_files_per_trigger: int = FILES_PER_BATCH, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Run the score stream; return the current score per (run, image) with predictions."""
    changelog, checkpoint = _dirs(spark, "score_stream", state_dir)
    stream = tables.read_stream(spark, tables_dir, "score_log", max_files_per_trigger).where(
        F.col("probabilities").isNotNull())
    run_latest_stream(stream, SCORE_KEYS, SCORE_ORDER, SCORE_VALUES, changelog, checkpoint)
    compact(spark, changelog, stream.schema, SCORE_KEYS, SCORE_ORDER, SCORE_VALUES, compact_every)
    latest = read_latest(spark, changelog, stream.schema, SCORE_KEYS, SCORE_ORDER, SCORE_VALUES)
    return latest.select(*SCORE_KEYS, "task", "probabilities",
                         M.predict("probabilities").alias("prediction"))


def live_evaluation(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-run images, correct predictions and accuracy over the streamed scores."""
    scores = current_scores_stream(spark, tables_dir, state_dir)
    pairs = M.evaluation_pairs(scores, current_labels(spark, tables_dir))
    return pairs.groupBy("run_id").agg(
        F.count("*").alias("images"),
        F.sum((F.col("prediction") == F.col("truth")).cast("long")).alias("correct"),
    ).select("run_id", "images", "correct", (F.col("correct") / F.col("images")).alias("accuracy"))


def run_progress(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                 max_files_per_trigger: int = FILES_PER_BATCH, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Per-run training progress kept current by a stream of epoch log lines."""
    changelog, checkpoint = _dirs(spark, "epoch_stream", state_dir)
    stream = tables.read_stream(spark, tables_dir, "epoch_log", max_files_per_trigger)
    run_latest_stream(stream, EPOCH_KEYS, RU.LOG_ORDER, [], changelog, checkpoint)
    compact(spark, changelog, stream.schema, EPOCH_KEYS, RU.LOG_ORDER, [], compact_every)
    current = read_latest(spark, changelog, stream.schema, EPOCH_KEYS, RU.LOG_ORDER, [])
    return RU.run_progress(current)


SCREENING_MODELS = ["dense_is_cancerous", "dense_cell_type"]

SCREENING = T.StructType([
    T.StructField("patient_id", T.LongType()), T.StructField("images", T.LongType()),
    T.StructField("cancerous", T.LongType()), T.StructField("sum_probability", T.DoubleType()),
    T.StructField("max_probability", T.DoubleType()), *[T.StructField(n, T.LongType()) for n in CELL_TYPE_NAMES]])


def screen_patients_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                           max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Score image files as they arrive; per patient, count cancerous cells and cell types.

    Each micro-batch is decoded once, good files and quarantined ones, and adds one row per
    patient to the sums.  Of a batch that was replayed after a restart one attempt counts,
    so no file counts twice.
    """
    base = state_dir or new_output_dir(spark, "patient_screening")
    patients = current_labels(spark, tables_dir).select("image_name", "patient_id")
    tensors = tables.read_table(spark, tables_dir, "model_tensors")
    models = load_dense_models(spark, tensors.where(F.col("model_name").isin(SCREENING_MODELS)))

    def add(batch: DataFrame, batch_id: int) -> None:
        attempt = f"batch={batch_id}/attempt={uuid4().hex}"
        I.decode_files(batch).withColumn("quarantined", F.col("error").isNotNull()).write.partitionBy(
            "quarantined").parquet(f"{base}/files/{attempt}")
        files = batch.sparkSession.read.schema(I.DECODED).parquet(f"{base}/files/{attempt}").where("error IS NULL")
        scored = TR.score(batch.sparkSession, models, files.select("image_name", "pixels")).join(patients, "image_name")
        cancer = F.when(F.col("model") == SCREENING_MODELS[0], F.col("probabilities")[0])
        kind = F.when(F.col("model") == SCREENING_MODELS[1], M.argmax("probabilities"))
        scored.groupBy("patient_id").agg(
            F.count(cancer).alias("images"), F.count_if(cancer > 0.5).alias("cancerous"),
            F.sum(cancer).alias("sum_probability"), F.max(cancer).alias("max_probability"),
            *[F.count_if(kind == code).alias(name) for code, name in enumerate(CELL_TYPE_NAMES)]
        ).write.parquet(f"{base}/sums/{attempt}")

    stream = tables.read_stream(spark, tables_dir, "patch_files", max_files_per_trigger)
    stream.writeStream.foreachBatch(add).option("checkpointLocation", f"{base}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
    batches = complete_attempts(spark, f"{base}/sums")
    sums = spark.read.schema(SCREENING).parquet(*batches) if batches else spark.createDataFrame([], SCREENING)
    return sums.groupBy("patient_id").agg(
        F.sum("images").alias("images"), F.sum("cancerous").alias("cancerous"),
        (F.sum("sum_probability") / F.sum("images")).alias("mean_probability"),
        F.max("max_probability").alias("max_probability"), *[F.sum(n).alias(n) for n in CELL_TYPE_NAMES])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): once all input is processed, each stream's table
# equals the batch answer over the whole input table.

UPSERT_LABELS_STREAM_SQL = CURRENT_LABELS_SQL
LIVE_EVALUATION_STREAM_SQL = LIVE_EVALUATION_SQL
RUN_PROGRESS_STREAM_SQL = RUN_PROGRESS_SQL
