"""Reviewing models against labels: run comparison, decision thresholds, suspect and changed labels."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.operators import labels as L
from patchframe.operators import metrics as M
from patchframe.session import ensure_checkpoint_dir, ship_package


#: Runs that a task compares with as many others, and images it looks at at once; they bound its memory.
COMPARED_RUNS = 1024
COMPARED_IMAGES = 1024

AGREEMENT = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())] + [
    T.StructField(name, T.LongType()) for name in ("images", "both_right", "only_a_right", "only_b_right", "both_wrong")])


def _count_agreement(first: int, second: int, size: int):
    """Compares the ``size`` runs numbered from ``first`` on with those from ``second`` on, image by image.

    The runs of an image are a row of a matrix, so the counts of all pairs are matrix products.
    """
    def matrices(runs: pa.Array, start: int) -> tuple[np.ndarray, np.ndarray]:
        image = np.repeat(np.arange(len(runs)), np.diff(runs.offsets.to_numpy()))
        number, right = (np.asarray(runs.flatten().field(k).to_numpy(zero_copy_only=False)) for k in (0, 1))
        own = (number >= start) & (number < start + size)
        scored, correct = np.zeros((2, len(runs), size), np.float32)
        scored[image[own], number[own] - start] = 1
        correct[image[own], number[own] - start] = right[own]
        return scored, correct

    def run(batches):
        both, right, a_right, b_right = np.zeros((4, size, size), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, COMPARED_IMAGES):
                runs = pa.concat_arrays([batch.column(0).slice(at, COMPARED_IMAGES)])
                (scored_a, correct_a), (scored_b, correct_b) = matrices(runs, first), matrices(runs, second)
                for total, left, other in ((both, scored_a, scored_b), (right, correct_a, correct_b),
                                           (a_right, correct_a, scored_b), (b_right, scored_a, correct_b)):
                    total += (left.T @ other).astype(np.int64)
        a, b = np.nonzero(both)
        a, b = a[a + first < b + second], b[a + first < b + second]
        counts = [both, right, a_right - right, b_right - right, both - a_right - b_right + right]
        yield pa.RecordBatch.from_arrays([pa.array((a + first).astype(np.int32)), pa.array((b + second).astype(np.int32)),
                                          *(pa.array(c[a, b]) for c in counts)], names=AGREEMENT.names)
    return run


def run_comparison(pairs: DataFrame) -> DataFrame:
    """McNemar table of every two runs that scored the same image for a task.

    Each task adds up one table of counts over its images, whatever patterns of runs they have.
    """
    spark = pairs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    right = F.coalesce(F.col("prediction") == F.col("truth"), F.lit(False)).alias("right")
    pairs = pairs.select("task", "run_id", "image_name", right).checkpoint()
    runs = sorted(map(tuple, pairs.select("task", "run_id").distinct().collect()))
    numbers = spark.createDataFrame([(*run, i) for i, run in enumerate(runs)], "task string, run_id string, number int")
    images = pairs.join(numbers, ["task", "run_id"]).groupBy("task", "image_name").agg(
        F.collect_list(F.struct("number", "right")).alias("runs")).select("runs")
    size = max(min(COMPARED_RUNS, len(runs)), 1)
    starts = range(0, max(len(runs), 1), size)
    tables = reduce(DataFrame.unionByName, [images.mapInArrow(_count_agreement(a, b, size), AGREEMENT)
                                            for a in starts for b in starts if a <= b])
    sums = tables.groupBy("a", "b").agg(*[F.sum(name).alias(name) for name in AGREEMENT.names[2:]])
    first = numbers.select("task", F.col("run_id").alias("run_a"), F.col("number").alias("a"))
    second = numbers.select(F.col("run_id").alias("run_b"), F.col("number").alias("b"))
    return sums.join(first, "a").join(second, "b").select("task", "run_a", "run_b", *AGREEMENT.names[2:])


def recall_thresholds(pairs: DataFrame, recall: float = 0.95) -> DataFrame:
    """Per cancer run, the largest threshold whose flagged images hold ``recall`` of the cancerous ones.

    Images are counted per distinct probability, then per bucket of probabilities.  The bucket
    in which the wanted recall is reached is the only one whose values are put in order.
    """
    counts = (pairs.where(F.col("task") == "is_cancerous")
              .select("run_id", F.col("probabilities")[0].alias("p"), (F.col("truth") == 1).cast("long").alias("hit"))
              .where(F.col("p").isNotNull() & ~F.isnan("p"))
              .groupBy("run_id", "p").agg(F.count(F.lit(1)).alias("images"), F.sum("hit").alias("hits"))
              .withColumn("bucket", M.score_bucket("p")))
    run = Window.partitionBy("run_id")
    above = run.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = counts.groupBy("run_id", "bucket").agg(F.sum("images").alias("images"), F.sum("hits").alias("hits"))
    buckets = buckets.select(
        "run_id", "bucket", "hits", F.sum("hits").over(run).alias("cancerous"),
        F.coalesce(F.sum("images").over(above), F.lit(0)).alias("images_above"),
        F.coalesce(F.sum("hits").over(above), F.lit(0)).alias("hits_above")).where("cancerous > 0")
    reached = buckets.where((F.col("hits_above") / F.col("cancerous") < recall)
                            & ((F.col("hits_above") + F.col("hits")) / F.col("cancerous") >= recall)).drop("hits")
    down = run.orderBy(F.desc("p")).rowsBetween(Window.unboundedPreceding, 0)
    values = counts.join(reached, ["run_id", "bucket"]).select(
        "run_id", "p", "cancerous",
        (F.col("images_above") + F.sum("images").over(down)).alias("flagged"),
        (F.col("hits_above") + F.sum("hits").over(down)).alias("found"))
    best = values.where(F.col("found") / F.col("cancerous") >= recall).groupBy("run_id").agg(
        F.max(F.struct("p", "cancerous", "flagged", "found")).alias("r"))
    return best.select("run_id", F.col("r.p").alias("threshold"), "r.cancerous", "r.flagged", "r.found",
                       (F.col("r.found") / F.col("r.cancerous")).alias("recall"),
                       (F.col("r.found") / F.col("r.flagged")).alias("precision"))


def suspect_labels(pairs: DataFrame) -> DataFrame:
    """Labels that at least two runs, and more than half of an image's runs, contradict alike.

    ``pairs`` carries ``patient_id``.  An image has at most one prediction per run, so its
    votes fit in one small list.
    """
    voted = pairs.groupBy("task", "image_name", "patient_id", F.col("truth").alias("label")).agg(
        F.mode("prediction").alias("suggested"), F.collect_list("prediction").alias("cast"),
        F.count(F.lit(1)).alias("runs"))
    votes = F.size(F.filter("cast", lambda p: p == F.col("suggested"))).cast("long")
    return voted.select("task", "image_name", "patient_id", "label", "suggested", votes.alias("votes"), "runs").where(
        (F.col("votes") >= 2) & (2 * F.col("votes") > F.col("runs")) & (F.col("suggested") != F.col("label")))


CHANGES = ["images_then", "changed_is_cancerous", "changed_cell_type", "withdrawn", "current"]

#: Stands before every label row: the time of runs without a start, and of the count of current labels.
BEGINNING = "0001-01-01 00:00:00"


def label_changes(raw: DataFrame) -> DataFrame:
    """What each moment at which label rows arrived changes in the counts of :data:`CHANGES`.

    The sum of the changes up to a time compares the label table of that time with the
    current one: images it held, images whose target differs now, images since withdrawn.
    ``current``, the number of images now, is counted at :data:`BEGINNING`.
    """
    keyed = L.with_image_key(raw)
    states = keyed.groupBy("image_key", "received_at").agg(F.max(F.struct(*L.CURRENT_ORDER)).alias("row")).select(
        "image_key", *[F.col(f"row.{c}").alias(c) for c in L.CURRENT_ORDER])
    target = F.when(L.problem().isNull() & (F.col("dataset") == "main"), F.struct("is_cancerous", "cell_type"))
    history = Window.partitionBy("image_key").orderBy("received_at")
    steps = states.select("image_key", "received_at", target.alias("then")).select(
        "received_at", "then",
        F.lag(F.when(F.col("received_at").isNotNull(), F.col("then"))).over(history).alias("before"),
        F.last("then").over(history.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("now"),
        F.row_number().over(history).alias("at"))

    def measures(state: Column) -> list[Column]:
        now = F.col("now")
        differs = [state.isNotNull() & now.isNotNull() & (state[c] != now[c]) for c in ("is_cancerous", "cell_type")]
        return [F.coalesce(c, F.lit(False)).cast("long")
                for c in (state.isNotNull(), *differs, state.isNotNull() & now.isNull())]

    changes = [(new - old).alias(name) for name, new, old in
               zip(CHANGES, measures(F.col("then")), measures(F.col("before")))]
    arrived = steps.where("received_at IS NOT NULL").select("received_at", *changes, F.lit(0).alias("current"))
    current = steps.where("at = 1 AND now IS NOT NULL").select(
        F.lit(BEGINNING).cast("timestamp").alias("received_at"), *[F.lit(0).alias(c) for c in CHANGES[:-1]],
        F.lit(1).alias("current"))
    return arrived.unionByName(current).groupBy("received_at").agg(*[F.sum(c).alias(c) for c in CHANGES])


def totals_at(changes: DataFrame, times: DataFrame, time: str, columns: list[str]) -> DataFrame:
    """For each distinct value of ``times``, the sums of ``columns`` over changes up to that time.

    Sums run within each second, over the seconds of each day and over the days, so that no
    task orders more than the microseconds of a second, the seconds of a day or the days.
    """
    marks = times.select(time).distinct().select(time, *[F.lit(0).cast("long").alias(c) for c in columns],
                                                 F.lit(1).alias("asked"))
    points = changes.select(time, *columns, F.lit(0).alias("asked")).unionByName(marks).groupBy(time).agg(
        *[F.sum(c).alias(c) for c in columns], F.max("asked").alias("asked"))
    points = points.withColumn("second", F.date_trunc("second", time)).withColumn("day", F.to_date(time))

    def before(rows: DataFrame, window, name: str) -> list[Column]:
        span = window.rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(c).over(span), F.lit(0)).alias(f"{name}_{c}") for c in columns]

    upto = Window.partitionBy("second").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    within = points.select(time, "second", "day", "asked", *[F.sum(c).over(upto).alias(c) for c in columns])
    seconds = points.groupBy("day", "second").agg(*[F.sum(c).alias(c) for c in columns])
    days = seconds.groupBy("day").agg(*[F.sum(c).alias(c) for c in columns])
    seconds = seconds.select("second", *before(seconds, Window.partitionBy("day").orderBy("second"), "second"))
    days = days.select("day", *before(days, Window.orderBy("day"), "day"))
    return within.where("asked = 1").join(seconds, "second").join(days, "day").select(time, *[
        reduce(Column.__add__, [F.col(c), F.col(f"second_{c}"), F.col(f"day_{c}")]).alias(c) for c in columns])


def labels_changed_since_run(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Per completed run, main labels corrected, withdrawn and added since it started."""
    start = F.coalesce("started_at", F.lit(BEGINNING).cast("timestamp"))
    completed = runs.where(F.col("status") == "completed").select("run_id", "task", "started_at",
                                                                  start.alias("received_at"))
    found = completed.join(totals_at(label_changes(raw), completed, "received_at", CHANGES), "received_at")
    changed = (F.when(F.col("task") == "is_cancerous", F.col("changed_is_cancerous"))
               .when(F.col("task") == "cell_type", F.col("changed_cell_type")).otherwise(0))
    return found.select("run_id", "task", "started_at", "images_then", changed.alias("changed"), "withdrawn",
                        (F.col("current") - F.col("images_then") + F.col("withdrawn")).alias("added"))
