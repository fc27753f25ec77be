"""Reproducible splits, batches and samples.

Every random choice is a seeded md5 key (see :mod:`patchframe.functions.draws`),
so results survive retries and repartitioning.

Exact per-group ranks are computed without sorting a whole group in one
task: rows are spread over hash-prefix buckets whose order agrees with the
key order, bucket sizes are summed into offsets (a table of groups x
buckets), and each bucket is ranked on its own.  A patient holding a third
of all rows is thus ranked in thousands of pieces.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchframe.functions.draws import DEFAULT_SEED, bucket_of, draw_key
from patchframe.functions.keys import CELL_TYPE_NAMES, cell_type_name
from patchframe.session import ensure_checkpoint_dir

RANK_BUCKETS = 4096


def rank_within(df: DataFrame, groups: list[str], key: str, tie: str,
                buckets: int = RANK_BUCKETS, name: str = "position",
                per_group: DataFrame | None = None) -> DataFrame:
    """Add ``name``: 1-based rank of ``key`` (a hex md5) within each group, ties by ``tie``.

    ``per_group`` (one row per group) adds its columns to every row.  It is
    joined to the small (group, bucket) offsets table first, so the one join
    with the rows is on (group, bucket) and a hot group stays spread over
    its buckets.
    """
    b = "_bucket"
    with_bucket = df.withColumn(b, bucket_of(F.col(key), buckets))
    sizes = with_bucket.groupBy(*groups, b).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        *groups, b,
        F.coalesce(F.sum("_size").over(
            Window.partitionBy(*groups).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    if per_group is not None:
        offsets = offsets.join(per_group, groups)
    local = Window.partitionBy(*groups, b).orderBy(key, tie)
    return (with_bucket.join(offsets, [*groups, b])
            .withColumn(name, F.row_number().over(local) + F.col("_offset"))
            .drop(b, "_offset"))


def _fraction(value) -> Fraction:
    return Fraction(str(value))


def split_quotas(strata: DataFrame, fraction, stratum: str = "stratum") -> DataFrame:
    """Kept rows per stratum for an exact hold-out.

    ``strata`` has one row per stratum with its row count ``n``.  With N rows,
    ``h = ceil(f * N)`` are held out.  A stratum keeps ``floor(n (N - h) / N)``
    and the leftover keep slots go one each to the largest remainders, ties to
    the smaller stratum value.  Integer arithmetic only: a fraction given as
    0.2 is the exact rational 1/5.

    Strata are dealt to tasks by ranges of (remainder, value).  The sizes of the
    ranges tell in which one the slots run out, so no task ranks all strata.
    """
    ensure_checkpoint_dir(strata.sparkSession)
    strata = strata.select(stratum, "n").checkpoint()
    rows = strata.agg(F.sum("n")).first()[0] or 0
    held = _fraction(fraction) * rows
    kept = rows + (-held.numerator) // held.denominator
    share = F.col("n").cast("decimal(38, 0)") * F.lit(kept).cast("decimal(19, 0)")
    shares = strata.withColumn("share", share.cast("decimal(38, 0)")).selectExpr(
        "*", f"share div {max(rows, 1)} AS base", f"share % {max(rows, 1)} AS remainder")
    order = [F.desc("remainder"), F.asc(stratum)]
    ranged = shares.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = sorted(ranged.groupBy("_range").agg(F.count(F.lit(1)), F.sum("base")).collect())
    slots, last = kept - sum(base for _, _, base in sizes), -1
    for last, size, _ in sizes:
        if slots <= size:
            break
        slots -= size
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    extra = (F.col("_range") < last) | ((F.col("_range") == last) & (place <= slots))
    return ranged.select(stratum, "n", (F.col("base") + extra.cast("long")).alias("keep"))


def stratified_split(rows: DataFrame, fraction=0.2, stratum: str = "patient_id",
                     seed: int = DEFAULT_SEED, tag: str = "test", key: str = "image_name",
                     kept: str = "keep", held: str = "holdout") -> DataFrame:
    """Hold out an exact fraction of ``rows``, in proportion from each stratum.

    Adds ``split`` (``kept`` or ``held``).  Within a stratum the rows with the
    lowest ``md5("<seed>:<tag>:<key>")`` fill the kept quota.  Fails, naming
    the strata, if any stratum has fewer than two rows.

    The quota table has one row per stratum.  The check for small strata runs
    inside the split's own job (``raise_error`` on the quota table).
    """
    strata = rows.groupBy(stratum).agg(F.count(F.lit(1)).alias("n"))
    quotas = split_quotas(strata, fraction, stratum)
    checked = F.when(F.col("n") < 2, F.raise_error(F.concat(
        F.lit(f"stratum {stratum} has fewer than two rows: "),
        F.coalesce(F.col(stratum).cast("string"), F.lit("NULL"))))).otherwise(F.col("keep"))
    keyed = rows.withColumn("_key", draw_key(seed, tag, key))
    ranked = rank_within(keyed, [stratum], "_key", key,
                         per_group=quotas.select(stratum, checked.cast("long").alias("keep")))
    return (ranked
            .withColumn("split", F.when(F.col("position") <= F.col("keep"), F.lit(kept))
                        .otherwise(F.lit(held)))
            .drop("_key", "position", "keep"))


def train_val_test_split(rows: DataFrame, stratum: str = "patient_id", seed: int = DEFAULT_SEED,
                         test_fraction=0.2, val_fraction=0.25, key: str = "image_name") -> DataFrame:
    """20% test, then 25% of the rest for validation, each stratified by ``stratum``."""
    first = stratified_split(rows, test_fraction, stratum, seed, "test", key, "rest", "test")
    ensure_checkpoint_dir(rows.sparkSession)
    first = first.checkpoint()
    rest = first.where(F.col("split") == "rest").drop("split")
    second = stratified_split(rest, val_fraction, stratum, seed, "val", key, "train", "val")
    return second.unionByName(first.where(F.col("split") == "test"))


def group_split(rows: DataFrame, group: str = "patient_id", seed: int = DEFAULT_SEED,
                shares=(("train", 0.6), ("val", 0.2), ("test", 0.2))) -> DataFrame:
    """Assign whole groups to splits by a seeded draw that depends only on the group.

    No shuffle: each row computes its group's draw.  Adding rows never moves
    a group; the shares of rows are expected, not exact.
    """
    from patchframe.functions.draws import uniform
    u = uniform(seed, "group", group)
    edge = 0.0
    expr = None
    for i, (name, share) in enumerate(shares):
        edge += share
        cond = u < F.lit(edge) if i < len(shares) - 1 else F.lit(True)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return rows.withColumn("split", expr)


def split_summary(assigned: DataFrame) -> DataFrame:
    """Images, distinct patients and cancerous images per split."""
    return assigned.groupBy("split").agg(
        F.count(F.lit(1)).alias("images"),
        F.count_distinct("patient_id").alias("patients"),
        F.count(F.when(F.col("is_cancerous") == 1, F.lit(1))).alias("cancerous"),
    )


def split_report(assigned: DataFrame, grid: DataFrame) -> DataFrame:
    """Images, distinct patients and class shares per (scheme, split) of ``grid``.

    Images are summed per patient first, so that counting patients needs no second pass.
    """
    shares = {name: F.col("cell_type") == code for code, name in enumerate(CELL_TYPE_NAMES)}
    shares["cancerous"] = F.col("is_cancerous") == 1
    patients = assigned.groupBy("scheme", "split", "patient_id").agg(
        F.count(F.lit(1)).alias("images"), *[F.count_if(hit).alias(name) for name, hit in shares.items()])
    sets = patients.groupBy("scheme", "split").agg(
        F.sum("images").alias("images"), F.count(F.lit(1)).alias("patients"),
        *[(F.sum(name) / F.sum("images")).alias(name) for name in shares])
    return grid.join(sets, ["scheme", "split"], "left").na.fill(0, ["images", "patients"])


def epoch_batches(train: DataFrame, epochs: int = 10, batch_size: int = 32,
                  seed: int = DEFAULT_SEED, key: str = "image_name") -> DataFrame:
    """One row per (image, epoch) with its batch number in a seeded per-epoch order.

    Batches hold ``batch_size`` images except the last of an epoch.  The rank
    within an epoch is bucketed, so no epoch is sorted by a single task.
    """
    expanded = train.select(key, F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    keyed = expanded.withColumn("_key", draw_key(seed, "epoch", F.col("epoch"), F.col(key)))
    ranked = rank_within(keyed, ["epoch"], "_key", key)
    return ranked.select(key, F.col("epoch").cast("int").alias("epoch"),
                         ((F.col("position") - 1) / F.lit(batch_size)).cast("int").alias("batch"))


def sample_per_class(rows: DataFrame, k: int = 9, seed: int = DEFAULT_SEED,
                     cls: str = "cell_type", key: str = "image_name") -> DataFrame:
    """min(k, n) images per class drawn without replacement by a seeded order.

    A row-number filter over a window is planned with a per-partition group
    limit before the shuffle, so at most k rows per class leave each task.
    """
    w = Window.partitionBy(cls).orderBy(draw_key(seed, "sample", key), key)
    picked = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return picked.select(key, cls, cell_type_name(cls).alias("cell_type_name"))


def first_per_class(rows: DataFrame, cls: str = "cell_type", key: str = "image_name") -> DataFrame:
    """The smallest image name of each class, with its canonical name."""
    return rows.groupBy(cls).agg(F.min(key).alias("image_name")).select(
        cls, cell_type_name(cls).alias("cell_type_name"), "image_name")
