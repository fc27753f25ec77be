"""Split, batch and sampling jobs over the labelled main images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchframe.functions.draws import DEFAULT_SEED
from patchframe.operators import metrics as M
from patchframe.operators import split as S
from patchframe.plans.common import labelled_images, labelled_names, pixels, write_parquet
from patchframe.plans.evaluation import pseudo_labels

SPLIT_COLUMNS = ["image_name", "patient_id", "split"]


def _split_input(spark, tables_dir):
    """Narrow rows of the labelled main images, written once.

    The split reads its input in several branches (stratum sizes, quotas,
    ranks); writing the four narrow columns first means the labels are
    cleaned and the images decoded once, not once per branch.
    """
    rows = labelled_names(spark, tables_dir).select("image_name", "patient_id", "cell_type", "is_cancerous")
    return write_parquet(spark, rows, "split_input")


def assign_splits(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The train/val/test assignment with labels (lazy)."""
    return S.train_val_test_split(_split_input(spark, tables_dir), "patient_id", seed)


def stratified_split(spark: SparkSession, tables_dir: str, fraction=0.2,
                     stratum: str = "patient_id", seed: int = DEFAULT_SEED) -> DataFrame:
    """Hold out an exact fraction of labelled images, in proportion from each stratum."""
    rows = _split_input(spark, tables_dir)
    out = S.stratified_split(rows, fraction, stratum, seed, "test")
    return out.select("image_name", F.col(stratum).cast("string").alias("stratum"), "split")


def train_val_test_split(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write and return the train/val/test assignment, stratified by patient."""
    return write_parquet(spark, assign_splits(spark, tables_dir, seed).select(*SPLIT_COLUMNS),
                         "splits")


def patient_split(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Whole patients assigned to train, validation or test by a seeded per-patient draw."""
    return S.group_split(_split_input(spark, tables_dir), "patient_id", seed).select(*SPLIT_COLUMNS)


def split_leakage(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Patients, and their images, shared by each pair of sets of the standard split.

    The standard split is stratified by patient, so one patient's images
    land in several sets; this measures how far.  Images are first counted
    per (patient, set), so the self-join sees at most three rows per patient
    whatever the patient's size.
    """
    per = assign_splits(spark, tables_dir, seed).groupBy("patient_id", "split").agg(
        F.count(F.lit(1)).alias("images"))
    a, b = per.alias("a"), per.alias("b")
    shared = a.join(b, (F.col("a.patient_id") == F.col("b.patient_id")) & (F.col("a.split") < F.col("b.split")))
    counted = shared.groupBy(F.col("a.split").alias("split_a"), F.col("b.split").alias("split_b")).agg(
        F.count(F.lit(1)).alias("shared_patients"),
        F.sum(F.col("a.images") + F.col("b.images")).alias("shared_images"))
    grid = spark.createDataFrame([("test", "train"), ("test", "val"), ("train", "val")],
                                 "split_a string, split_b string")
    return grid.join(counted, ["split_a", "split_b"], "left").select(
        "split_a", "split_b", F.coalesce("shared_patients", F.lit(0)).alias("shared_patients"),
        F.coalesce("shared_images", F.lit(0)).alias("shared_images"))


def patient_split_report(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Images, patients and class shares per set of the patient-disjoint and of the stratified split."""
    rows = _split_input(spark, tables_dir)
    assigned = S.group_split(rows, "patient_id", seed).withColumn("scheme", F.lit("patient")).unionByName(
        S.train_val_test_split(rows, "patient_id", seed).withColumn("scheme", F.lit("stratified")))
    grid = spark.createDataFrame([(scheme, split) for scheme in ("patient", "stratified")
                                  for split in ("train", "val", "test")], "scheme string, split string")
    return S.split_report(assigned, grid)


def test_rows_in_retrain(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Images of the retraining set with held-out rows included, by the set they come from."""
    assigned = assign_splits(spark, tables_dir, seed).select("split")
    extra = pseudo_labels(spark, tables_dir).join(
        pixels(spark, tables_dir).select("image_name"), "image_name", "left_semi").select(F.lit("extra").alias("split"))
    counts = assigned.unionByName(extra).groupBy("split").agg(F.count(F.lit(1)).alias("images"))
    grid = spark.createDataFrame([("train",), ("val",), ("test",), ("extra",)], "split string")
    images = F.coalesce("images", F.lit(0))
    return grid.join(counts, "split", "left").select(
        "split", images.alias("images"), F.try_divide(images, F.sum("images").over(Window.partitionBy())).alias("share"))


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images, distinct patients and cancerous images per set of the standard split."""
    return S.split_summary(assign_splits(spark, tables_dir))


def training_images(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train-split images with labels and pixels.

    The labelled images are decoded and written once; the split reads only
    their narrow columns from that table, and the train rows are picked from
    it by a semi-join, so no file is decoded twice.
    """
    images = write_parquet(spark, labelled_images(spark, tables_dir).select(
        "image_name", "patient_id", "cell_type", "is_cancerous", "pixels"), "labelled_images")
    narrow = images.select("image_name", "patient_id", "cell_type", "is_cancerous")
    train = S.train_val_test_split(narrow, "patient_id", seed).where(F.col("split") == "train") \
        .select("image_name")
    return images.join(train, "image_name", "left_semi")


def epoch_batches(spark: SparkSession, tables_dir: str, epochs: int = 10, batch_size: int = 32,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Batch number of every training image in every epoch's seeded order."""
    train = assign_splits(spark, tables_dir, seed).where(F.col("split") == "train")
    return S.epoch_batches(train, epochs, batch_size, seed)


def one_hot_labels(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One-hot cell type targets over the sorted classes of the training split.

    The class list is one small aggregate; an image whose class is not in it
    makes the job fail.
    """
    assigned = write_parquet(spark, assign_splits(spark, tables_dir, seed), "splits_for_targets")
    # The class list is a handful of codes, so it travels as a literal.
    found = assigned.where(F.col("split") == "train").agg(
        F.sort_array(F.collect_set("cell_type")).alias("classes")).first()
    codes = list(found["classes"] or [])
    classes = F.array(*[F.lit(int(c)) for c in codes]).cast("array<int>")
    unseen = assigned.where(~F.coalesce(F.col("cell_type").isin(*codes) if codes else F.lit(False),
                                        F.lit(False)))
    bad = unseen.select("image_name", "cell_type").limit(5).collect()
    if bad:
        raise ValueError("cell_type not among the training classes: "
                         + ", ".join(f"{r.image_name}={r.cell_type}" for r in bad))
    return assigned.select("image_name", classes.alias("classes"),
                           M.one_hot("cell_type", classes).alias("target"))


def sample_per_class(spark: SparkSession, tables_dir: str, k: int = 9, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded sample of up to k images per cell type, with class names."""
    return S.sample_per_class(labelled_names(spark, tables_dir), k, seed)


def first_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first image of each cell type by name."""
    return S.first_per_class(labelled_names(spark, tables_dir))
