"""Keeping the label collection in order: its history, withdrawn patients, and what to label next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchframe.functions.keys import basename, image_key
from patchframe.operators import labels as L

#: What makes up a label; a row that repeats it changes nothing.
LABEL = ["patient_id", "cell_type", "is_cancerous", "dataset"]


def label_history(raw: DataFrame) -> DataFrame:
    """Every label an image has had, from when (inclusive) to when (exclusive; NULL: still).

    Times without a valid label give no row.  Rows without ``received_at`` count only for
    images that have no other; their label has no known start.
    """
    states = L.with_image_key(raw).groupBy("image_key", "received_at").agg(F.max(F.struct(*L.CURRENT_ORDER)).alias("row"))
    states = states.select("image_key", *[F.col(f"row.{c}").alias(c) for c in L.CURRENT_ORDER])
    image = Window.partitionBy("image_key").orderBy("received_at")
    label = F.when(L.problem().isNull(), F.struct(*LABEL))
    after = F.lead("received_at").over(image)
    dated = states.select("image_key", "received_at", label.alias("label"), after.alias("after")).where(
        F.col("received_at").isNotNull() | F.col("after").isNull())
    before = F.lag("label").over(image)
    changes = dated.withColumn("same", F.col("label").eqNullSafe(before)).where("NOT same")
    periods = changes.select("image_key", "label", F.col("received_at").alias("valid_from"),
                             F.lead("received_at").over(image).alias("valid_to"))
    return periods.where("label IS NOT NULL").select(
        F.col("image_key").alias("image_name"), "valid_from", "valid_to", *[f"label.{c}" for c in LABEL])


def patient_with_most_rows(raw: DataFrame) -> list[int]:
    """The patient named by most label rows, the smallest id on ties; none in an empty table."""
    counts = raw.where("patient_id IS NOT NULL").groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
    return [r.patient_id for r in counts.orderBy(F.desc("n"), "patient_id").limit(1).collect()]


def withdrawn_images(raw: DataFrame, patients: list[int]) -> DataFrame:
    """Keys of all images that any label row, current or not, gives to one of ``patients``."""
    return raw.where(F.col("patient_id").isin(patients)).select(image_key("image_name").alias("image_key")).where(
        "image_key IS NOT NULL").distinct()


def keep_and_withdraw(rows: DataFrame, withdrawn: DataFrame, patients: list[int]) -> tuple[DataFrame, DataFrame]:
    """(rows to keep, keys of withdrawn images in the table) for rows with an ``image_name`` or a ``path``.

    Label rows that name one of ``patients`` but no image go as well.
    """
    name = "image_name" if "image_name" in rows.columns else basename("path")
    keyed = rows.withColumn("image_key", image_key(name))
    kept = keyed.join(withdrawn, "image_key", "left_anti").select(*rows.columns)
    if "patient_id" in rows.columns:
        kept = kept.where(~F.coalesce(F.col("patient_id").isin(patients), F.lit(False)))
    return kept, keyed.select("image_key").join(withdrawn, "image_key", "left_semi").distinct()


def annotation_queue(labels: DataFrame, images: DataFrame, ensemble: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` unlabelled images whose two likeliest cell types are closest, each picture once.

    ``images`` has the pixels of every file, ``ensemble`` the mean class probabilities per image.
    Pictures are compared by a digest of their pixels, so no pixels are moved.
    """
    digests = images.withColumn("pixels", F.sha2("pixels", 256))
    unlabelled = L.attach_images(labels.where(F.col("dataset") == "extra"), digests).where("has_image")
    means = F.col("probabilities")
    ordered = F.sort_array(means, asc=False)
    scored = unlabelled.join(ensemble.select("image_name", "probabilities"), "image_name").select(
        "pixels", "image_name", "patient_id", (F.array_position(means, ordered[0]) - 1).cast("int").alias("suggested"),
        F.round(ordered[0] - ordered[1], 9).alias("margin"))
    pictures = scored.groupBy("pixels").agg(F.min(F.struct("image_name", "patient_id", "suggested", "margin")).alias("r"))
    first = pictures.select("r.*").orderBy("margin", "image_name").limit(n)
    return first.select(F.row_number().over(Window.orderBy("margin", "image_name")).alias("rank"),
                        "image_name", "patient_id", "suggested", "margin")
