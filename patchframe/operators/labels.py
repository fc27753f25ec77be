"""Label cleaning: one current, valid label per image key.

Raw label rows arrive re-sent, corrected and late.  The current row of an
image key is its latest by ``received_at``, then ``annotated_at``; the
remaining columns only break exact ties, so the result never depends on
row order.  The current row is then validated; an invalid current row
sends its key to the quarantine and an older valid row never replaces it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchframe.functions.keys import CELL_TYPE_NAMES, cell_type_name, clean_name, image_key

LABEL_COLUMNS = ["image_name", "patient_id", "cell_type", "cell_type_name",
                 "is_cancerous", "dataset", "received_at"]

#: Order that decides which row of a key is current; later wins.
CURRENT_ORDER = ["received_at", "annotated_at", "image_name", "patient_id", "cell_type",
                 "cell_type_name", "is_cancerous", "dataset"]


def with_image_key(raw: DataFrame, name_col: str = "image_name") -> DataFrame:
    return raw.withColumn("image_key", image_key(name_col))


def latest_rows(raw: DataFrame) -> DataFrame:
    """The current raw row of every image key (``image_key`` plus the raw columns).

    A hash aggregate of ``max(struct(order...))``: partial aggregation on the
    map side makes re-sent copies cheap, and no group is ever sorted.
    """
    keyed = with_image_key(raw)
    latest = keyed.groupBy("image_key").agg(F.max(F.struct(*CURRENT_ORDER)).alias("row"))
    return latest.select("image_key", *[F.col(f"row.{c}").alias(c) for c in CURRENT_ORDER])


def problem() -> Column:
    """Why a current row is unusable, or NULL when it is valid."""
    code = F.col("cell_type")
    canonical = cell_type_name(code)
    name = clean_name("cell_type_name")
    return (F.when(F.col("dataset").isNull() | ~F.col("dataset").isin("main", "extra"),
                   F.lit("unknown dataset"))
            .when(F.col("patient_id").isNull(), F.lit("missing patient_id"))
            .when(F.col("is_cancerous").isNull() | ~F.col("is_cancerous").isin(0, 1),
                  F.lit("is_cancerous not 0 or 1"))
            .when((F.col("dataset") == "extra") & code.isNotNull(),
                  F.lit("extra row with a cell_type"))
            .when((F.col("dataset") == "main")
                  & (code.isNull() | (code < 0) | (code >= len(CELL_TYPE_NAMES))),
                  F.lit("cell_type not 0-3"))
            .when((F.col("dataset") == "main") & (name.isNull() | (name != canonical)),
                  F.lit("cell_type_name does not match cell_type")))


def clean_labels(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw label rows into (label table, quarantine).

    The label table has one row per valid image key, keyed by the cleaned
    ``image_name``, with the canonical lower-case class name (NULL for extra
    rows).  The quarantine holds the current row of every invalid key, its
    raw name and a ``reason``.
    """
    return validate_current(latest_rows(raw))


def validate_current(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(label table, quarantine) from the current row of every key (``image_key`` + raw columns)."""
    current = current.withColumn("reason", problem())
    valid = current.where(F.col("reason").isNull()).select(
        F.col("image_key").alias("image_name"),
        "patient_id",
        "cell_type",
        F.when(F.col("dataset") == "main", cell_type_name("cell_type")).alias("cell_type_name"),
        "is_cancerous",
        "dataset",
        "received_at",
    )
    quarantine = current.where(F.col("reason").isNotNull()).select(
        F.col("image_key").alias("image_name"),
        F.col("image_name").alias("raw_image_name"),
        "patient_id", "cell_type", "cell_type_name", "is_cancerous", "dataset",
        "annotated_at", "received_at", "reason",
    )
    return valid, quarantine


def main_labels(labels: DataFrame) -> DataFrame:
    return labels.where(F.col("dataset") == "main")


def attach_images(labels: DataFrame, pixels: DataFrame) -> DataFrame:
    """Every label with its decoded image; ``has_image`` false and NULL pixels when none.

    Images are first reduced to one per name (files in different folders may
    share a name), so the join can never multiply label rows.  Both sides are
    hash-partitioned on ``image_name`` once and the join reuses it.
    """
    images = pixels.groupBy("image_name").agg(
        F.min_by("pixels", "path").alias("pixels")) if "path" in pixels.columns else \
        pixels.select("image_name", "pixels")
    joined = labels.join(images, "image_name", "left")
    return joined.select(
        "image_name", "patient_id", "dataset", "cell_type", "is_cancerous",
        F.col("pixels").isNotNull().alias("has_image"), "pixels",
    )


def labelled_images(labels: DataFrame, pixels: DataFrame) -> DataFrame:
    """Main labels that have an image, with pixels: the input of splits and training."""
    return attach_images(main_labels(labels), pixels).where("has_image")


def unmatched_files(files: DataFrame, raw_labels: DataFrame) -> DataFrame:
    """Image files whose name is the key of no label row, valid or not."""
    names = with_image_key(raw_labels).select(F.col("image_key").alias("image_name")).distinct()
    listed = files.select("path", F.substring_index("path", "/", -1).alias("image_name"), "length")
    return listed.join(names, "image_name", "left_anti").select("path", "image_name", "length")
