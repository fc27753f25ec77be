"""Image operators: decode PNG files on executors and derive pixel tables.

Decoding runs once per Arrow batch in ``mapInArrow``; everything relational
around it (joins to labels, grouping, counting) stays in Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.functions import pixels as px
from patchframe.functions.png import PngError, decode_pngs, is_png

DECODED = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("image_name", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
    T.StructField("source_height", T.IntegerType()),
    T.StructField("source_width", T.IntegerType()),
    T.StructField("source_channels", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

PIXEL_COLUMNS = ["image_name", "height", "width", "channels", "pixels",
                 "source_height", "source_width", "source_channels"]


def _decode_batches(batches):
    for batch in px.pieces(batches):
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        out = {f.name: [] for f in DECODED.fields}
        for path, image in zip(paths, decode_pngs(contents)):
            out["path"].append(path)
            out["image_name"].append(path.rsplit("/", 1)[-1] if path is not None else None)
            if isinstance(image, PngError):
                row = (None, None, None, None, None, None, None, str(image))
            else:
                row = (px.SIDE, px.SIDE, px.CHANNELS, px.to_rgb(image).tobytes(), *image.shape, None)
            for name, value in zip(DECODED.fieldNames()[2:], row):
                out[name].append(value)
        yield pa.RecordBatch.from_pydict(out, schema=_arrow(DECODED))


def _arrow(schema: T.StructType) -> pa.Schema:
    mapping = {T.StringType: pa.string(), T.IntegerType: pa.int32(), T.BinaryType: pa.binary(),
               T.LongType: pa.int64(), T.DoubleType: pa.float64(), T.BooleanType: pa.bool_()}
    return pa.schema([pa.field(f.name, mapping[type(f.dataType)]) for f in schema.fields])


def _spread(files: DataFrame) -> DataFrame:
    """Paths and contents, dealt to as many tasks as there are cores at least.

    Decoding is CPU-bound Python, so a listing that scans as fewer tasks
    than the cluster has cores (a small table in one row group) is first
    spread round-robin over the cores.  A large listing already scans as
    many tasks and is decoded where it is read, without a shuffle.
    """
    spark = files.sparkSession
    listing = files.select("path", "content")
    cores = spark.sparkContext.defaultParallelism
    return listing.repartition(cores) if listing.rdd.getNumPartitions() < cores else listing


def decode_files(files: DataFrame) -> DataFrame:
    """Decode every file row; ``error`` holds the reason when a file does not decode."""
    return _spread(files).mapInArrow(_decode_batches, DECODED)


def _name_batches(batches):
    for batch in px.pieces(batches):
        good = [path is not None and is_png(content) for path, content in
                zip(batch.column("path").to_pylist(), batch.column("content").to_pylist())]
        names = [path.rsplit("/", 1)[-1] for path in batch.column("path").filter(pa.array(good, pa.bool_())).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["image_name"])


def decodable_names(files: DataFrame) -> DataFrame:
    """Names of the files that decode; no pixels leave the task that reads them."""
    return _spread(files).mapInArrow(_name_batches, "image_name string")


def ingest_patches(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pixel table, quarantine) from a binary file listing.

    The pixel table keeps the path so that names that occur in two folders
    can still be told apart; the quarantine has path, name and reason.
    """
    decoded = decode_files(files)
    good = decoded.where(F.col("error").isNull()).select("path", *PIXEL_COLUMNS)
    bad = decoded.where(F.col("error").isNotNull()).select(
        "path", "image_name", F.col("error").alias("reason"))
    return good, bad


def image_dimensions(pixels: DataFrame) -> DataFrame:
    """Files per stored (width, height, channels) before conversion."""
    return pixels.groupBy(
        F.col("source_width").alias("width"),
        F.col("source_height").alias("height"),
        F.col("source_channels").alias("channels"),
    ).agg(F.count(F.lit(1)).alias("images"))


FEATURES = T.StructType([
    T.StructField("image_name", T.StringType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])


def _feature_batches(batches):
    for batch in px.pieces(batches):
        images = px.batch_pixels(batch.column("pixels"))
        feats = images.reshape(images.shape[0], -1).astype(np.float32) / np.float32(255.0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("image_name"), px.float_list_column(feats)],
            schema=pa.schema([("image_name", pa.string()), ("features", pa.list_(pa.float32()))]))


def image_features(pixels: DataFrame) -> DataFrame:
    """2,187 float features per image, each byte divided by 255; nothing is fitted."""
    return pixels.select("image_name", "pixels").mapInArrow(_feature_batches, FEATURES)


HISTOGRAM = T.StructType([
    T.StructField("image_name", T.StringType()),
    T.StructField("channel", T.IntegerType()),
    T.StructField("bin", T.IntegerType()),
    T.StructField("bin_low", T.DoubleType()),
    T.StructField("pixels", T.LongType()),
])


def _histogram_batches(batches):
    for batch in px.pieces(batches):
        names = np.array(batch.column("image_name").to_pylist(), dtype=object)
        images = px.batch_pixels(batch.column("pixels"))
        idx, channel, bin_no, low, count = px.own_range_histogram(images)
        yield pa.RecordBatch.from_pydict({
            "image_name": names[idx].tolist(),
            "channel": channel.astype(np.int32),
            "bin": bin_no.astype(np.int32),
            "bin_low": low.astype(np.float64),
            "pixels": count.astype(np.int64),
        }, schema=_arrow(HISTOGRAM))


def channel_histogram(pixels: DataFrame) -> DataFrame:
    """Per image and channel, 256 bins over that channel's own min-max; non-empty bins only.

    Each image is binned where it lies; there is no shuffle.
    """
    return pixels.select("image_name", "pixels").mapInArrow(_histogram_batches, HISTOGRAM)


CLASS_COUNTS = T.StructType([
    T.StructField("cell_type", T.IntegerType()),
    T.StructField("channel", T.IntegerType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("pixels", T.LongType()),
])


def _class_count_batches(batches):
    totals: dict = {}
    for batch in px.pieces(batches):
        codes = np.array(batch.column("cell_type").to_pylist(), dtype=np.int64)
        images = px.batch_pixels(batch.column("pixels"))
        classes, groups = np.unique(codes, return_inverse=True)
        for code, counts in zip(classes.tolist(), px.value_counts(images, groups, len(classes))):
            totals[code] = totals.get(code, 0) + counts
    for code, counts in totals.items():
        c, v = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "cell_type": np.full(len(c), code, np.int32),
            "channel": c.astype(np.int32),
            "value": v.astype(np.int32),
            "pixels": counts[c, v].astype(np.int64),
        }, schema=_arrow(CLASS_COUNTS))


def class_value_counts(images: DataFrame) -> DataFrame:
    """Pixel counts per (cell_type, channel, value), pooled over all images of a class.

    Each task's images are reduced to at most classes x 3 x 256 rows before the
    shuffle, so a class holding most images costs no more than a small one.
    """
    partial = images.select("cell_type", "pixels").mapInArrow(_class_count_batches, CLASS_COUNTS)
    return partial.groupBy("cell_type", "channel", "value").agg(F.sum("pixels").alias("pixels"))


def class_channel_histogram(images: DataFrame) -> DataFrame:
    """Pooled pixel counts per class, channel and byte value, with the class's image count."""
    counts = class_value_counts(images)
    per_class = images.groupBy("cell_type").agg(F.count(F.lit(1)).alias("images"))
    return counts.join(per_class, "cell_type").select(
        "cell_type", "channel", "value", "pixels", "images")


def intensity_quartiles(images: DataFrame) -> DataFrame:
    """Quartiles of pixel values per (cell_type, channel), exact, from the pooled counts.

    A value is at most 255, so the pooled histogram has at most 256 rows per
    (class, channel); the cumulative counts give exact order statistics
    without sorting any pixel.  q is the smallest value whose cumulative count
    reaches ceil(p * n).
    """
    from pyspark.sql import Window
    counts = class_value_counts(images)
    w = Window.partitionBy("cell_type", "channel").orderBy("value")
    cum = counts.select(
        "cell_type", "channel", "value",
        F.sum("pixels").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.sum("pixels").over(Window.partitionBy("cell_type", "channel")).alias("n"),
    )

    def q(p: float):
        target = F.greatest(F.ceil(F.col("n") * F.lit(p)), F.lit(1))
        return F.min(F.when(F.col("upto") >= target, F.col("value"))).cast("int")

    return cum.groupBy("cell_type", "channel").agg(
        q(0.25).alias("q25"), q(0.5).alias("q50"), q(0.75).alias("q75"))


def duplicate_images(pixels: DataFrame, labels: DataFrame) -> DataFrame:
    """Groups of two or more files with identical converted pixels.

    A 64-bit hash of the pixels finds candidate groups with a shuffle of
    8-byte keys only; the exact byte comparison then runs on the candidates.
    ``conflicting`` is true when two labelled members differ in cell_type or
    is_cancerous (NULL counting as a value); unlabelled members are ignored.
    """
    hashed = pixels.select("image_name", "pixels", F.xxhash64("pixels").alias("h"))
    repeated = hashed.groupBy("h").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("h")
    candidates = hashed.join(repeated, "h", "left_semi")
    tagged = candidates.join(
        labels.select("image_name", F.struct("cell_type", "is_cancerous").alias("label")),
        "image_name", "left")
    groups = tagged.groupBy("pixels").agg(
        F.sort_array(F.collect_list("image_name")).alias("image_names"),
        F.count(F.lit(1)).alias("images"),
        F.count_distinct("label").alias("labels"),
    ).where("images > 1")
    return groups.select(
        F.col("image_names")[0].alias("first_image"), "image_names", "images",
        (F.col("labels") > 1).alias("conflicting"))
