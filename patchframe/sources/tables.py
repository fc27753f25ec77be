"""Declared schemas of the input tables and a reader for a folder of them.

Schemas are declared, never inferred, so that a file with a surprising
type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.session import ship_package
from patchframe.sources.reports import read_csv

CELL_LABELS = T.StructType([
    T.StructField("image_name", T.StringType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("cell_type", T.IntegerType()),
    T.StructField("cell_type_name", T.StringType()),
    T.StructField("is_cancerous", T.IntegerType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("annotated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

PATCH_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

MODEL_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("preset", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("search_name", T.StringType()),
    T.StructField("trial_id", T.StringType()),
    T.StructField("execution", T.IntegerType()),
    T.StructField("base_run_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])

EPOCH_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("val_accuracy", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

TRIAL_RECORDS = T.StructType([
    T.StructField("search_name", T.StringType()),
    T.StructField("trial_id", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SCORE_LOG = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("image_name", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("probabilities", T.ArrayType(T.DoubleType())),
    T.StructField("scored_at", T.TimestampType()),
])

MODEL_TENSORS = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("tensor", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.FloatType())),
])

PUBLISHED_SCORES = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

SCHEMAS = {
    "cell_labels": CELL_LABELS,
    "patch_files": PATCH_FILES,
    "model_runs": MODEL_RUNS,
    "epoch_log": EPOCH_LOG,
    "trial_records": TRIAL_RECORDS,
    "score_log": SCORE_LOG,
    "model_tensors": MODEL_TENSORS,
    "published_scores": PUBLISHED_SCORES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder ``<tables_dir>/<name>.parquet`` with its declared schema."""
    ship_package(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_label_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of cell labels by their header row, in the columns of ``cell_labels``.

    The files may hold these columns in any order; those they lack are NULL.
    """
    header = spark.read.option("header", "true").csv(path).columns
    found = read_csv(spark, path, T.StructType([CELL_LABELS[name] for name in header]))
    return found.select(*[F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in CELL_LABELS.fields])


def read_label_csvs(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The label CSV files of several datasets as one table; ``paths`` has a path per dataset."""
    return reduce(DataFrame.unionByName, [
        read_label_csv(spark, path).withColumn("dataset", F.lit(name)) for name, path in paths.items()])


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                max_files_per_trigger: int = 1) -> DataFrame:
    """Read one table as a file stream: every new Parquet file is new input.

    A table stored as a folder is streamed as that folder; a table stored as
    one file is streamed from its parent folder, filtered to that file name.
    """
    path = table_path(tables_dir, name)
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def read_image_files(spark: SparkSession, folder: str, pattern: str = "*.png") -> DataFrame:
    """Image files under a folder as a binary file listing with the ``patch_files`` columns.

    Uses Spark's ``binaryFile`` source recursively, so the files of unpacked
    archives (or any image folder) feed the same decoding job as the table.
    Paths keep the source's URI form; the image name is the part after the
    last '/', as for the table.
    """
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    return files.select("path", "modificationTime", "length", "content").toDF(*PATCH_FILES.fieldNames())
