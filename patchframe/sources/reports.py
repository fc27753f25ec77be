"""CSV export and re-import of evaluation reports.

Config text holds commas, quotes and line breaks, so every text field is
quoted with '"' escaping, multi-line records are allowed on read, and the
schema is declared.  A NULL is written as an empty unquoted field and an
empty string as ``""``, which keeps the two apart on the way back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("auc", T.DoubleType()),
    T.StructField("model_params", T.StringType()),
])

_CSV = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
        "nullValue": "", "emptyValue": '""', "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files with a header row and no index column."""
    (df.write.mode("errorifexists").option("quoteAll", "false")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .options(**{k: v for k, v in _CSV.items() if k != "multiLine"}).csv(path))


#: Read-side stand-in for a quoted empty field; the reader would otherwise
#: turn it into NULL like an unquoted empty one.  Mapped back to "" below.
_EMPTY = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType = REPORT) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a declared schema, which the header must match."""
    raw = (spark.read.schema(schema).options(**_CSV).option("mode", "FAILFAST").option("enforceSchema", "false")
           .option("emptyValue", _EMPTY).csv(path))
    cols = [F.when(F.col(f.name) == _EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields]
    return raw.select(*cols)
