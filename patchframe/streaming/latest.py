"""Keep the latest row per key current while rows arrive as a stream.

``foreachBatch`` reduces each micro-batch to the latest row per key and
appends it to a changelog folder, one new sub-folder per batch and attempt,
so a batch replayed after a restart writes its (identical) rows again
instead of overwriting anything.  Reading the table takes the latest row per
key over the changelog with the same ordering, so duplicates from replays,
arrival order and batch boundaries never change the result.  The stream
itself keeps no state, however many keys there are, and never drops late rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _latest(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.max(F.struct(*order, *values)).alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in (*order, *values)])


def run_latest_stream(stream: DataFrame, keys: list[str], order: list[str], values: list[str],
                      changelog: str, checkpoint: str, available_now: bool = True,
                      on_batch=None):
    """Run the stream until the available input is processed; return the query.

    ``on_batch(spark, batch_id)`` is called after each batch is appended, for
    callers that refresh a derived table.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        target = f"{changelog}/batch={batch_id}/attempt={uuid.uuid4().hex}"
        _latest(batch, keys, order, values).write.mode("errorifexists").parquet(target)
        if on_batch is not None:
            on_batch(batch.sparkSession, batch_id)

    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _numbered(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Values N of the sub-folders ``<prefix>=N`` of a folder (none if it is absent)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "=") and name[len(prefix) + 1:].isdigit():
            out.append(int(name[len(prefix) + 1:]))
    return out


def _snapshots(changelog: str) -> str:
    return changelog.rstrip("/") + "-snapshots"


def _latest_snapshot(spark: SparkSession, changelog: str) -> tuple[int, str] | None:
    """(last batch covered, folder) of the newest complete snapshot, if any."""
    root = _snapshots(changelog)
    for upto in sorted(_numbered(spark, root, "upto"), reverse=True):
        fs, hpath = _fs(spark, f"{root}/upto={upto}")
        for status in fs.listStatus(hpath):
            done = status.getPath().suffix("/_SUCCESS")
            if status.isDirectory() and fs.exists(done):
                return upto, status.getPath().toString()
    return None


def read_latest(spark: SparkSession, changelog: str, schema: T.StructType, keys: list[str],
                order: list[str], values: list[str]) -> DataFrame:
    """The current table: the latest row per key over every appended batch.

    When the changelog has been compacted, the newest snapshot stands for
    every batch it covers and only later batches are read (a filter on the
    ``batch`` partition column, so older batch folders are not scanned).
    """
    fields = [schema[c] for c in (*keys, *order, *values)]
    names = [f.name for f in fields]
    try:
        changes = spark.read.schema(T.StructType(fields + [T.StructField("batch", T.LongType())])) \
            .parquet(changelog)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        changes = spark.createDataFrame([], T.StructType(fields + [T.StructField("batch", T.LongType())]))
    snapshot = _latest_snapshot(spark, changelog)
    if snapshot is not None:
        upto, folder = snapshot
        changes = changes.where(F.col("batch") > F.lit(upto)).select(*names).unionByName(
            spark.read.schema(T.StructType(fields)).parquet(folder))
    return _latest(changes.select(*names), keys, order, values)


def complete_attempts(spark: SparkSession, folder: str) -> list[str]:
    """One completely written ``attempt=`` folder of every ``batch=`` folder, in batch order."""
    chosen = []
    for batch in sorted(_numbered(spark, folder, "batch")):
        fs, hpath = _fs(spark, f"{folder}/batch={batch}")
        done = [s.getPath() for s in fs.listStatus(hpath) if fs.exists(s.getPath().suffix("/_SUCCESS"))]
        chosen += sorted(path.toString() for path in done)[:1]
    return chosen


def compact(spark: SparkSession, changelog: str, schema: T.StructType, keys: list[str],
            order: list[str], values: list[str], every: int = 20) -> bool:
    """Snapshot the current table once ``every`` batches have arrived since the last snapshot.

    The snapshot is written to a new folder beside the changelog; nothing is
    deleted, and readers switch to it only once it is complete.  Returns
    whether a snapshot was written.
    """
    batches = _numbered(spark, changelog, "batch")
    if not batches:
        return False
    last = max(batches)
    snapshot = _latest_snapshot(spark, changelog)
    covered = snapshot[0] if snapshot is not None else -1
    if sum(1 for b in batches if b > covered) < every:
        return False
    # Batches after ``last`` that arrive meanwhile may also land in the
    # snapshot; readers apply them again on top, which changes nothing,
    # because the latest row per key is the same however often a row is seen.
    current = read_latest(spark, changelog, schema, keys, order, values)
    current.write.mode("errorifexists").parquet(f"{_snapshots(changelog)}/upto={last}/id={uuid.uuid4().hex}")
    return True
