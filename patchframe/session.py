"""Session helpers: shared work folders and recommended settings."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

#: Settings that suit the jobs in this package on any cluster size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Broadcast a join side only when its size is measured, not estimated:
    # the planner's estimate-based broadcast is off, and adaptive execution
    # turns a join into a broadcast once a side's materialized stage is small.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Pixel rows carry 2,187 bytes and feature rows 2,187 floats; keep Arrow
    # batches small enough for Python workers, which do not spill.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
}


def build_session(master: str = "local[*]", app_name: str = "patchframe",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that every executor can
    reach.  In local mode an unset value is replaced by a fresh temporary
    folder, which is only visible to the one local machine.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        sc = spark.sparkContext
        existing = sc.getCheckpointDir()
        if existing:
            return existing
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        value = tempfile.mkdtemp(prefix="patchframe-")
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder under the shared folder for one output."""
    return f"{shared_dir(spark)}/patchframe-out/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by pointing it at the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/patchframe-rdd")


_SHIPPED: set[str] = set()


def _package_zip() -> bytes:
    """This package's Python sources as zip bytes, built in memory."""
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in os.walk(package_dir):
            dirs[:] = sorted(d for d in dirs if d != "__pycache__")
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers once per application.

    Jobs run NumPy kernels inside ``mapInArrow`` and ``applyInPandas``; their
    workers must import the package even when it is not installed on the
    executors.  The package is zipped in memory, written under the shared
    folder and added with ``addPyFile``, which every executor fetches,
    including ones that join after a loss.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    target = f"{shared_dir(spark)}/patchframe-pkg/{uuid.uuid4().hex}/patchframe.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, False)
    try:
        out.write(bytearray(_package_zip()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
