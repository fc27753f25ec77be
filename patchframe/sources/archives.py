"""Unpacking zipped image datasets onto shared storage.

One task per archive reads its directory of members.  The members are then dealt to tasks
by where they lie in the archive, so one large archive is unpacked by many tasks, each of
which reads only its own stretch.  Archives and targets are opened through ``pyarrow.fs``,
which reaches local, shared POSIX and object-store paths alike.  A member whose name is
absolute or climbs out of the target with ``..`` is rejected and listed, never written.
"""

from __future__ import annotations

import bz2
import hashlib
import posixpath
import struct
import zipfile
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.session import new_output_dir, ship_package

MANIFEST = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("crc32", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
])

#: Where each member that can be written lies in its archive, beside its manifest columns.
MEMBERS = T.StructType(MANIFEST.fields + [
    T.StructField("begins", T.LongType()),
    T.StructField("packed", T.LongType()),
    T.StructField("method", T.IntegerType()),
])

#: Packed bytes that one task unpacks, and how many are read at once.
TASK_BYTES = 64 << 20
READ_BYTES = 1 << 20

#: Decompressors by the method number of a member; stored ones (0) need none.
METHODS = {zipfile.ZIP_DEFLATED: lambda: zlib.decompressobj(-15), zipfile.ZIP_BZIP2: bz2.BZ2Decompressor}


def safe_member_path(member: str) -> str | None:
    """The member's path relative to the target, or None if it would escape it."""
    name = member.replace("\\", "/")
    if name.startswith("/") or (len(name) > 1 and name[1] == ":"):
        return None
    norm = posixpath.normpath(name)
    if norm in (".", "") or norm == ".." or norm.startswith("../"):
        return None
    return norm


def archive_folder(archive: str) -> str:
    """A folder name of the archive's own: its file name, and a hash that tells equal names apart."""
    stem = posixpath.splitext(posixpath.basename(archive))[0]
    return f"{stem}-{hashlib.sha256(archive.encode()).hexdigest()[:8]}"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _members(archive: str, target: str):
    """Manifest rows of one archive; those to be written have no status yet."""
    def rejected(member, reason):
        return archive, member, None, None, None, "rejected", reason, None, None, None

    store, path = open_store(archive)
    with store.open_input_file(path) as source:  # a store that does not answer fails the task, which runs again
        try:
            infos = [info for info in zipfile.ZipFile(source).infolist() if not info.is_dir()]
        except (zipfile.BadZipFile, ValueError) as error:
            yield rejected(None, f"not a zip archive: {error}")
            return
    places = [safe_member_path(info.filename) for info in infos]
    last = {place: i for i, place in enumerate(places)}
    for i, (info, place) in enumerate(zip(infos, places)):
        if place is None:
            yield rejected(info.filename, "path escapes the target")
        elif last[place] != i:
            yield rejected(info.filename, "a later member of the archive has the same path")
        elif info.flag_bits & 1:
            yield rejected(info.filename, "encrypted member")
        elif info.compress_type not in (zipfile.ZIP_STORED, *METHODS):
            yield rejected(info.filename, f"unknown compression method {info.compress_type}")
        else:
            yield (archive, info.filename, f"{target}/{archive_folder(archive)}/{place}", info.file_size, info.CRC, None,
                   None, info.header_offset, info.compress_size, info.compress_type)


def _list_members(target: str):
    def run(batches):
        for batch in batches:
            for archive in batch.column("path").to_pylist():
                rows = list(_members(archive, target))
                for at in range(0, len(rows), 10_000):
                    yield pa.RecordBatch.from_pylist([dict(zip(MEMBERS.names, row)) for row in rows[at: at + 10_000]],
                                                     schema=_schema(MEMBERS))
    return run


def _schema(fields: T.StructType) -> pa.Schema:
    kinds = {T.StringType(): pa.string(), T.LongType(): pa.int64(), T.IntegerType(): pa.int32()}
    return pa.schema([(f.name, kinds[f.dataType]) for f in fields])


def _contents(source, row: dict):
    """The member's bytes, a bounded number at a time; fails after the last if their checksum is another."""
    source.seek(row["begins"])
    header = source.read(30)
    if header[:4] != b"PK\x03\x04":
        raise ValueError("no member begins here")
    source.seek(row["begins"] + 30 + sum(struct.unpack("<HH", header[26:30])))
    unpacker = METHODS[row["method"]]() if row["method"] in METHODS else None
    left, crc = row["packed"], 0
    while left:
        data = source.read(min(left, READ_BYTES))
        if not data:
            raise ValueError("the archive ends within the member")
        left -= len(data)
        try:
            data = unpacker.decompress(data) if unpacker else data
        except (zlib.error, OSError, EOFError) as error:  # what the decompressors raise on damaged data
            raise ValueError(str(error)) from error
        crc = zlib.crc32(data, crc)
        yield data
    if crc != row["crc32"]:
        raise ValueError("the checksum does not match")


def _extract(source, row: dict) -> str | None:
    """Write one member; returns why it cannot be read, if so, and then leaves no file."""
    store, path = open_store(row["path"])
    store.create_dir(posixpath.dirname(path), recursive=True)
    failure = None
    with store.open_output_stream(path) as out:
        try:
            for data in _contents(source, row):
                out.write(data)
        except ValueError as error:
            failure = f"unreadable member: {error}"
    if failure:
        store.delete_file(path)  # the part just written
    return failure


def _unpack_members(batches):
    opened, source = None, None
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            if row["archive"] != opened:
                store, path = open_store(row["archive"])
                opened, source = row["archive"], store.open_input_file(path)
            row["status"], row["reason"] = "written", _extract(source, row)
            if row["reason"]:
                row |= {"path": None, "bytes": None, "crc32": None, "status": "rejected"}
        yield pa.RecordBatch.from_pylist([{k: row[k] for k in MANIFEST.names} for row in rows], schema=_schema(MANIFEST))


def unpack_archives(archives: DataFrame, target: str) -> DataFrame:
    """Extract every member of the zip files at ``path`` into a folder per archive under ``target``.

    Returns the manifest: one row per member (or per unreadable archive) with
    where it was written, its size and CRC, or why it was rejected.  Of members with the
    same path in one archive the last is written.  The extraction runs when the manifest is
    computed, and a task that runs again writes the same files; the caller should write or
    count the manifest once.

    ``spark.read.format("binaryFile").load(folder).select("path")`` lists the archives of a folder.
    """
    spark = archives.sparkSession
    ship_package(spark)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    target = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")
    listing = new_output_dir(spark, "archive_members")
    archives.select("path").mapInArrow(_list_members(target), MEMBERS).write.parquet(listing)
    members = spark.read.schema(MEMBERS).parquet(listing)
    waiting = members.where("status IS NULL").withColumn("stretch", F.floor(F.col("begins") / TASK_BYTES))
    stretches = waiting.select("archive", "stretch").distinct().count()
    dealt = waiting.repartition(max(stretches, 1), "archive", "stretch").sortWithinPartitions("archive", "begins")
    written = dealt.drop("stretch").mapInArrow(_unpack_members, MANIFEST)
    return written.unionByName(members.where("status IS NOT NULL").select(MANIFEST.names))
