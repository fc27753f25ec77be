"""Zip archives unpack in parallel, keep every file and never write outside the target."""

from __future__ import annotations

import os
import zipfile

from pyspark.sql import functions as F

from patchframe.sources import archives


def _zip(path, members, method=zipfile.ZIP_DEFLATED):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w", method) as out:
        for name, data in members:
            out.writestr(name, data)


def test_archives_unpack_side_by_side(spark, tmp_path):
    # All file contents and names are made up for the test.
    noise = os.urandom(300_000)
    _zip(f"{tmp_path}/in/a/set.zip", [("img/1.png", b"first"), ("../out.png", b"x"), ("/etc/x", b"x"), ("empty/", b""), ("e.png", b"")])
    _zip(f"{tmp_path}/in/b/set.zip", [("img/1.png", b"second" * 9), ("img/2.png", noise)], zipfile.ZIP_STORED)
    _zip(f"{tmp_path}/in/c.zip", [("img/1.png", b"third" * 9), ("img/./1.png", b"fourth" * 9)], zipfile.ZIP_BZIP2)
    _zip(f"{tmp_path}/in/d.zip", [("same.png", b"whole"), ("torn.png", noise)], zipfile.ZIP_STORED)
    with open(f"{tmp_path}/in/d.zip", "r+b") as torn:
        torn.seek(150_000)
        torn.write(b"damaged on purpose")
    (tmp_path / "in" / "e.zip").write_bytes(b"no archive")
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{tmp_path}/in").select("path")
    rows = archives.unpack_archives(found, f"{tmp_path}/out").collect()
    written = {(r.archive.split("/in/")[1], r.member): open(r.path.removeprefix("file:"), "rb").read()
               for r in rows if r.status == "written"}
    assert written == {
        ("a/set.zip", "img/1.png"): b"first", ("a/set.zip", "e.png"): b"", ("b/set.zip", "img/1.png"): b"second" * 9,
        ("b/set.zip", "img/2.png"): noise, ("c.zip", "img/./1.png"): b"fourth" * 9, ("d.zip", "same.png"): b"whole"}
    assert len({r.path for r in rows if r.path}) == len(written)
    assert {(r.archive.split("/in/")[1], r.member) for r in rows if r.status == "rejected"} == {
        ("a/set.zip", "../out.png"), ("a/set.zip", "/etc/x"), ("c.zip", "img/1.png"), ("d.zip", "torn.png"), ("e.zip", None)}
    assert archives.unpack_archives(found.where("false"), f"{tmp_path}/none").count() == 0


def test_one_large_archive_is_dealt_to_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "TASK_BYTES", 10_000)
    _zip(f"{tmp_path}/in/big.zip", [(f"{i}.png", os.urandom(2_000)) for i in range(50)])
    found = spark.createDataFrame([(f"{tmp_path}/in/big.zip",)], "path string")
    tasks = archives.unpack_archives(found, f"{tmp_path}/out").where("status = 'written'").groupBy(F.spark_partition_id()).count()
    counts = [r["count"] for r in tasks.collect()]
    assert sum(counts) == 50 and len(counts) >= 5
