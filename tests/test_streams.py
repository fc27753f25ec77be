"""Streams: arrival order, batch boundaries and restarts do not change the final table."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import assert_same_rows, tables_dir
from patchframe.plans import ingest, modeling, streams, tuning


def _stage(tmp_path, folder, name, chunks):
    """Copy a table into a fresh folder as ``chunks`` files, last rows first."""
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    target = tmp_path / f"{name}.parquet"
    target.mkdir()
    n = rows.num_rows
    bounds = [round(i * n / chunks) for i in range(chunks + 1)]
    parts = [rows.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(chunks)][::-1]
    return target, parts


def test_label_upserts_survive_restarts_and_reordering(spark, tmp_path):
    folder = tables_dir("odd")
    target, parts = _stage(tmp_path, folder, "cell_labels", 3)
    state = str(tmp_path / "state")
    for i, part in enumerate(parts):
        pq.write_table(part, target / f"part-{i}.parquet")
        current = streams.upsert_labels_stream(spark, str(tmp_path), state_dir=state, compact_every=2)
    expected = ingest.ingest_labels(spark, folder).collect()
    assert_same_rows(current.collect(), expected)
    assert os.listdir(tmp_path / "state" / "changelog-snapshots")
    again = streams.upsert_labels_stream(spark, str(tmp_path), state_dir=state)
    assert_same_rows(again.collect(), expected)


def test_run_progress_survives_restarts(spark, tmp_path):
    folder = tables_dir("odd")
    target, parts = _stage(tmp_path, folder, "epoch_log", 4)
    state = str(tmp_path / "state")
    for i, part in enumerate(parts):
        pq.write_table(part, target / f"part-{i}.parquet")
        current = streams.run_progress(spark, str(tmp_path), state_dir=state, compact_every=2)
    from conftest import duckdb_rows
    assert_same_rows(current.collect(), duckdb_rows(folder, tuning.RUN_PROGRESS_SQL))
    assert len(os.listdir(tmp_path / "state" / "changelog-snapshots")) >= 2


def test_patient_screening_counts_every_file_once_across_restarts(spark, tmp_path):
    folder = tables_dir("sf0.001")
    target, parts = _stage(tmp_path, folder, "patch_files", 2)
    for name in ("cell_labels", "model_tensors"):
        os.symlink(os.path.join(folder, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    for i, part in enumerate(parts):
        pq.write_table(part, target / f"part-{i}.parquet")
        found = streams.screen_patients_stream(spark, str(tmp_path), state_dir=str(tmp_path / "state"))
    rows = {r.patient_id: r for r in found.collect()}
    labels = ingest.ingest_labels(spark, folder).select("image_name", "patient_id")
    scored = {(r.patient_id, r.model_name): r for r in modeling.score_images(spark, folder).join(labels, "image_name").groupBy(
        "patient_id", "model_name").agg(F.count("*").alias("n"), F.sum("prediction").alias("positive")).collect()}
    assert rows and {(p, "dense_is_cancerous") for p in rows} == {k for k in scored if k[1] == "dense_is_cancerous"}
    for patient, row in rows.items():
        cancer = scored[patient, "dense_is_cancerous"]
        assert (row.images, row.cancerous) == (cancer.n, cancer.positive)
        assert row.fibroblast + row.inflammatory + row.epithelial + row.others == row.images


def test_live_evaluation_survives_restarts(spark, tmp_path):
    folder = tables_dir("odd")
    target, parts = _stage(tmp_path, folder, "score_log", 3)
    os.symlink(os.path.join(folder, "cell_labels.parquet"), tmp_path / "cell_labels.parquet")
    for i, part in enumerate(parts):
        pq.write_table(part, target / f"part-{i}.parquet")
        current = streams.live_evaluation(spark, str(tmp_path), state_dir=str(tmp_path / "state"))
    from conftest import duckdb_rows
    assert_same_rows(current.collect(), duckdb_rows(folder, streams.LIVE_EVALUATION_STREAM_SQL))
