"""Review jobs and reports whose reference is not one SQL statement."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duckdb_rows, tables_dir
from pyspark.sql import functions as F

from patchframe.operators import review as RV
from patchframe.plans import common, review, splits
from patchframe.plans.common import CURRENT_LABELS_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_label_changes_equal_a_comparison_of_two_label_tables(spark, folder):
    where = tables_dir(folder)
    runs = duckdb_rows(where, "SELECT run_id, task, started_at AT TIME ZONE 'UTC' FROM model_runs WHERE status = 'completed'")
    expected = []
    for run_id, task, start in runs:
        earlier = f"FROM (SELECT * FROM cell_labels WHERE received_at <= TIMESTAMPTZ '{start}+00') AS cell_labels"
        then = CURRENT_LABELS_SQL.replace("FROM cell_labels", earlier)
        counts = duckdb_rows(where, f"""
            SELECT count(t.image_name), count(*) FILTER (t.{task} <> n.{task}),
                   count(*) FILTER (n.image_name IS NULL), count(*) FILTER (t.image_name IS NULL)
            FROM (SELECT * FROM ({then}) WHERE dataset = 'main') t
            FULL JOIN (SELECT * FROM ({CURRENT_LABELS_SQL}) WHERE dataset = 'main') n USING (image_name)""")
        expected.append((run_id, task, start, *counts[0]))
    assert expected
    assert_same_rows(review.labels_changed_since_run(spark, where).collect(), expected)


def test_thresholds_at_the_ends_of_the_scale(spark):
    # Made-up scores: sure ones at 0 and 1, ties, and a run without a cancerous image.
    rows = [("a", 1.0, 1), ("a", 1.0, 0), ("a", 0.0, 1), ("b", 0.5, 1), ("b", 0.5, 0), ("b", 0.7, 0), ("c", 0.4, 0)]
    pairs = spark.createDataFrame(rows, "run_id string, p double, truth int").select(
        "run_id", F.lit("is_cancerous").alias("task"), F.array("p").alias("probabilities"), "truth")
    found = {r.run_id: (r.threshold, r.flagged, r.found) for r in RV.recall_thresholds(pairs).collect()}
    assert found == {"a": (0.0, 3, 2), "b": (0.5, 3, 1)}
    half = {r.run_id: (r.threshold, r.flagged, r.found) for r in RV.recall_thresholds(pairs, 0.5).collect()}
    assert half == {"a": (1.0, 2, 1), "b": (0.5, 3, 1)}


def test_split_reports_cover_all_images(spark):
    folder = tables_dir("sf0.01")
    rows = splits.patient_split_report(spark, folder).collect()
    assert len(rows) == 6
    images = {scheme: sum(r.images for r in rows if r.scheme == scheme) for scheme in ("patient", "stratified")}
    summary = {r.split: (r.images, r.patients) for r in splits.split_summary(spark, folder).collect()}
    assert {r.split: (r.images, r.patients) for r in rows if r.scheme == "stratified"} == summary
    assert images["patient"] == images["stratified"]
    assert all(abs(r.fibroblast + r.inflammatory + r.epithelial + r.others - 1) < 1e-9 for r in rows if r.images)
    retrain = {r.split: r for r in splits.test_rows_in_retrain(spark, folder).collect()}
    assert {s: retrain[s].images for s in summary} == {s: n for s, (n, _) in summary.items()}
    assert retrain["extra"].images > 0 and abs(sum(r.share for r in retrain.values()) - 1) < 1e-9


def test_runs_are_compared_alike_in_one_table_and_in_several(spark, monkeypatch):
    pairs = common.pairs(spark, tables_dir("odd"))
    one = RV.run_comparison(pairs).collect()
    monkeypatch.setattr(RV, "COMPARED_RUNS", 3)
    monkeypatch.setattr(RV, "COMPARED_IMAGES", 7)
    assert one and sorted(RV.run_comparison(pairs).collect()) == sorted(one)
    assert RV.run_comparison(pairs.where("false")).count() == 0
