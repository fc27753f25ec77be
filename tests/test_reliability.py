"""Calibrated scores, ensembles and intervals over patients."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import assert_same_rows, duckdb_rows, tables_dir
from pyspark.sql import functions as F

from patchframe.operators import reliability as RL
from patchframe.plans import reliability

PAIRS = "run_id string, task string, image_name string, patient_id long, p double, truth int"


def made(spark, rows):
    return spark.createDataFrame(rows, PAIRS).select("*", F.array("p").alias("probabilities"), (F.col("p") > 0.5).cast("int").alias("prediction"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(reliability.calibrate_scores, reliability.CALIBRATE_SCORES_SQL),
                                      (reliability.ensemble_models, reliability.ENSEMBLE_MODELS_SQL)])
def test_equals_reference_sql(spark, folder, job, sql):
    where = tables_dir(folder)
    expected = duckdb_rows(where, sql)
    assert expected
    assert_same_rows(job(spark, where).collect(), expected)


def test_calibration_merges_only_what_breaks_the_order(spark):
    rows = [("a", "is_cancerous", str(i), 1, p, t) for i, (p, t) in enumerate([(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)])]
    rows += [("b", "is_cancerous", "x", 1, None, 1), ("c", "cell_type", "y", 1, 0.5, 1)]
    found = sorted(map(tuple, RL.calibrate_scores(made(spark, rows)).collect()))
    assert found == [("a", 0.1, 0.1, 1, 0, 0.0), ("a", 0.2, 0.3, 2, 1, 0.5), ("a", 0.4, 0.4, 1, 1, 1.0)]


def test_intervals_follow_a_plain_bootstrap(spark):
    random = np.random.default_rng(3)
    rows = []
    for patient in range(1500):  # so many that a run is dealt into groups
        for image in range(1 + patient % 4):
            truth = int(random.random() < 0.4)
            rows.append(("many", "is_cancerous", f"{patient}-{image}", patient,
                         float(random.random() < (0.8 if truth else 0.1 + 0.5 * (patient % 7 == 0))), truth))
    rows += [("one", "is_cancerous", str(i), 5, i / 4, i % 2) for i in range(5)]
    found = {(r.run_id, r.metric): r for r in RL.metric_intervals(made(spark, rows), 400).collect()}
    assert len(found) == 8
    cells = np.zeros((1500, 2))  # right, all
    for run, _, _, patient, p, truth in rows:
        if run == "many":
            cells[patient] += (int(p > 0.5) == truth, 1)
    sums = np.array([cells[random.integers(1500, size=1500)].sum(axis=0) for _ in range(4000)])
    shares = np.sort(sums[:, 0] / sums[:, 1])
    got = found["many", "accuracy"]
    assert got.patients == 1500 and abs(got.value - cells[:, 0].sum() / cells[:, 1].sum()) < 1e-12
    assert shares[20] <= got.low <= shares[200] and shares[-200] <= got.high <= shares[-20]
    assert all(r.low == r.high == r.value for (run, _), r in found.items() if run == "one")


def test_intervals_of_all_runs_enclose_their_metrics(spark):
    where = tables_dir("odd")
    found = reliability.metric_intervals(spark, where, 200).collect()
    report = {r[0]: r for r in duckdb_rows(where, reliability.ENSEMBLE_MODELS_SQL)}
    assert {r.run_id for r in found} == set(report) and len(found) == 4 * len(report)
    for r in found:
        assert r.low <= r.high
        if r.metric in ("accuracy", "f1"):
            assert abs(r.value - report[r.run_id][3 if r.metric == "accuracy" else 5]) < 1e-9
    assert sorted(reliability.metric_intervals(spark, where, 200).collect()) == sorted(found)
