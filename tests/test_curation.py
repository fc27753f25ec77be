"""Label history, withdrawn patients and the queue of images to label."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from conftest import assert_same_rows, duckdb_rows, tables_dir
from pyspark.sql import functions as F

from patchframe.operators import curation as C
from patchframe.plans import common, curation
from patchframe.plans.common import CURRENT_LABELS_SQL, CURRENT_SCORES_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_restores_the_label_table_of_any_time(spark, folder):
    where = tables_dir(folder)
    periods = curation.label_history(spark, where).collect()
    times = [t for t, in duckdb_rows(where, "SELECT DISTINCT received_at AT TIME ZONE 'UTC' AS t FROM cell_labels ORDER BY t")]
    for time in [*times[:: max(len(times) // 8, 1)], times[-1]]:
        earlier = f"FROM (SELECT * FROM cell_labels WHERE received_at <= TIMESTAMPTZ '{time}+00') AS cell_labels"
        then = duckdb_rows(where, "SELECT image_name, patient_id, cell_type, is_cancerous, dataset "
                                  f"FROM ({CURRENT_LABELS_SQL.replace('FROM cell_labels', earlier)})")
        held = [(r[0], *r[3:]) for r in periods if r.valid_from <= time and (r.valid_to is None or time < r.valid_to)]
        assert_same_rows(held, then)


def test_history_of_repeated_withdrawn_and_undated_labels(spark):
    def row(name, code, day, patient=1):
        names = ["fibroblast", "inflammatory", "epithelial", "others"]
        return name, patient, code, names[code], 0, "main", None, day and f"2024-01-0{day} 00:00:00"

    rows = [row("a.png", 0, 1), row(" a.PNG", 0, 2), row("a.png", 1, 3), row("a.png", 1, 4, None), row("a.png", 1, 5),
            row("b.png", 2, None), row("c.png", 2, None), row("c.png", 3, 2)]
    raw = spark.createDataFrame([r[:6] + (None, r[7]) for r in rows], "image_name string, patient_id long, cell_type int, "
                                "cell_type_name string, is_cancerous int, dataset string, annotated_at string, received_at string")
    raw = raw.withColumns({c: F.col(c).cast("timestamp") for c in ("annotated_at", "received_at")})
    found = [(r.image_name, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day, r.cell_type)
             for r in C.label_history(raw.union(raw)).collect()]
    assert sorted(found, key=str) == sorted([("a.png", 1, 3, 0), ("a.png", 3, 4, 1), ("a.png", 5, None, 1), ("b.png", None, None, 2),
                                             ("c.png", 2, None, 3)], key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_withdrawal_equals_reference_sql(spark, folder):
    where = tables_dir(folder)
    assert_same_rows(curation.withdraw_patients(spark, where).collect(), duckdb_rows(where, curation.WITHDRAW_PATIENTS_SQL))


def test_nothing_of_a_withdrawn_patient_is_left(spark):
    labels = spark.createDataFrame([("a.png", 1), (" a.PNG", 2), ("b.png", 2), ("b.png", 2), (None, 1), (None, 3), ("c.png", None)],
                                   "image_name string, patient_id long")
    files = spark.createDataFrame([("/x/a.png",), ("/x/b.png",), ("b.png",), (None,)], "path string")
    gone = C.withdrawn_images(labels, [1, 99])
    kept, _ = C.keep_and_withdraw(labels, gone, [1, 99])
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([("b.png", 2), ("b.png", 2), (None, 3), ("c.png", None)], key=str)
    assert C.withdrawn_images(kept, [1, 99]).count() == 0
    assert sorted((r.path for r in C.keep_and_withdraw(files, gone, [1])[0].collect()), key=str) == ["/x/b.png", None, "b.png"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_queue_equals_brute_force(spark, folder):
    where = tables_dir(folder)
    patients = dict(duckdb_rows(where, f"SELECT image_name, patient_id FROM ({CURRENT_LABELS_SQL}) WHERE dataset = 'extra'"))
    votes = defaultdict(list)
    for name, p in duckdb_rows(where, f"SELECT image_name, probabilities FROM ({CURRENT_SCORES_SQL}) WHERE task = 'cell_type'"):
        votes[name].append(p)
    pictures = {}
    for r in common.pixels(spark, where).select("image_name", "pixels").collect():
        if r.image_name in patients and r.image_name in votes:
            pictures[bytes(r.pixels)] = min(r.image_name, pictures.get(bytes(r.pixels), r.image_name))
    expected = []
    for name in pictures.values():
        means = np.round(np.mean(votes[name], axis=0), 9)
        second, first = np.sort(means)[-2:]
        expected.append((round(first - second, 9), name, patients[name], int(means.argmax())))
    expected = [(i + 1, name, patient, best, margin) for i, (margin, name, patient, best) in enumerate(sorted(expected))]
    assert expected
    assert_same_rows(curation.annotation_queue(spark, where, 10_000).collect(), expected)
    assert_same_rows(curation.annotation_queue(spark, where, 3).collect(), expected[:3])
