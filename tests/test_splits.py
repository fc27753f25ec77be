"""Splits, batches and samples: exact quotas, determinism and group laws."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from patchframe.operators import split as S


def _rows(spark, sizes):
    rows, i = [], 0
    for patient, n in sizes.items():
        for _ in range(n):
            rows.append((f"{i:06d}.png", patient, i % 4, int(i % 3 == 0)))
            i += 1
    return spark.createDataFrame(rows, "image_name string, patient_id bigint, cell_type int, is_cancerous int")


def quotas(sizes, fraction):
    """Kept rows per stratum by the largest-remainder rule, computed directly."""
    total = sum(sizes.values())
    held = math.ceil(fraction * total - 1e-12)
    kept = total - held
    base = {s: n * kept // total for s, n in sizes.items()}
    rem = {s: n * kept % total for s, n in sizes.items()}
    left = kept - sum(base.values())
    for s in sorted(sizes, key=lambda s: (-rem[s], s))[:left]:
        base[s] += 1
    return base


SIZES = {1: 2, 2: 3, 3: 5, 4: 11, 5: 40, 1001: 400, 7: 9}


def test_stratified_split_keeps_the_exact_quota_per_stratum(spark):
    rows = _rows(spark, SIZES)
    out = S.stratified_split(rows, 0.2, "patient_id", seed=2002).collect()
    kept = Counter(r.patient_id for r in out if r.split == "keep")
    assert dict(kept) == {s: q for s, q in quotas(SIZES, 0.2).items() if q}
    again = S.stratified_split(rows.repartition(5, "image_name"), 0.2, "patient_id", seed=2002).collect()
    assert {r.image_name: r.split for r in out} == {r.image_name: r.split for r in again}
    other = S.stratified_split(rows, 0.2, "patient_id", seed=7).collect()
    assert {r.image_name: r.split for r in out} != {r.image_name: r.split for r in other}


def test_leftover_slots_are_dealt_over_many_strata(spark):
    sizes = {p: 2 + p * p % 5 for p in range(1, 900)}  # many equal remainders
    strata = spark.createDataFrame(list(sizes.items()), "patient_id long, n long")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        for fraction in (0.2, 0.25, 0.013):
            kept = S.split_quotas(strata, fraction, "patient_id")
            assert {r.patient_id: r.keep for r in kept.collect()} == quotas(sizes, fraction)
            assert kept.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set(setting, before)
    assert S.split_quotas(strata.where("false"), 0.2, "patient_id").count() == 0


def test_a_stratum_with_one_row_fails_naming_it(spark):
    from pyspark.errors import SparkRuntimeException
    with pytest.raises(SparkRuntimeException, match="fewer than two rows: 99"):
        S.stratified_split(_rows(spark, {1: 5, 99: 1}), 0.2, "patient_id").collect()


def test_train_val_test_sizes_follow_the_quota_rule(spark):
    sizes = {p: n for p, n in zip(range(1, 61), [2 + (p * 37) % 300 for p in range(1, 61)])}
    sizes[60] += 9896 - sum(sizes.values())
    assert sum(sizes.values()) == 9896
    out = S.train_val_test_split(_rows(spark, sizes)).collect()
    counts = Counter(r.split for r in out)
    assert counts == {"train": 5937, "val": 1979, "test": 1980}
    assert len({r.image_name for r in out}) == 9896


def test_patient_split_never_splits_a_patient(spark):
    out = S.group_split(_rows(spark, SIZES), "patient_id", seed=2002).collect()
    per_patient = {}
    for r in out:
        per_patient.setdefault(r.patient_id, set()).add(r.split)
    assert all(len(s) == 1 for s in per_patient.values())
    grown = S.group_split(_rows(spark, {**SIZES, 8: 30}), "patient_id", seed=2002).collect()
    assert {r.patient_id: r.split for r in out} == {
        r.patient_id: r.split for r in grown if r.patient_id in SIZES}


def test_epoch_batches_cover_each_image_once_per_epoch(spark):
    rows = _rows(spark, {1: 70, 2: 3})
    out = S.epoch_batches(rows.select("image_name"), epochs=3, batch_size=32).collect()
    for epoch in (1, 2, 3):
        these = [r for r in out if r.epoch == epoch]
        assert sorted(r.image_name for r in these) == sorted(r.image_name for r in rows.collect())
        assert sorted(Counter(r.batch for r in these).values()) == [9, 32, 32]
    orders = [tuple(sorted((r.batch, r.image_name) for r in out if r.epoch == e)) for e in (1, 2)]
    assert orders[0] != orders[1]


def test_sample_per_class_takes_min_k_n_per_class(spark):
    rows = _rows(spark, {1: 30, 2: 3}).where("cell_type < 3 OR image_name = '000003.png'")
    counts = Counter(r.cell_type for r in rows.collect())
    out = S.sample_per_class(rows, k=9, seed=4).collect()
    got = Counter(r.cell_type for r in out)
    assert got == {c: min(9, n) for c, n in counts.items()}
    assert len({r.image_name for r in out}) == len(out)


def test_split_leakage_counts_patients_in_two_sets(spark):
    from conftest import tables_dir
    from patchframe.plans import splits
    folder = tables_dir("sf0.01")
    assigned = splits.assign_splits(spark, folder).collect()
    per = Counter((r.patient_id, r.split) for r in assigned)
    want = {}
    for a, b in [("test", "train"), ("test", "val"), ("train", "val")]:
        both = [p for p in {p for p, _ in per} if (p, a) in per and (p, b) in per]
        want[(a, b)] = (len(both), sum(per[(p, a)] + per[(p, b)] for p in both))
    got = {(r.split_a, r.split_b): (r.shared_patients, r.shared_images)
           for r in splits.split_leakage(spark, folder).collect()}
    assert got == want
