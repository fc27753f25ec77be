"""Edge cases: empty and tied splits, degenerate metrics, empty training shards."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from patchframe.operators import metrics as M
from patchframe.operators import split as S


def _rows(spark, sizes):
    rows, i = [], 0
    for stratum, n in sizes.items():
        for _ in range(n):
            rows.append((f"{i:05d}.png", stratum))
            i += 1
    return spark.createDataFrame(rows, "image_name string, patient_id bigint")


def test_empty_input_gives_an_empty_split(spark):
    assert S.stratified_split(_rows(spark, {}), 0.2, "patient_id").count() == 0


def test_tied_remainders_go_to_the_smaller_stratum(spark):
    out = S.stratified_split(_rows(spark, {3: 3, 1: 3, 2: 3}), 0.5, "patient_id").collect()
    assert Counter(r.patient_id for r in out if r.split == "keep") == {1: 2, 2: 1, 3: 1}


def _pairs(spark, rows):
    return spark.createDataFrame(
        rows, "run_id string, task string, image_name string, probabilities array<double>, prediction int, truth int")


def test_a_single_true_class_leaves_auc_undefined(spark):
    pairs = _pairs(spark, [("r", "is_cancerous", f"i{i}", [p], int(p > 0.5), 1)
                           for i, p in enumerate([0.2, 0.7, 0.9])])
    counts = M.confusion_counts(pairs)
    assert M.binary_auc(counts).collect()[0].auc is None
    assert M.ranking_auc(pairs).collect()[0].auc is None
    prf = M.binary_prf(counts).collect()[0]
    assert (prf.tp, prf.fn, prf.fp, prf.tn) == (2, 1, 0, 0) and prf.precision == 1.0


def test_a_class_only_predicted_counts_in_the_macro_mean(spark):
    rows = [("r", "cell_type", "a", [0.7, 0.1, 0.1, 0.1], 0, 0),
            ("r", "cell_type", "b", [0.1, 0.7, 0.1, 0.1], 1, 0)]
    macro = M.macro_prf(M.confusion_counts(_pairs(spark, rows))).collect()[0]
    assert macro.classes == 2
    assert macro.precision == pytest.approx((1.0 + 0.0) / 2)
    assert macro.recall == pytest.approx((0.5 + 0.0) / 2)


def test_ranking_auc_with_probabilities_zero_one_and_ties(spark):
    scores = [(1, 1.0), (1, 0.5), (0, 0.5), (0, 0.0), (1, 0.0), (0, 1.0)]
    pairs = _pairs(spark, [("r", "is_cancerous", f"i{i}", [p], int(p > 0.5), t) for i, (t, p) in enumerate(scores)])
    pos = [p for t, p in scores if t == 1]
    neg = [p for t, p in scores if t == 0]
    want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert M.ranking_auc(pairs).collect()[0].auc == pytest.approx(want)
