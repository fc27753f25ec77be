"""Published metric values recovered exactly from their confusion counts, and trial rankings."""

from __future__ import annotations

import json

import pytest

from patchframe.operators import metrics as M

# Published binary results: test-set confusion counts and the metrics reported for them.
BINARY = {
    "baseline": ((1042, 130, 122, 686), (0.840686, 0.849010, 0.844828, 0.869044)),
    "cnn": ((1056, 116, 85, 723), (0.861740, 0.894802, 0.877960, 0.897913)),
    "tuned_cnn": ((1160, 12, 471, 337), (0.965616, 0.417079, 0.582541, 0.703420)),
    "deep_mlp": ((837, 335, 46, 762), (0.694622, 0.943069, 0.800000, 0.828617)),
    "combined": ((1086, 86, 122, 686), (0.888601, 0.849010, 0.868354, 0.887816)),
}


def _pairs(spark, cells):
    """Evaluation pairs expanded from (run, task, truth, prediction, count) cells."""
    rows = []
    for run, task, truth, prediction, count in cells:
        probs = [0.9 if prediction else 0.1] if task == "is_cancerous" else [
            0.7 if k == prediction else 0.1 for k in range(4)]
        rows += [(run, task, f"{run}-{truth}-{prediction}-{i}", probs, prediction, truth) for i in range(count)]
    return spark.createDataFrame(
        rows, "run_id string, task string, image_name string, probabilities array<double>, prediction int, truth int")


def test_binary_metrics_match_the_published_values(spark):
    cells = []
    for run, ((tn, fp, fn, tp), _) in BINARY.items():
        cells += [(run, "is_cancerous", 0, 0, tn), (run, "is_cancerous", 0, 1, fp),
                  (run, "is_cancerous", 1, 0, fn), (run, "is_cancerous", 1, 1, tp)]
    counts = M.confusion_counts(_pairs(spark, cells))
    prf = {r.run_id: r for r in M.binary_prf(counts).collect()}
    auc = {r.run_id: r.auc for r in M.binary_auc(counts).collect()}
    for run, ((tn, fp, fn, tp), (p, r, f, a)) in BINARY.items():
        got = prf[run]
        assert (got.tn, got.fp, got.fn, got.tp) == (tn, fp, fn, tp)
        assert (round(got.precision, 6), round(got.recall, 6), round(got.f1, 6), round(auc[run], 6)) == (p, r, f, a)


def test_collapsed_four_class_model(spark):
    cells = [("collapsed", "cell_type", k, 2, n) for k, n in enumerate([366, 525, 808, 281])]
    counts = M.confusion_counts(_pairs(spark, cells))
    macro = M.macro_prf(counts).collect()[0]
    assert (round(macro.precision, 6), macro.recall, round(macro.f1, 6)) == (0.10202, 0.25, 0.144907)
    assert macro.classes == 4
    assert M.macro_auc(counts).collect()[0].auc == pytest.approx(0.5)
    grid = M.confusion_matrix(counts).collect()
    assert len(grid) == 16 and sum(r.images for r in grid) == 1980


# The ten trials of the two small searches: (filters, rate, score); the cell type search
# has a three-way tie on its lowest score.
TRIALS = {
    "cancer": [(64, 0.01, 0.686879), (32, 0.01, 0.594240), (64, 0.0001, 0.877379),
               (32, 0.0001, 0.873842), (128, 0.001, 0.889843)],
    "cell_type": [(96, 0.01, 0.405760), (32, 0.01, 0.405760), (128, 0.01, 0.405760),
                  (96, 0.001, 0.729998), (64, 0.0001, 0.700017)],
}
