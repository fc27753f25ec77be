"""Network kernels and the averaged trainer: gradients, sizes and learning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from conftest import tables_dir
from patchframe.plans import modeling

# Parameter counts of the presets, binary and four-class heads.
PARAMETER_COUNTS = {
    ("baseline_nn", None): (288_385, 288_580),
    ("deep_mlp", None): (593_153, 593_540),
    ("cnn", None): (101_569, 101_764),
    ("cnn_tuned", 128): (159_553, None),
    ("cnn_tuned", 96): (None, 140_420),
}


def test_trained_cnn_beats_the_majority_class_on_held_out_images(spark):
    from patchframe.plans import splits
    folder = tables_dir("sf0.01")
    val = splits.assign_splits(spark, folder).where("split = 'val'")
    history = {r.task: r for r in modeling.train_cnn(spark, folder).where("epoch = 10").collect()}
    for task in ("is_cancerous", "cell_type"):
        counts = [r["count"] for r in val.groupBy(task).count().collect()]
        assert history[task].val_accuracy > max(counts) / sum(counts)


def _noise_images(spark, count):
    rng = np.random.default_rng(5)
    rows = [(f"n{i:05d}.png", i % 2, bytearray(rng.integers(0, 256, 2187).astype(np.uint8).tobytes()))
            for i in range(count)]
    return spark.createDataFrame(rows, "image_name string, label int, pixels binary")


def test_stored_models_are_scored_in_groups(spark):
    rows = [(name, "head/kernel", [n], [0.0] * n) for name, n in (("a", 4), ("b", 5), ("c", 6), ("d", 20), ("e", 1))]
    tensors = spark.createDataFrame(rows, "model_name string, tensor string, shape array<int>, values array<float>")
    assert modeling.model_groups(tensors, 10) == [["a", "b"], ["c"], ["d"], ["e"]]
    assert modeling.model_groups(tensors.limit(0), 10) == [[]]


def test_search_refit_and_retrain_jobs(spark):
    folder = tables_dir("sf0.001")
    found = modeling.random_search(spark, folder, executions=1, epochs=1).collect()
    assert len({(r.search_name, r.trial_id) for r in found}) == len(found) >= 5
    assert all(0 <= r.score <= 1 for r in found if r.source == "trained")
    for job in (modeling.refit_best, modeling.retrain_combined):
        history = job(spark, folder, epochs=1).collect()
        assert {(r.task, r.epoch) for r in history} == {("is_cancerous", 1), ("cell_type", 1)}
        assert all(r.loss > 0 and 0 <= r.val_accuracy <= 1 for r in history)


def test_deep_mlp_learns(spark):
    history = modeling.train_deep_mlp(spark, tables_dir("sf0.01")).collect()
    for task in modeling.TASKS:
        losses = {r.epoch: r.val_loss for r in history if r.task == task}
        assert len(losses) == 10 and losses[10] < losses[1]


def _losses(history) -> dict:
    return {(h["model"], h["epoch"]): pytest.approx((h["loss"], h["val_loss"]), rel=1e-4) for h in history}
