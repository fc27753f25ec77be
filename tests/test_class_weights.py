"""Training with weighted classes."""

from __future__ import annotations

import numpy as np
from conftest import tables_dir
from patchframe.plans import modeling


def test_balanced_training_reports_every_cell_type(spark):
    rows = modeling.train_balanced_classes(spark, tables_dir("sf0.001"), preset="baseline_nn", epochs=1).collect()
    assert sorted((r.training, r.cell_type) for r in rows) == [(t, k) for t in ("balanced", "plain") for k in range(4)]
    plain, balanced = ({r.cell_type: r for r in rows if r.training == t} for t in ("plain", "balanced"))
    total = sum(r.train_images for r in plain.values())
    shares = [r.weight * r.train_images for r in balanced.values() if r.train_images]
    assert total and abs(sum(shares) - total) < 1e-6 and max(shares) - min(shares) < 1e-6
    for k in range(4):
        assert (plain[k].train_images, plain[k].test_images) == (balanced[k].train_images, balanced[k].test_images)
        assert plain[k].weight == (1 if plain[k].train_images else None) and 0 <= balanced[k].f1 <= 1
