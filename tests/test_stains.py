"""Evened-out staining against a plain NumPy version."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from conftest import tables_dir

from patchframe.operators import stains
from patchframe.plans import images

IMAGES = "image_name string, patient_id long, pixels binary"


def plain(rows):
    """Every image with its patient's bytes moved to the mean and spread of all."""
    patients = defaultdict(list)
    for _, patient, data in rows:
        patients[patient].append(np.frombuffer(bytes(data), np.uint8).reshape(-1, 3))
    everyone = np.concatenate([p for group in patients.values() for p in group]).astype(float)
    own = {k: np.concatenate(v).astype(float) for k, v in patients.items()}
    out = {}
    for name, patient, data in rows:
        values, mine = np.frombuffer(bytes(data), np.uint8).reshape(-1, 3), own[patient]
        spread = mine.std(axis=0)
        flat = mine.min(axis=0) == mine.max(axis=0)
        new = everyone.mean(axis=0) + np.where(flat, 0, (values - mine.mean(axis=0)) * everyone.std(axis=0) / np.where(flat, 1, spread))
        out[name] = np.clip(np.floor(new + 0.5), 0, 255).astype(np.uint8).tobytes()
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_the_plain_version(spark, folder):
    where = tables_dir(folder)
    attached = images.attach_images(spark, where).where("has_image").select("image_name", "patient_id", "pixels").collect()
    found = images.normalize_stains(spark, where).collect()
    assert {r.image_name: bytes(r.pixels) for r in found} == plain(attached) and len(found) == len(attached)


def test_flat_colours_one_patient_and_no_images(spark):
    random = np.random.default_rng(2)
    noisy = [random.integers(0, 256, 2187, np.uint8).tobytes() for _ in range(3)]
    rows = [("a", 1, noisy[0]), ("b", 1, noisy[1]), ("c", 2, bytes([9, 200, 77]) * 729), ("d", 3, noisy[2]), ("e", 3, noisy[2])]
    found = {r.image_name: bytes(r.pixels) for r in stains.normalize_stains(spark.createDataFrame(rows, IMAGES)).collect()}
    assert found == plain(rows) and found["d"] == found["e"]
    alone = stains.normalize_stains(spark.createDataFrame(rows[:2], IMAGES)).collect()
    assert {r.image_name: bytes(r.pixels) for r in alone} == {"a": noisy[0], "b": noisy[1]}
    assert stains.normalize_stains(spark.createDataFrame([], IMAGES)).count() == 0
