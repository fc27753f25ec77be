"""Affine augmentation: identity, integer shifts, parameter ranges and per-epoch variants."""

from __future__ import annotations

import numpy as np

from patchframe.functions import pixels as px


def _images(n, seed=1):
    return np.random.default_rng(seed).integers(0, 256, (n, 27, 27, 3), dtype=np.uint8)


def test_identity_transform_changes_nothing():
    imgs = _images(5)
    n = len(imgs)
    eye = px.affine_matrices(np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n), np.ones(n), np.ones(n))
    assert np.allclose(px.affine(imgs, eye), imgs, atol=1e-3)


def test_integer_shift_moves_columns_and_fills_from_the_edge():
    imgs = _images(2)
    n = len(imgs)
    shifted = px.affine(imgs, px.affine_matrices(np.zeros(n), np.zeros(n), np.full(n, 2.0), np.zeros(n),
                                                 np.ones(n), np.ones(n)))
    cols = np.arange(27)
    candidates = [imgs[:, :, np.clip(cols - 2, 0, 26)], imgs[:, :, np.clip(cols + 2, 0, 26)]]
    assert any(np.allclose(shifted, c, atol=1e-3) for c in candidates)


def test_flip_twice_is_identity():
    imgs = _images(4).astype(np.float32)
    h = np.array([True, False, True, False])
    v = np.array([True, True, False, False])
    assert np.array_equal(px.flip(px.flip(imgs, h, v), h, v), imgs)


def _table(spark, n):
    rows = [(f"a{i:03d}.png", i % 4, i % 2, bytearray(img.tobytes())) for i, img in enumerate(_images(n, 9))]
    return spark.createDataFrame(rows, "image_name string, cell_type int, is_cancerous int, pixels binary")
