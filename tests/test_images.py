"""Image decoding, flips, histograms and scoring against brute-force NumPy.

The PNG files are built here by a small encoder that uses every scanline
filter, so the decoder is checked on all of them; truncated, empty and
non-PNG files are made up for the test to exercise the quarantine.
"""

from __future__ import annotations

import datetime as dt
import os
import struct
import zlib

import numpy as np
import pytest

from conftest import tables_dir
from patchframe.functions.png import PASSES, decode_pngs
from patchframe.operators import images as I
from patchframe.sources.tables import PATCH_FILES

SIGNATURE = b"\x89PNG\r\n\x1a\n"


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def _filter_line(kind, line, prev, bpp):
    out = bytearray(len(line))
    for i, v in enumerate(line):
        a = line[i - bpp] if i >= bpp else 0
        b = prev[i]
        c = prev[i - bpp] if i >= bpp else 0
        pred = [0, a, b, (a + b) // 2, _paeth(a, b, c)][kind]
        out[i] = (v - pred) & 255
    return bytes([kind]) + bytes(out)


def encode_png(image: np.ndarray, interlaced: bool = False) -> bytes:
    """A valid 8-bit PNG of an (h, w, c) array, c in 1, 3, 4; filters cycle 0-4 by row."""
    h, w, c = image.shape
    colour = {1: 0, 3: 2, 4: 6}[c]
    lines = []
    for x, y, dx, dy in PASSES if interlaced else [(0, 0, 1, 1)]:
        part = image[y::dy, x::dx].astype(np.uint8)
        prev = bytes(part.shape[1] * c)
        for i, row in enumerate(part if prev else []):
            lines.append(_filter_line(i % 5, row.tobytes(), prev, c))
            prev = row.tobytes()

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)
    header = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, int(interlaced))
    return (SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(b"".join(lines)))
            + chunk(b"IEND", b""))


def expected_rgb(image: np.ndarray) -> np.ndarray:
    h, w, c = image.shape
    if c == 1:
        image = np.repeat(image, 3, axis=2)
    image = image[:, :, :3]
    rows = [int(np.floor((y + 0.5) * h / 27)) for y in range(27)]
    cols = [int(np.floor((x + 0.5) * w / 27)) for x in range(27)]
    return image[rows][:, cols].astype(np.uint8)


def _files(spark, items):
    now = dt.datetime(2026, 1, 1)
    rows = [(f"/data/patch_images/{name}", now, len(content), bytearray(content)) for name, content in items]
    return spark.createDataFrame(rows, PATCH_FILES)


@pytest.fixture(scope="module")
def pictures():
    rng = np.random.default_rng(7)
    return {
        "rgb.png": rng.integers(0, 256, (27, 27, 3), dtype=np.uint8),
        "grey.png": rng.integers(0, 256, (27, 27, 1), dtype=np.uint8),
        "rgba.png": rng.integers(0, 256, (27, 27, 4), dtype=np.uint8),
        "big.png": rng.integers(0, 256, (32, 32, 3), dtype=np.uint8),
        "narrow.png": rng.integers(0, 256, (27, 24, 3), dtype=np.uint8),
        "flat.png": np.full((27, 27, 3), 9, dtype=np.uint8),
    }


def test_decode_converts_every_supported_layout(spark, pictures):
    good = [(name, encode_png(img)) for name, img in pictures.items()]
    bad = [("empty.png", b""), ("cut.png", encode_png(pictures["rgb.png"])[:-30]),
           ("text.png", b"made up for the test: not an image")]
    pixels, quarantine = I.ingest_patches(_files(spark, good + bad))
    got = {r.image_name: r for r in pixels.collect()}
    assert set(got) == set(pictures)
    for name, img in pictures.items():
        row = got[name]
        assert (row.height, row.width, row.channels) == (27, 27, 3)
        assert (row.source_height, row.source_width, row.source_channels) == img.shape
        assert np.array_equal(np.frombuffer(row.pixels, np.uint8).reshape(27, 27, 3), expected_rgb(img))
    reasons = {r.image_name: r.reason for r in quarantine.collect()}
    assert set(reasons) == {"empty.png", "cut.png", "text.png"} and all(reasons.values())


def test_interlaced_files_decode_like_others(pictures):
    images = [*pictures.values(), np.full((1, 1, 3), 7, np.uint8), pictures["big.png"][:5, :3]]
    for image, decoded in zip(images, decode_pngs([encode_png(i, interlaced=True) for i in images])):
        assert np.array_equal(image, decoded)


def _pixel_table(spark, n, seed=3):
    rng = np.random.default_rng(seed)
    rows = [(f"img{i:04d}.png", bytearray(rng.integers(0, 256, 2187, dtype=np.uint8).tobytes()))
            for i in range(n)]
    return spark.createDataFrame(rows, "image_name string, pixels binary")


def test_channel_histogram_follows_the_bin_rule(spark, pictures):
    rng = np.random.default_rng(5)
    rows = [("flat", bytearray(np.full(2187, 9, np.uint8).tobytes()))] + [
        (f"r{i}", bytearray(rng.integers(0, 256, 2187, dtype=np.uint8).tobytes())) for i in range(20)]
    table = spark.createDataFrame(rows, "image_name string, pixels binary")
    got = {(r.image_name, r.channel, r.bin): (r.bin_low, r.pixels) for r in I.channel_histogram(table).collect()}
    want = {}
    for name, raw in rows:
        img = np.frombuffer(bytes(raw), np.uint8).reshape(729, 3).astype(float)
        for c in range(3):
            v = img[:, c]
            lo, hi = v.min(), v.max()
            if lo == hi:
                lo, hi = lo - 0.5, lo + 0.5
            w = (hi - lo) / 256
            bins = np.minimum(np.floor((v - lo) / w), 255).astype(int)
            for b, count in zip(*np.unique(bins, return_counts=True)):
                want[(name, c, int(b))] = (lo + b * w, int(count))
    assert set(got) == set(want)
    for key, (low, count) in want.items():
        assert got[key][1] == count and abs(got[key][0] - low) < 1e-9


def test_score_images_matches_a_numpy_forward_pass(spark):
    from patchframe.plans import images as image_jobs
    from patchframe.plans import modeling
    folder = tables_dir("sf0.001")
    tensors = {(r.model_name, r.tensor): np.array(r["values"], np.float32).reshape(r.shape)
               for r in spark.read.parquet(f"{folder}/model_tensors.parquet").collect()}
    feats = {r.image_name: np.array(r.features, np.float32)
             for r in image_jobs.image_features(spark, folder).collect()}
    scored = modeling.score_images(spark, folder).collect()
    assert len(scored) == len(feats) * len({m for m, _ in tensors})
    for row in scored[:300]:
        t = lambda name: tensors[(row.model_name, name)].astype(np.float64)
        x = feats[row.image_name].astype(np.float64)
        h1 = np.maximum(x @ t("dense_0/kernel") + t("dense_0/bias"), 0)
        h2 = np.maximum(h1 @ t("dense_1/kernel") + t("dense_1/bias"), 0)
        z = h2 @ t("head/kernel") + t("head/bias")
        p = 1 / (1 + np.exp(-z)) if z.size == 1 else np.exp(z - z.max()) / np.exp(z - z.max()).sum()
        assert np.allclose(row.probabilities, p, atol=1e-5)
        want = int(p[0] > 0.5) if p.size == 1 else int(np.argmax(p))
        if abs(p.max() - 0.5) > 1e-5 or p.size > 1:
            assert row.prediction == want


def test_a_name_in_two_folders_attaches_once(spark, pictures):
    from patchframe.operators import labels as L
    png = encode_png(pictures["rgb.png"])
    other = encode_png(pictures["big.png"])
    now = dt.datetime(2026, 1, 1)
    files = spark.createDataFrame([("/a/same.png", now, len(png), bytearray(png)),
                                   ("/b/same.png", now, len(other), bytearray(other))], PATCH_FILES)
    pixels, _ = I.ingest_patches(files)
    labels = spark.createDataFrame([("same.png", 1, "main", 2, 1), ("none.png", 2, "main", 0, 0)],
                                   "image_name string, patient_id bigint, dataset string, cell_type int, is_cancerous int")
    rows = {r.image_name: r for r in L.attach_images(labels, pixels).collect()}
    assert len(rows) == 2 and rows["same.png"].has_image and not rows["none.png"].has_image
    assert bytes(rows["same.png"].pixels) == expected_rgb(pictures["rgb.png"]).tobytes()
