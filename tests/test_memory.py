"""Kernels keep their memory small however many images one Arrow batch holds."""

from __future__ import annotations

import pickle
import struct
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
from patchframe.operators import images as I
from patchframe.operators import stains as S

IMAGES = 3000


def _batch(**columns) -> pa.RecordBatch:
    pixels = np.random.default_rng(1).integers(0, 256, (IMAGES, 2187), np.uint8)
    return pa.RecordBatch.from_pydict({"image_name": [f"{i}.png" for i in range(IMAGES)],
                                       "pixels": [row.tobytes() for row in pixels], **columns})


def _peak_mb(work) -> float:
    """Most memory in use while all output of ``work`` is made and dropped."""
    tracemalloc.start()
    try:
        for _ in work:
            pass
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


class _Shared:
    """Stands in for a broadcast."""

    def __init__(self, models: dict):
        self.value = pickle.dumps(models)


def test_class_counts_memory_does_not_grow_with_the_batch():
    assert _peak_mb(I._class_count_batches([_batch(cell_type=[i % 4 for i in range(IMAGES)])])) < 40


def test_histogram_memory_does_not_grow_with_the_batch():
    assert _peak_mb(I._histogram_batches([_batch()])) < 150


def test_stain_memory_does_not_grow_with_the_batch():
    lists = {name: [[1.0, 2.0, 3.0]] * IMAGES for name in ("mean", "spread", "all_mean", "all_spread")}
    batch = _batch(patient_id=[i % 7 for i in range(IMAGES)], **lists)
    assert _peak_mb(S._sum_batches([batch])) < 40
    assert _peak_mb(S._restain_batches([batch])) < 40


def _grey_png() -> bytes:
    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    lines = np.random.default_rng(1).integers(0, 256, (200, 201), np.uint8)
    lines[:, 0] = 1
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", 200, 200, 8, 0, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(lines.tobytes())) + chunk(b"IEND", b""))


def test_decoding_memory_does_not_grow_with_the_batch():
    files = pa.RecordBatch.from_pydict({"path": [f"{i}.png" for i in range(IMAGES)], "content": [_grey_png()] * IMAGES})
    assert _peak_mb(I._decode_batches([files])) < 100
