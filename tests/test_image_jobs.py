"""Image and model jobs over the sf0.01 tables, checked against brute-force Python.

Decoded pixels and clean labels come from the ingest jobs, which have their
own tests; everything derived from them is recomputed here directly.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from conftest import tables_dir
from patchframe.plans import images, ingest, profiling, splits, tuning


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.01")


@pytest.fixture(scope="module")
def decoded(spark, folder):
    return {r.image_name: r for r in ingest.ingest_patches(spark, folder).collect()}


@pytest.fixture(scope="module")
def clean(spark, folder):
    return {r.image_name: r for r in ingest.ingest_labels(spark, folder).collect()}


def _pixels(row):
    return np.frombuffer(row.pixels, np.uint8)


def test_attach_images_flags_labels_without_an_image(spark, folder, decoded, clean):
    got = {r.image_name: r for r in images.attach_images(spark, folder).collect()}
    assert set(got) == set(clean)
    for name, row in got.items():
        assert row.has_image == (name in decoded)
        assert (row.pixels is None) == (name not in decoded)
        if name in decoded:
            assert bytes(row.pixels) == bytes(decoded[name].pixels)
        assert (row.patient_id, row.cell_type, row.is_cancerous) == (
            clean[name].patient_id, clean[name].cell_type, clean[name].is_cancerous)


def test_image_dimensions_count_source_shapes(spark, folder, decoded):
    want = Counter((r.source_width, r.source_height, r.source_channels) for r in decoded.values())
    got = {(r.width, r.height, r.channels): r.images for r in images.image_dimensions(spark, folder).collect()}
    assert got == dict(want)


def test_image_features_divide_each_byte_by_255(spark, folder, decoded):
    rows = images.image_features(spark, folder).collect()
    assert {r.image_name for r in rows} == set(decoded)
    for r in rows[:100]:
        want = _pixels(decoded[r.image_name]).astype(np.float32) / np.float32(255)
        assert np.array_equal(np.array(r.features, np.float32), want)


def _main_with_image(decoded, clean):
    return {n: r for n, r in clean.items() if r.dataset == "main" and n in decoded}


def test_class_channel_histogram_pools_every_pixel(spark, folder, decoded, clean):
    labelled = _main_with_image(decoded, clean)
    counts = defaultdict(int)
    per_class = Counter(r.cell_type for r in labelled.values())
    for name, r in labelled.items():
        px = _pixels(decoded[name]).reshape(-1, 3)
        for c in range(3):
            for v, k in zip(*np.unique(px[:, c], return_counts=True)):
                counts[(r.cell_type, c, int(v))] += int(k)
    got = images.class_channel_histogram(spark, folder).collect()
    assert {(r.cell_type, r.channel, r.value): r.pixels for r in got} == dict(counts)
    assert all(r.images == per_class[r.cell_type] for r in got)


def test_quartiles_lie_within_the_rank_bound(spark, folder, decoded, clean):
    labelled = _main_with_image(decoded, clean)
    values = defaultdict(list)
    for name, r in labelled.items():
        px = _pixels(decoded[name]).reshape(-1, 3)
        for c in range(3):
            values[(r.cell_type, c)].append(px[:, c])
    got = {(r.cell_type, r.channel): r for r in images.approx_intensity_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for key, parts in values.items():
        v = np.sort(np.concatenate(parts))
        n = v.size
        for p, q in ((0.25, got[key].q25), (0.5, got[key].q50), (0.75, got[key].q75)):
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right")
            assert lo <= p * n + 0.01 * n and hi >= p * n - 0.01 * n


def test_duplicate_images_group_equal_pixels(spark, folder, decoded, clean):
    groups = defaultdict(list)
    for name, r in decoded.items():
        groups[bytes(r.pixels)].append(name)
    want = {}
    for names in groups.values():
        if len(names) > 1:
            names = sorted(names)
            labels = {(clean[n].cell_type, clean[n].is_cancerous) for n in names if n in clean}
            want[names[0]] = (names, len(names), len(labels) > 1)
    got = {r.first_image: (list(r.image_names), r.images, r.conflicting)
           for r in images.duplicate_images(spark, folder).collect()}
    assert got == want


def test_one_hot_targets_use_the_training_classes(spark, folder):
    rows = splits.one_hot_labels(spark, folder).collect()
    assigned = {r.image_name: r for r in splits.assign_splits(spark, folder).collect()}
    classes = sorted({r.cell_type for r in assigned.values() if r.split == "train"})
    assert {r.image_name for r in rows} == set(assigned)
    for r in rows:
        assert list(r.classes) == classes
        assert list(r.target) == [1.0 if c == assigned[r.image_name].cell_type else 0.0 for c in classes]


def test_normalized_params_equal_the_parsed_config(spark, folder):
    import ast
    raw = {r.run_id: r.params for r in spark.read.parquet(f"{folder}/model_runs.parquet").collect()}
    for r in tuning.normalize_model_params(spark, folder).collect():
        text = raw[r.run_id]
        try:
            want = json.loads(text)
        except ValueError:
            want = ast.literal_eval(text)
        want = json.loads(json.dumps(want))
        assert json.loads(r.params_json) == want
        layers = want.get("layers") if isinstance(want, dict) else None
        assert r.layers == (len(layers) if isinstance(layers, list) else None)
        lr = (want.get("optimizer") or {}).get("config", {}).get("learning_rate") if isinstance(want, dict) else None
        assert r.learning_rate == lr


def test_model_store_round_trip_is_bit_exact(spark, folder):
    source = {(r.model_name, r.tensor): r for r in spark.read.parquet(f"{folder}/model_tensors.parquet").collect()}
    got = {(r.model_name, r.tensor): r for r in ingest.model_store_roundtrip(spark, folder).collect()}
    assert set(got) == set(source)
    for key, r in got.items():
        assert list(r.shape) == list(source[key].shape)
        assert np.array_equal(np.array(r["values"], np.float32).view(np.uint32),
                              np.array(source[key]["values"], np.float32).view(np.uint32))
        assert r.size == int(np.prod(r.shape)) == len(r["values"])


def test_approx_distinct_images_within_five_percent(spark, folder):
    from conftest import duckdb_rows
    exact = dict(duckdb_rows(folder, profiling.IMAGE_KEYS_PER_DATASET_SQL))
    got = {r.dataset: r.images for r in profiling.approx_distinct_images(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_split_summary_counts_each_set(spark, folder, clean):
    assigned = splits.assign_splits(spark, folder).collect()
    want = {}
    for r in assigned:
        images, patients, cancerous = want.get(r.split, (0, set(), 0))
        want[r.split] = (images + 1, patients | {r.patient_id}, cancerous + (clean[r.image_name].is_cancerous == 1))
    got = {r.split: (r.images, r.patients, r.cancerous) for r in splits.split_summary(spark, folder).collect()}
    assert got == {s: (n, len(p), c) for s, (n, p, c) in want.items()}


def test_first_per_class_is_the_smallest_name(spark, folder, decoded, clean):
    labelled = _main_with_image(decoded, clean)
    want = {}
    for name, r in labelled.items():
        if r.cell_type not in want or name.encode() < want[r.cell_type].encode():
            want[r.cell_type] = name
    got = {r.cell_type: (r.image_name, r.cell_type_name) for r in splits.first_per_class(spark, folder).collect()}
    names = ["fibroblast", "inflammatory", "epithelial", "others"]
    assert got == {k: (v, names[k]) for k, v in want.items()}
