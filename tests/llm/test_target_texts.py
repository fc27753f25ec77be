"""Search, resampling and decontamination against test items, each compared with brute force; all texts are made up."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import pytest

from patchframe.llm import decontamination, ranked_search, resampling

DOCS = "doc_id long, text string, item_id string, score string, n_words string"
ITEMS = "item_id long, text string, doc_id string"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def items():
    rng = random.Random(3)
    made = [" ".join(f"w{rng.randrange(60)}" for _ in range(n)) for n in (30, 12, 10, 9, 3)]
    return [(i, t, "clash") for i, t in enumerate([*made, None, "", "?!", made[0] + ", " + made[1], "É é w1"])]


@pytest.fixture(scope="module")
def docs(items):
    rng = random.Random(4)
    filler = lambda n: "".join(f"w{rng.randrange(400)}" + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    texts = [None, "", " \n?", "w1", "W1 É", filler(30), *[filler(rng.randrange(80)) for _ in range(60)]]
    texts += [filler(20) + items[i][1].upper() + "." + filler(9) for i in (0, 1, 2, 3, 4, 8)]
    texts += [items[0][1], items[0][1] + "x", "x" + items[0][1], items[0][1].replace("w", "-w"), "x" * 300 + " " + filler(40) + "y" * 49]
    texts += [filler(200_000) + items[2][1]]  # a very long text
    rows = [(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)]
    return rows + rows[-3:-1] + [(None, items[1][1], None, None, None)]  # repeated rows, and one without an id


def test_ranked_documents_equal_brute_force(spark, docs, items, monkeypatch):
    counts = [(d[0], collections.Counter(words_of(d[1]))) for d in docs]
    filled, length = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = collections.Counter(t for _, c in counts for t in c)
    expected = []
    for item_id, text, _ in items:
        found = []
        for doc_id, own in counts:
            norm = 50 + 50 * sum(own.values()) * filled // length
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 20 * norm)) for t in set(words_of(text)) if own[t])
            if score and doc_id is not None:
                found.append((-score, doc_id))
        expected += [(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(found)[:7])]
    table, wanted = spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items + items[:1], ITEMS)
    assert sorted(map(tuple, ranked_search.rank_documents(table, wanted, 7).collect())) == sorted(expected)
    monkeypatch.setattr(ranked_search, "RUN_ENTRIES", 100)  # many runs per task, read entry by entry
    monkeypatch.setattr(ranked_search, "FIRST_READ", 1)
    assert sorted(map(tuple, ranked_search.rank_documents(table, wanted, 7, pass_bytes=200).collect())) == sorted(expected)
    assert ranked_search.rank_documents(table.where("false"), wanted).count() == 0
    assert ranked_search.rank_documents(table, wanted.where("false")).count() == 0


def test_drawn_documents_equal_brute_force(spark, docs, items, monkeypatch):
    def features(text):
        own = words_of(text)
        return [zlib.crc32(f.encode()) % 100 for f in own + [f"{a} {b}" for a, b in zip(own, own[1:])]]

    corpus, target = (collections.Counter(f for row in rows for f in features(row[1])) for rows in (docs, items))
    total, aimed = sum(corpus.values()) + 100, sum(target.values()) + 100
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * total / ((corpus[b] + 1) * aimed))) for b in range(100)}
    expected, eligible = [], []
    for doc_id, text, *_ in docs:
        own = features(text)
        weight = sum(gain[f] for f in own) // len(own) if own else 0
        draw = int(hashlib.sha256(f"5:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        expected.append([doc_id, len(own), weight, score, None])
        if len(words_of(text)) >= 20 and doc_id is not None:
            eligible.append(expected[-1])
    eligible.sort(key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(eligible[: 60 * len(eligible) // 100]):
        row[4] = place + 1
    table, wanted = spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS)
    for samples in (resampling.SAMPLES, 5):
        monkeypatch.setattr(resampling, "SAMPLES", samples)
        drawn = resampling.resample_documents(table, wanted, 60, 5, buckets=100).collect()
        assert sorted(map(repr, map(tuple, drawn))) == sorted(repr(tuple(r)) for r in expected)
    assert resampling.resample_documents(table.where("false"), wanted).count() == 0
    assert resampling.resample_documents(table, wanted.where("false")).count() == len(docs)


def test_passages_equal_brute_force(spark, docs, items):
    windows = collections.defaultdict(set)
    for item_id, text, _ in items:
        own = words_of(text)
        for i in range(max(len(own) - 10, 0) + 1 if own else 0):
            windows[tuple(own[i: i + 10])].add(str(item_id))
    expected = []
    for doc_id, text, *_ in docs:
        own, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if owners := windows.get(tuple(own[i: i + size])):
                    hit |= set(range(i, i + size))
                    found |= owners
        expected.append((doc_id, len(own), len(hit), sorted(found)))
    assert sum(1 for row in expected if row[2]) > 8
    table, wanted = spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items + items[:1], ITEMS)
    for pass_bytes in (decontamination.PASS_BYTES, 150):
        found = decontamination.find_passages(table, wanted, pass_bytes=pass_bytes).collect()
        assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert decontamination.find_passages(table.where("false"), wanted).count() == 0
    assert {r.n_hit for r in decontamination.find_passages(table, wanted.where("false")).collect()} == {0}
