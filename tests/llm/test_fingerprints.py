"""Fingerprints against a plain version of I-Match."""

from __future__ import annotations

from collections import Counter

import numpy as np

from patchframe.llm import fingerprints


def test_texts_with_the_same_lexicon_terms_share_a_fingerprint_in_a_small_corpus(spark):
    random = np.random.default_rng(8)
    common, rare = [f"the{i}" for i in range(5)], [f"term{i}" for i in range(200)]
    texts = [" ".join([*common, *random.choice(rare, 12)]) for _ in range(78)]
    texts += [" ".join(reversed(texts[0].split())).upper(), texts[1] + " the1 seenonce"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_texts(
        made, fingerprints.build_lexicon(made), ["doc_id"]).collect()}
    sets = [set(t.lower().split()) for t in texts]
    counts = Counter(w for words in sets for w in words)
    terms = [frozenset(w for w in words if 1 < counts[w] <= fingerprints.FEW_TEXTS) for words in sets]
    assert all(terms) and terms[0] == terms[78] and terms[1] == terms[79]
    for i in range(80):
        assert not found[i].startswith("text-")
        assert all((terms[i] == terms[j]) == (found[i] == found[j]) for j in range(80))
