"""Likeness of fingerprints against plain sets of paragraphs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from regfin.llm import fingerprints
from tests.llm.rows import ODD_TEXTS, documents, sentence


def test_recovered_differences_equal_set_differences():
    rng = np.random.default_rng(1)
    pools = [rng.integers(0, 2 ** 64, n, np.uint64) for n in (0, 1, 5, 40, 900, 5000)]
    left, right = [], []
    for pool in pools:
        for share in (0.0, 0.3, 0.9, 1.0):
            left.append(pool[rng.random(len(pool)) < 0.8])
            right.append(np.unique(np.concatenate([left[-1][rng.random(len(left[-1])) < share], rng.integers(0, 2 ** 64, int(len(pool) * (1 - share)), np.uint64)])))
    flat = lambda sets: (np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets]))
    found = fingerprints.likeness(flat(left), flat(right), len(left))
    sets = [(set(a.tolist()), set(b.tolist())) for a, b in zip(left, right, strict=True)]
    assert np.allclose(found, [len(a & b) / len(a | b) if a | b else 1 for a, b in sets])


def test_sums_taken_for_single_digests_do_no_harm(monkeypatch):
    """With a check of a few bits many sums pass for digests; the search still ends, with the right number."""
    narrow = lambda digests: fingerprints.mix(digests, 5).astype(np.uint32) & np.uint32(3)
    monkeypatch.setattr(fingerprints, "check_value", narrow)
    rng = np.random.default_rng(7)
    left, right = ([rng.integers(0, 2 ** 64, 40, np.uint64) for _ in range(400)] for _ in range(2))
    for a, b, shared in zip(left, right, rng.integers(0, 41, 400), strict=True):
        b[:shared] = a[:shared]
    flat = lambda sets: (np.concatenate([np.sort(s) for s in sets]), np.repeat(np.arange(len(sets)), 40))
    found = fingerprints.likeness(flat(left), flat(right), 400)
    want = [len(set(a.tolist()) & set(b.tolist())) / len(set(a.tolist()) | set(b.tolist())) for a, b in zip(left, right, strict=True)]
    assert np.allclose(found, want)


def test_paragraphs_follow_words_not_positions():
    rng = random.Random(2)
    text = "\n".join(sentence(rng, 12) for _ in range(30))
    whole, moved, other = (set(fingerprints.paragraph_digests(pa.array([t]))[0].tolist()) for t in (text, "some new words first " + text, sentence(rng, 300)))
    assert len(whole & moved) >= len(whole) - 1 and not whole & other


def test_versions(spark):
    rng = random.Random(4)
    texts = [*ODD_TEXTS, *(sentence(rng, 60) for _ in range(50))]
    docs = documents(spark, texts).selectExpr("*", "text as same", "concat(text, ' and more words') as longer", "'nothing of it' as other", "1 as fingerprint")
    rows = fingerprints.compare_versions(docs, "text", ["same", "longer", "other"]).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["fingerprint"] == r["same_fingerprint"] and r["same_likeness"] == 1
        assert 0 <= r["other_likeness"] <= r["longer_likeness"] <= 1 or not (r["text"] or "").strip()
        if r["doc_id"] >= len(ODD_TEXTS):
            assert r["longer_likeness"] > 0.7 and r["longer_fingerprint"] != r["fingerprint"]
    assert fingerprints.compare_versions(docs.where("false"), "text", ["same"]).count() == 0
