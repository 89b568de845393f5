"""Groups against comparing all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from regfin.llm import near_duplicates
from regfin.operators.components import connected_components
from regfin.llm.texts import read_documents
from tests.llm.rows import ODD_TEXTS, documents, sentence


def shingles(text):
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(nodes, links):
    least = {n: n for n in nodes}
    while True:
        changed = False
        for a, b in links:
            m = min(least[a], least[b])
            changed |= (least[a], least[b]) != (m, m)
            least[a] = least[b] = m
        if not changed:
            return least


def groups(rows):
    sets = {r["doc_id"]: shingles(r["text"]) for r in rows}
    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    pairs = {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    least = smallest_reachable(sets, links)
    return {i: (len(s), least[i], least[i] == i) for i, s in sets.items()}


def check(spark, docs, found):
    expected = groups(docs.collect())
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found.collect()} == expected
    return expected


def test_all_documents(spark, odd):
    expected = check(spark, read_documents(spark, odd), near_duplicates.documents_in_groups(spark, odd))
    assert sum(not kept for _, _, kept in expected.values()) > 20


def test_chains_copies_and_odd_texts(spark):
    """Made-up edits: chains whose ends are not alike, a large group of near
    copies, and documents that share a passage without being alike."""
    rng = random.Random(8)
    texts = list(ODD_TEXTS)
    for _ in range(6):
        words = sentence(rng, 80).split()
        for _ in range(8):
            texts.append(" ".join(words))
            at = rng.randrange(75)
            words[at:at + 3] = sentence(rng, 3).split()
    base, passage = sentence(rng, 120).split(), sentence(rng, 60)
    for i in range(150):
        copy = list(base)
        copy[rng.randrange(120)] = f"edit{i}"
        texts += [" ".join(copy), f"{sentence(rng, 20)} {passage} {sentence(rng, 20)}"]
    texts += [texts[40]] * 5
    rng.shuffle(texts)
    docs = documents(spark, texts, first=5).cache()
    check(spark, docs, near_duplicates.near_duplicate_groups(docs))


def test_coordinates_estimate_similarity():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join([*words[:300], *(f"v{i}" for i in range(100))])]
    found, bounds = near_duplicates.shingle_sets(pa.array(texts))
    a, b = near_duplicates.signatures(found, bounds, near_duplicates._ring())
    true = len(shingles(texts[0]) & shingles(texts[1])) / len(shingles(texts[0]) | shingles(texts[1]))
    assert abs(np.mean(a == b) - true) < 0.12 and rng


@pytest.mark.parametrize("n", [0, 1, 60])
def test_components(spark, n):
    rng = random.Random(n)
    links = [(rng.randrange(100), rng.randrange(100)) for _ in range(n)] + [(200 + i, 201 + i) for i in range(n)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {x for a, b in links if a != b for x in (a, b)}
    assert {(r["node"], r["component"]) for r in found} == set(smallest_reachable(nodes, [x for x in links if x[0] != x[1]]).items())
    assert len(found) == len(nodes)


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b")], "doc_id long, text string")
    rows = sorted(map(tuple, near_duplicates.near_duplicate_groups(docs).collect()), key=str)
    assert rows == [(1, 1, 1, True), (None, 1, None, True), (None, 1, None, True)]
    assert near_duplicates.near_duplicate_groups(docs.where("false")).count() == 0


def test_links_never_outnumber_documents(spark):
    """Made-up near copies in two groups: whether they are one component already or all apart, few links join them."""
    rng = random.Random(12)
    for n in (100, 200):
        base = [sentence(rng, 100).split() for _ in range(2)]
        texts = [" ".join([*base[i % 2][:-1], f"edit{i}"]) for i in range(n)]
        docs = documents(spark, texts).select("doc_id", "text")
        for component, most in (("doc_id % 2", 0), ("doc_id", n)):
            side = docs.selectExpr("doc_id as id", "0L as host", f"{component} as component")
            links = near_duplicates.linked_in_blocks(side, side, docs, 75)
            assert links.count() <= most
            if most:
                assert connected_components(links).select("component").distinct().count() == 2
