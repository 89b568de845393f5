"""Source shares against step-by-step resharing, and budgets met."""

from __future__ import annotations

import re

import pytest

from regfin.llm import mixing
from regfin.llm.texts import read_documents
from tests.llm.rows import ODD_TEXTS, documents


def shares(sizes, weights=(5, 2, 1), most=3):
    """Reshare by weight what exceeds a limit until no source does."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        rest, open_ = total - sum(capped.values()), [s for s in order if s not in capped]
        target = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if target[s] > most * sizes[s] + 1e-6]
        if not over:
            return capped | target
        capped |= {s: most * sizes[s] for s in over}


def check(rows, docs):
    texts = {r["doc_id"]: r for r in docs}
    sizes = {}
    for r in docs:
        sizes[r["source"]] = sizes.get(r["source"], 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
    target, taken, largest = shares(sizes), dict.fromkeys(sizes, 0), dict.fromkeys(sizes, 0)
    assert len(rows) == len(docs)
    for r in rows:
        source = r["source"]
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]]["text"] or ""))
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(target[source])
        assert r["taken"] == r["size"] * r["copies"] and 0 <= r["copies"] <= 3
        taken[source] += r["taken"]
        largest[source] = max(largest[source], r["size"])
    for source in sizes:
        assert abs(taken[source] - target[source]) <= largest[source] / 2 + 1


def test_made_up_sources(spark):
    texts = [*ODD_TEXTS, *("w " * (i * 7 % 90) for i in range(900))]
    docs = documents(spark, texts).withColumn("source", mixing.F.expr("case when doc_id < 30 then 'tiny' when doc_id % 50 = 0 then null when doc_id % 3 = 0 then 'a' else 'Ü' end")).cache()
    mix = mixing.mix_sources(docs)
    check(mix.collect(), docs.collect())
    assert sorted(mixing.mix_sources(docs.repartition(7)).collect(), key=str) == sorted(mix.collect(), key=str)


def test_all_documents(spark, odd):
    check(mixing.mixed_documents(spark, odd).collect(), read_documents(spark, odd).collect())


def test_without_rows_or_words(spark):
    assert mixing.mix_sources(documents(spark, ["a"]).where("false")).count() == 0
    assert [r["taken"] for r in mixing.mix_sources(documents(spark, [None, ""])).collect()] == [0, 0]
