"""Suffix order against plain sorting, and removal against counting all strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regfin.llm import repeated_passages
from regfin.llm.suffixes import suffix_order
from regfin.llm.texts import read_documents
from tests.llm.rows import ODD_TEXTS, documents, sentence


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.binary(max_size=60), st.text("ab", max_size=60).map(str.encode)))
def test_suffix_order(data):
    assert suffix_order(data, len(data) + 1).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def removed(rows, length):
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in rows]
    seen = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    out = []
    for doc_id, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\x01" * length
        spans = [i for i in range(len(t)) if gone[i] and (i == 0 or not gone[i - 1])]
        out.append((doc_id, len(t), sum(gone), len(spans), bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out)


def result(df):
    return sorted((r["doc_id"], r["n_bytes"], sum(s["stop"] - s["start"] for s in r["spans"]), len(r["spans"]), bytes(r["kept"])) for r in df.collect())


@pytest.mark.parametrize("length", [30, 200])
def test_made_up_passages(spark, length):
    rng = random.Random(length)
    shared = [sentence(rng, n) for n in (4, 7, 12, 60, 90)]
    texts = [*ODD_TEXTS, "abc" * 200, "é" * 150]
    for i in range(150):
        a, b = rng.choice(shared), rng.choice(shared)
        texts.append(f"{sentence(rng, rng.randint(0, 30))} {a[rng.randrange(9):]} {sentence(rng, 5)} {b[:rng.randint(20, 900)]}")
    docs = documents(spark, [*texts, texts[-1], texts[-2]]).cache()
    assert result(repeated_passages.drop_repeated_passages(docs, length)) == removed(docs.collect(), length)


def test_all_documents(spark, sf001):
    docs = read_documents(spark, sf001)
    assert result(repeated_passages.drop_repeated_passages(docs)) == removed(docs.collect(), 200)
    assert repeated_passages.drop_repeated_passages(docs.where("false")).count() == 0


def test_crowded_anchor(spark, monkeypatch):
    """One short passage with different text next to it in thousands of documents: no sort gets them all."""
    rng, sort = random.Random(5), repeated_passages.repeats_by_sorting

    def small_sort(passages, *rest):
        assert sum(map(len, passages)) < 2 * repeated_passages.CHUNK_BYTES
        return sort(passages, *rest)

    monkeypatch.setattr(repeated_passages, "repeats_by_sorting", small_sort)
    shared = sentence(rng, 50)[:190]
    side = lambda: ("%080x" % rng.getrandbits(320)).replace("a", "é")
    sides = [(side(), side()) for _ in range(9000)]
    texts = [a + shared + b for a, b in sides]
    for i in range(0, 400, 4):  # partly equal neighbours, at one side or both
        (a, b), (c, d) = sides[i], sides[i + 1]
        texts += [c + shared + b[:rng.randrange(80)] + "-" + d, a[rng.randrange(80):] + shared + c, "+" + a[-4:] + shared + b[:6] + "+"]
    docs = documents(spark, [*texts, *texts[:50]]).cache()
    assert result(repeated_passages.drop_repeated_passages(docs)) == removed(docs.collect(), 200)


def test_crowded_anchor_makes_few_rows(spark, monkeypatch):
    """Many documents share most of their text: no step has a row for each string in each of them."""
    rows, write = {}, repeated_passages.staged

    def counted(df, name):
        written = write(df, name)
        rows[name] = written.count()
        return written

    monkeypatch.setattr(repeated_passages, "staged", counted)
    rng = random.Random(6)
    shared, sides = sentence(rng, 50)[:150], [sentence(rng, 40)[:130] for _ in range(90)]
    texts = [a[rng.randrange(60):] + shared + b[:rng.randrange(70, 130)] + f" {i}" for i in range(9000) for a, b in [rng.sample(sides, 2)]]
    docs = documents(spark, texts).cache()
    done = repeated_passages.drop_repeated_passages(docs)
    joins = [line for line in done._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert joins and not any("string#" in line for line in joins)
    assert rows["passages"] > 3 * repeated_passages.CHUNK_BYTES // 400
    assert rows["sorted-once"] <= rows["passages"] and rows["sorted-twice"] <= 2 * rows["passages"]
    assert result(done) == removed(docs.collect(), 200)


def test_texts_without_id(spark):
    rng = random.Random(8)
    shared, own = sentence(rng, 80), [sentence(rng, 300) for _ in range(4)]
    texts = [own[0][:1000] + shared + own[0][1000:], own[1], own[2] + shared, own[3], own[3], None, ""]
    docs = spark.createDataFrame([(None, t) for t in texts] + [(7, own[1][300:900])], "doc_id long, text string")
    found = repeated_passages.drop_repeated_passages(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(0)))
    assert result(found) == removed([{"doc_id": r["doc_id"] or 0, "text": r["text"]} for r in docs.collect()], 200)
