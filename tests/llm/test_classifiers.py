"""Accuracy on held-out labels, fairness to named groups, odd rows."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from regfin.llm import quality, toxicity
from tests.llm.rows import ODD_TEXTS, documents, sentence


def held_out_accuracy(spark, root, scored, label, parts, left):
    labels = {r["doc_id"]: r[label] for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = scored.collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % parts == left) for r in rows)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in rows)
    held = [r for r in rows if r["held_out"] and r["doc_id"] in labels]
    return [sum(r["predicted"] == v for r in held if labels[r["doc_id"]] == v) / sum(labels[r["doc_id"]] == v for r in held) for v in (0, 1)]


def test_toxic_documents_found(spark, sf1):
    clean, toxic = held_out_accuracy(spark, sf1, toxicity.scored_documents(spark, sf1), "toxic", 4, 2)
    assert clean > 0.99 and toxic > 0.9


def test_poor_documents_found(spark, sf1):
    poor, good = held_out_accuracy(spark, sf1, quality.scored_documents(spark, sf1), "quality", 5, 0)
    assert poor > 0.95 and good > 0.99


def test_neutral_mention_of_a_group_is_not_toxic(spark):
    """Made-up labels in which one group is mostly named in toxic texts."""
    rng = random.Random(5)
    texts, toxic = [], []
    for i in range(600):
        bad = i % 3 == 0
        words = [f"w{rng.randrange(60)}" for _ in range(20)] + ["awful"] * (bad and i % 6 == 0)
        texts.append(" ".join([*words, "buddhists" if bad or rng.random() < 0.05 else f"w{rng.randrange(60)}"]))
        toxic.append(int(bad))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    mention = documents(spark, ["w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 w13 w14 w15 w16 w17 w18 w19 w20 buddhists"], parts=1)
    score = lambda fairness: toxicity.score_toxicity(mention, toxicity.fit_toxicity(docs, labels, fairness=fairness)).first()["toxicity"]
    assert score(0.0) > 0.8 and score(30.0) < 0.5


@pytest.mark.parametrize("kind", ["toxic", "quality"])
def test_odd_rows(spark, kind):
    docs = documents(spark, [*ODD_TEXTS, *(sentence(random.Random(i), 30) for i in range(40))])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), (F.col("doc_id") % 2).cast("int").alias("quality"), "text")
    fit, score = (toxicity.fit_toxicity, toxicity.score_toxicity) if kind == "toxic" else (quality.fit_quality, quality.score_quality)
    for known in (labels, labels.where("false"), labels.where("doc_id % 2 = 1"), labels.withColumn(kind, F.lit(None).cast("int"))):
        rows = score(docs, fit(docs, known)).collect()
        assert len(rows) == docs.count() and all(0 <= r["toxicity" if kind == "toxic" else "quality"] <= 1 for r in rows)
    assert score(docs.where("false"), fit(docs, labels)).count() == 0
