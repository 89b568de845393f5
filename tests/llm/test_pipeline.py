"""Every stage's decisions take effect, and clean documents pass."""

from __future__ import annotations

import random

import corpus_pipeline
from regfin.llm.texts import read_documents
from regfin.session import staged
from tests.llm.rows import sentence


def test_stages(spark, odd):
    docs, rows = read_documents(spark, odd), {}
    toxic = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{odd}/labels.parquet").collect()}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, staged(stage(spark, docs, odd), name.replace(" ", "-"))
        if name != "sequence packing":
            assert docs.schema.simpleString() == before.schema.simpleString()
            rows[name] = [r["doc_id"] for r in docs.collect()]
    all_ids = {r["doc_id"] for r in read_documents(spark, odd).collect()}
    gone = all_ids - set(rows["toxicity"])
    assert gone and sum(toxic.get(i) == 0 for i in gone) <= 2
    assert sorted(rows["repeated lines"]) == sorted(rows["toxicity"])
    assert set(rows["near duplicates"]) < set(rows["repeated lines"]) and len(rows["near duplicates"]) == len(set(rows["near duplicates"]))
    assert set(rows["source mixing"]) <= set(rows["near duplicates"]) and len(rows["source mixing"]) > len(set(rows["source mixing"]))
    pieces = docs.collect()
    assert sorted(r["doc_id"] for r in pieces if r["piece"] == 0) == sorted(rows["source mixing"])
    assert all(len(r["ids"]) == r["length"] for r in pieces)
    assert corpus_pipeline.run(spark, odd).count() == len(pieces)


def test_one_row_of_each_group(spark):
    rng = random.Random(3)
    a, b, c, d, e = (sentence(rng, 200) for _ in range(5))
    rows = [(1, a), (1, a), (1, a), (None, a + " more"), (None, b), (None, b), (None, b + " more"), (None, c), (2, d), (3, d), (3, d), (4, e), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string").repartition(3)
    left = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(x for x in left if x[0] and x[1]) == [(1, a), (2, d), (4, e)]
    unnamed = [t for i, t in left if i is None]
    assert len(unnamed) == 2 and c in unnamed and {b, b + " more"} & set(unnamed)
    assert (5, None) in left and (6, "") in left and len(left) == 7
