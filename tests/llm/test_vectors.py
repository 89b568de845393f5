"""Search results against the whole table of products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from regfin.llm import vector_search


def nearest(rows, k=5, every=50):
    kept = {i: [int(np.floor(256 * float(x))) for x in v] for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for q in (i for i in kept if i % every == 0):
        scored = sorted((-sum(a * b for a, b in zip(kept[q], v)), i) for i, v in kept.items() if i != q and len(v) == len(kept[q]))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_embeddings(spark, odd):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    assert sorted(map(tuple, vector_search.nearest_embeddings(spark, odd).collect())) == nearest(rows)


@pytest.mark.parametrize("scale", [1.0, 3e6])
def test_ties_odd_vectors_and_small_tiles(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_search, "TILE_ROWS", 5)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 3)
    monkeypatch.setattr(vector_search, "FAN_IN", 4)
    rng = np.random.default_rng(0)
    rows = [(i, (rng.integers(-2, 3, 3) * scale).tolist()) for i in range(200)]
    rows += [(200, None), (250, []), (300, [1.0, None, 2.0]), (350, [1.0, float("nan"), 0.0]), (400, [float("inf"), 0.0, 0.0]), (450, [1.0, 2.0]), (None, [1.0, 1.0, 1.0])]
    vectors = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], "vec_id long, embedding array<double>, rank int, v string")
    assert sorted(map(tuple, vector_search.search(vectors, F.col("vec_id") % 50 == 0).collect())) == nearest(rows)


def test_few_rows(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert list(map(tuple, vector_search.search(vectors, F.col("vec_id") == 0).collect())) == [(0, 1, 1, 256 * 512)]
    assert vector_search.search(vectors.where("false"), F.col("vec_id") == 0).count() == 0
