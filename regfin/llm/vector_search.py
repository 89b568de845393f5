"""Exact top-k search by inner product, in tiles.

Queries and candidates are dealt into blocks of bounded size. Every pair of a
query block and a candidate block is one matrix product in one task, which
keeps only the best few of each query; the short lists are then merged in
steps.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regfin.session import staged

QUERY_ROWS = 1024
TILE_ROWS = 8192
FAN_IN = 32
EXACT = 2.0 ** 53  # whole numbers up to here are exact in a double


def best_of_tile(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k highest products of each query with the rows other than its own;
    ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    largest = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(rows.shape[1], 1)
    if largest * (len(ids) + 1) < EXACT:
        # One number holds the score and, below it, the place among equal scores.
        keys = queries @ rows.T
        keys *= len(ids)
        keys -= np.arange(len(ids))
        keys[query_ids[:, None] == ids] = -np.inf
        kept = min(k, len(ids))
        top = np.argpartition(-keys, kept - 1, axis=1)[:, :kept]
        found = np.take_along_axis(keys, top, axis=1)
        q, at = np.nonzero(np.isfinite(found))
        place = top[q, at]
        score = (found[q, at] + place) / len(ids)
        return pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[place], "score": np.rint(score).astype(np.int64)})
    whole = [[int(x) for x in row] for row in rows]
    out = []
    for query_id, query in zip(query_ids.tolist(), queries, strict=True):
        numbers = [int(x) for x in query]
        scored = sorted((-sum(a * b for a, b in zip(numbers, row, strict=True)), i) for row, i in zip(whole, ids.tolist(), strict=True) if i != query_id)
        out += [(query_id, i, -s) for s, i in scored[:k]]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def search(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """Each query's k best vectors: (query_id, rank, vec_id, score).

    ``vectors`` has vec_id and embedding; each component x counts as
    floor(scale * x), so scores are whole numbers and exact. Queries are the rows for which
    ``is_query`` holds, candidates all rows with another vec_id; ties go to
    the smaller vec_id. Vectors that are NULL, empty or hold a NULL or
    non-finite component take no part, nor do rows without an id; of rows that
    repeat an id the smallest vector counts. Vectors of different lengths are
    not compared.
    """
    value = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", number)
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("v"), is_query.alias("asks"))
    rows = staged(rows.groupBy("vec_id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")), "vectors")
    n, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    tiles, blocks = math.ceil(n / TILE_ROWS) or 1, math.ceil(asked / QUERY_ROWS) or 1
    # Blocks by hash: even in size, and the same on every run.
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    length = F.size("v").alias("length")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("vec_id", "v", length, deal(tiles).alias("tile"), every(blocks).alias("block"))
    queries = (rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("v").alias("query"), length, deal(blocks).alias("block"))
               .select("*", every(tiles).alias("tile")))

    def multiply(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "tile": []})
        found = best_of_tile(np.stack(left["query"]), left["query_id"].to_numpy(), np.stack(right["v"]), right["vec_id"].to_numpy(), k)
        return found.assign(tile=key[2])

    cell = ["length", "block", "tile"]
    lists = queries.groupBy(cell).cogroup(candidates.groupBy(cell)).applyInPandas(
        multiply, "query_id long, vec_id long, score long, tile int")
    best = lambda keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    while tiles > FAN_IN:
        lists = lists.withColumn("tile", F.floor(F.col("tile") / FAN_IN).cast("int"))
        lists = lists.withColumn("rank", best(["query_id", "tile"])).where(F.col("rank") <= k).drop("rank")
        tiles = math.ceil(tiles / FAN_IN)
    return lists.withColumn("rank", best(["query_id"])).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors of every 50th embedding."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    return search(vectors, F.col("vec_id") % 50 == 0)
