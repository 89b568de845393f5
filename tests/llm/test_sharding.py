"""Shards are near equal, gapless, and keep copies together."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from regfin.llm.sharding import ROW_OVERHEAD, shard_documents, sharded_documents, write_shards
from tests.llm.rows import ODD_TEXTS, documents, sentence


def size(text) -> int:
    return len((text or "").encode()) + ROW_OVERHEAD


def check(rows, shards: int) -> list[int]:
    """Places are gapless from 0; returns the bytes of all shards."""
    slots, held = defaultdict(list), [0] * shards
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        held[r["shard"]] += r["size"]
    for found in slots.values():
        assert sorted(found) == list(range(len(found)))
    return held


def test_shards_of_near_equal_bytes_with_copies_together(spark):
    rng = random.Random(2)
    texts = [sentence(rng, rng.randint(1, 80)) for _ in range(1500)]
    texts += rng.sample(texts, 300) + list(ODD_TEXTS)
    rows = shard_documents(documents(spark, texts, parts=5), 7).collect()
    held = check(rows, 7)
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert all(r["size"] == size(texts[r["doc_id"]]) and r["text_crc32"] == zlib.crc32((texts[r["doc_id"]] or "").encode()) for r in rows)
    mean = sum(held) / 7
    assert max(abs(h - mean) for h in held) < 0.06 * mean
    where = defaultdict(set)
    for r in rows:
        where[texts[r["doc_id"]] or ""].add(r["shard"])
    assert all(len(s) == 1 for s in where.values())


def test_a_text_that_fills_half_of_the_table_is_parted(spark):
    rng = random.Random(4)
    texts = [sentence(rng, 30) for _ in range(1000)] + [sentence(rng, 30)] * 1000
    rows = shard_documents(documents(spark, texts), 10).collect()
    held = check(rows, 10)
    assert max(held) < 1.03 * sum(held) / 10 and min(held) > 0.97 * sum(held) / 10


def test_repeated_rows_and_missing_ids(spark):
    docs = documents(spark, ["a b", "c"] * 20)
    docs = docs.union(docs).union(docs.withColumn("doc_id", docs.doc_id * None))
    rows = shard_documents(docs, 4).collect()
    assert len(rows) == 120 and sum(r["doc_id"] is None for r in rows) == 40
    held = check(rows, 4)
    assert max(held) - min(held) <= 2 * size("a b")


def test_few_or_no_rows(spark):
    assert shard_documents(documents(spark, ["x"]).limit(0), 24).collect() == []
    assert len(check(shard_documents(documents(spark, ["x", None, "y" * 9]), 24).collect(), 24)) == 24
    assert {r["shard"] for r in shard_documents(documents(spark, ["x", "y"]), 1).collect()} == {0}


def test_whole_documents_are_written_once(spark, tmp_path):
    rng = random.Random(6)
    texts = [sentence(rng, 40) for _ in range(400)] + [None]
    docs = documents(spark, texts)
    report = write_shards(docs, str(tmp_path / "out"), 4, files=2).collect()
    assert sum(r["rows"] for r in report) == len(texts) and sum(r["bytes"] for r in report) == sum(map(size, texts))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(back.drop("shard").collect(), key=lambda r: r["doc_id"]) == sorted(docs.collect(), key=lambda r: r["doc_id"])
    assert all(len(list((tmp_path / "out" / f"shard={i}").glob("*.parquet"))) == 2 for i in range(4))


def test_query_columns(spark, sf001):
    df = sharded_documents(spark, sf001)
    assert df.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    check(df.collect(), 24)
