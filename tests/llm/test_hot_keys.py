"""The join that splits hot keys against an ordinary one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regfin.llm.hot_keys import LEAST_ROWS, join_summary


@pytest.mark.parametrize("how", ["inner", "left"])
def test_equals_an_ordinary_join(spark, how):
    # A key with a third of all rows, one with two rows, a NULL, and many of one row.
    rows = spark.range(20_000).selectExpr("id as doc_id", "case when id % 3 = 0 then 'hot' when id < 5 then 'few' when id = 5 then null else concat('k', id) end as key")
    summary = rows.where("key like 'hot' or key like 'few' or key like '%7'").groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("last"))
    got = join_summary(rows, summary, ["key"], "doc_id", how)
    want = rows.join(summary.drop("n"), "key", how)
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert join_summary(rows.limit(0), summary.limit(0), ["key"], "doc_id", how).collect() == []


def test_no_task_gets_a_hot_key_whole(spark):
    rows = spark.range(20_000).selectExpr("id as doc_id", "'hot' as key")
    summary = rows.groupBy("key").agg(F.count("*").alias("n"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = join_summary(rows, summary, ["key"], "doc_id").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) > 4 and max(r["count"] for r in sizes) < 10 * LEAST_ROWS
