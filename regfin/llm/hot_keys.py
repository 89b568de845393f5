"""Joining rows with one summary row per key, where a key may hold a third of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regfin.session import staged

PARTS = 1000
LEAST_ROWS = 1000


def join_summary(rows: DataFrame, summary: DataFrame, keys: Sequence[str], spread: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``summary``, which has one row per key and the number
    ``n`` of its rows. The result has all columns of both but ``n``.

    Keys with more than a thousandth of all rows are hot, so there are fewer
    than a thousand of them, and the list of their hashes can go to every task.
    Their rows are dealt by the column ``spread`` over as many parts as they
    fill, and their summary row is repeated for each. No part is larger than
    that thousandth, or ``LEAST_ROWS``, as far as ``spread`` tells rows apart.
    Rows with a NULL in a key have no summary."""
    summary = staged(summary, "key-summaries")
    share = max((summary.agg(F.sum("n")).first()[0] or 0) / PARTS, LEAST_ROWS)
    key = F.xxhash64(*keys).alias("__key")
    hot = F.broadcast(summary.where(F.col("n") > share).groupBy(key).agg(F.ceil(F.max("n") / share).alias("__parts")))

    def with_parts(df: DataFrame) -> DataFrame:
        found = df.withColumn("__key", key).join(hot, "__key", "left")
        return found.withColumn("__parts", F.coalesce("__parts", F.lit(1).cast("long"))).drop("__key")

    dealt = with_parts(rows).withColumn("__part", F.pmod(F.xxhash64(spread), F.col("__parts"))).drop("__parts")
    repeated = with_parts(summary.drop("n")).withColumn("__part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__parts") - 1))).drop("__parts")
    return dealt.join(repeated, [*keys, "__part"], how).drop("__part")
