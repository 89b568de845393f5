"""Generic building blocks: best row per key and ranked top-n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regfin.session import checkpoint_root


def best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 cols: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple.

    Written as ``min(struct(order..., cols...))`` so the pick is a partial
    aggregate: each map task keeps one candidate per key before the shuffle,
    and a key holding a large share of the rows never lands whole in one task.
    ``order`` expressions must be non-null and end in a unique column
    (usually ``_seq``) so the pick is total.
    """
    order_fields = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    payload = [F.col(c).alias(c) for c in cols]
    best = F.min(F.struct(*order_fields, *payload)).alias("__best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in cols])


def desc_int_nulls_last(c: Column) -> list[Column]:
    """Sort keys for an integer column descending with NULLs last."""
    return [F.when(c.isNull(), 1).otherwise(0), F.coalesce(-c, F.lit(0))]


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` runs as a per-partition top-n followed by a merge of
    at most ``n`` rows per partition; the rank window then sees only ``n`` rows.
    """
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def language_rank(lang: Column, order: Sequence[str] = ("1", "2")) -> Column:
    """0 for the first preferred language, 1 for the second, ... others last."""
    expr = F.lit(len(order))
    for i, code in reversed(list(enumerate(order))):
        expr = F.when(lang == code, F.lit(i)).otherwise(expr)
    return expr


def rank_within(df: DataFrame, key: str, order: Sequence[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """1-based position of each row within its ``key`` by ``order`` (which
    must be total, e.g. end in ``_seq``), without gathering a key in one task.

    Rows are range-partitioned on ``(key, order...)``, so a key holding a
    large share of the rows spans many partitions. Each partition numbers its
    rows per key; a count per (key, partition), which has at most one row per
    partition a key spans, gives each partition the number of rows of that key
    in the partitions before it.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(key), *order]
    spread = df.repartitionByRange(n, *keys).withColumn("__pid", F.spark_partition_id())
    local = spread.withColumn("__local", F.row_number().over(Window.partitionBy("__pid", key).orderBy(*order)))
    # Partition ids are only stable for one execution of the range shuffle, so
    # the numbered rows are checkpointed (in the shared checkpoint folder) and
    # both the counts and the final join read that one copy.
    checkpoint_root(spark)
    local = local.checkpoint(eager=True)
    counts = local.groupBy(key, "__pid").agg(F.max("__local").alias("__n"))
    before = Window.partitionBy(key).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    offsets = offsets.select(F.col(key).alias("__key"), F.col("__pid").alias("__at"), "__offset")
    same = F.col(key).eqNullSafe(F.col("__key")) & (F.col("__pid") == F.col("__at"))
    return (local.join(offsets, same)
            .withColumn(rank_col, (F.col("__local") + F.col("__offset")).cast("int"))
            .drop("__pid", "__local", "__offset", "__key", "__at"))


def first_rows(df: DataFrame, order: Sequence[Column], n: int, keys: DataFrame | None = None) -> DataFrame:
    """The first ``n`` rows by ``order``, for an ``n`` too large for one task.

    ``order`` is ascending, without NULLs, and no two rows are equal in it. The
    place of the ``n``-th row is found among these columns alone, which many
    tasks number; the rows up to it then pass an ordinary filter, which Spark
    moves down to the files where it can. ``keys`` may name a table that has
    the same ``order`` values and is cheaper to read."""
    if n < 1:
        return df.limit(0)
    fields = [f"k{i}" for i in range(len(order))]
    narrow = (df if keys is None else keys).select(F.lit(0).alias("all"), *[c.alias(f) for c, f in zip(order, fields, strict=True)])
    last = rank_within(narrow, "all", [F.col(f) for f in fields]).where(F.col("rank") == n).first()
    if last is None:
        return df
    upto = order[-1] <= F.lit(last[fields[-1]])
    for c, f in zip(reversed(order[:-1]), reversed(fields[:-1]), strict=True):
        upto = (c < F.lit(last[f])) | ((c == F.lit(last[f])) & upto)
    return df.where(upto)
