"""Skipping rows early whose id is not among a few wanted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 20
BITS_PER_ID = 8


def matching(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in the one column of ``ids``.

    A bitmap of hashed ids, of at most ``MAX_WORDS`` numbers whatever the
    input, goes to every task and drops most other rows before the join has to
    shuffle them. With more ids than it can tell apart it drops fewer rows.
    """
    ids = ids.toDF("__id").distinct()
    words = min(MAX_WORDS, max(1, ids.count() * BITS_PER_ID // 64))
    word = lambda x: F.pmod(F.xxhash64(x), F.lit(words))
    bit = lambda x: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(x), F.lit(64)))
    bitmap = ids.groupBy(word("__id").alias("__word")).agg(F.bit_or(bit("__id")).alias("__bits"))
    near = df.join(F.broadcast(bitmap), word(key) == F.col("__word")).where(F.col("__bits").bitwiseAND(bit(key)) != 0)
    # Not a semi join: the optimizer would move that below the bitmap, and every row would be shuffled.
    return near.join(ids, F.col(key) == F.col("__id")).select(*df.columns)
