"""Mixing sources to target weights, measured in words.

Documents get a fixed pseudo-random number. For each source the words below a
threshold of that number make up its share; the threshold is found from
histograms: words are summed by source and hash bucket, and only the bucket in
which the budget ends is looked at again, in finer buckets. Nothing is sorted
and no document moves to another machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regfin.llm.texts import WORD_PATTERN, read_documents
from regfin.session import staged

BUCKET_BITS = 12
LEVELS = 4
HASH_BITS = BUCKET_BITS * LEVELS


def source_targets(totals: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Target words of each source: (source, source_size, target).

    Sources in code-point order, NULL last, take the weights in turn and share
    the sum of all sizes. No target exceeds ``most`` times its source's size;
    what is cut there goes to the others by weight. A source is therefore
    either at its limit or at weight times a common level, and sources reach
    their limits in the order of limit over weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    ranked = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double"))
    ranked = ranked.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    ranked = ranked.withColumn("reach", F.col("cap") / F.col("weight"))
    by_reach = Window.orderBy("reach", F.col("source").isNull(), "source")
    full = F.coalesce(F.sum("cap").over(by_reach.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_reach.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = ranked.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    fits = F.when(F.col("level") <= F.col("reach"), F.struct("reach", "level"))
    levels = levels.withColumn("common", F.min(fits).over(everything)["level"])
    target = F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def document_number() -> Column:
    """The pseudo-random number of a document, from doc_id and text alone."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def copies(number: Column) -> Column:
    """How often the mix takes a document with that number, given its source's row of ``source_cuts``."""
    return F.col("whole") + (number < F.col("below")).cast("int")


def source_cuts(sized: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """One row per source: its size and target, how many whole times it takes
    all documents (``whole``), and the number under which it takes them once
    more (``below``). ``sized`` has source, number and size."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(totals, weights, most).withColumn("whole", F.least(whole, F.lit(most)).cast("int"))
    cut = staged(targets.withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
                 .withColumn("below", F.lit(0).cast("long")), "cut")
    for level in range(1, LEVELS + 1):
        cut = staged(_refine(sized, cut, HASH_BITS - BUCKET_BITS * level, last=level == LEVELS), "cut")
    return cut.select(F.col("source").alias("of"), "source_size", "target", "whole", "below")


def sized_documents(docs: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    return staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", document_number().alias("number"), size.alias("size")), "sized")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """How often the mix takes each document: one row per input row with
    doc_id, source, size (words), source_size, target, copies, taken.

    A source takes all its documents as many whole times as its target allows
    and part of them once more. ``taken`` is size times copies; copies never
    exceed ``most``. The choice depends on doc_id and text alone, so reruns
    agree; rows equal in both are chosen together. A NULL text has no words,
    a NULL source is a source of its own, and other columns are ignored.
    """
    sized = sized_documents(docs)
    chosen = sized.join(source_cuts(sized, weights, most), F.col("source").eqNullSafe(F.col("of")))
    return (chosen.withColumn("copies", copies(F.col("number")))
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))


def mixed_rows(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it (see
    ``mix_sources``). Rows join one small row per source, so texts stay put."""
    cuts = source_cuts(sized_documents(docs), weights, most).select(F.struct("of", "whole", "below").alias("__cut"))
    taken = docs.withColumn("__number", document_number()).join(cuts, F.col("source").eqNullSafe(F.col("__cut.of")))
    times = F.col("__cut.whole") + (F.col("__number") < F.col("__cut.below")).cast("int")
    return taken.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), times))).select(*docs.columns)


def _refine(sized: DataFrame, cut: DataFrame, shift: int, last: bool) -> DataFrame:
    """Move each source's threshold up to the finer bucket in which its budget ends."""
    edge = cut.select(F.col("source").alias("of"), "below", "budget")
    bucket = F.shiftright("number", shift)
    inside = (F.col("source").eqNullSafe(F.col("of")) & (F.col("budget") > 0)
              & (F.shiftright("number", shift + BUCKET_BITS) == F.shiftright("below", shift + BUCKET_BITS)))
    sums = (sized.join(edge, inside).groupBy("of", "budget", bucket.alias("bucket")).agg(F.sum("size").alias("words")))
    so_far = Window.partitionBy("of").orderBy("bucket")
    sums = sums.withColumn("through", F.sum("words").over(so_far))
    # The last bucket goes in when that leaves the source nearer to its target.
    limit = F.col("budget") + (F.col("words") / 2 if last else F.lit(0))
    taken = sums.groupBy("of").agg(
        F.min(F.when(F.col("through") > limit, F.col("bucket"))).alias("next"), F.max("bucket").alias("top"),
        F.coalesce(F.max(F.when(F.col("through") <= limit, F.col("through"))), F.lit(0)).alias("found"))
    found = cut.join(taken, F.col("source").eqNullSafe(F.col("of")), "left")
    below = F.shiftleft(F.coalesce(F.col("next"), F.col("top") + 1), shift)
    return found.select("source", "source_size", "target", "whole", (F.col("budget") - F.coalesce("found", F.lit(0))).alias("budget"),
                        F.coalesce(below, F.col("below")).alias("below"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents with source weights 5, 2, 1."""
    return (mix_sources(read_documents(spark, root))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))
