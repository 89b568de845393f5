"""Shards of near equal size, cut where a histogram of the bytes says.

Histogram sort: documents are ordered by a hash of their text. One count tells
how many bytes lie below each of many candidate boundaries; around every wanted
boundary the candidates are then set closer, until one is near enough. Only
then do rows move, once. Equal texts are neighbours in this order and share a
shard, unless a boundary would be too far off without parting them.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regfin.llm.texts import read_documents
from regfin.session import staged

KEY_BITS = 60
PROBE_BITS = 10  # each count looks at up to 2 ** PROBE_BITS boundaries within every open range
ROW_OVERHEAD = 8


@dataclass(frozen=True)
class Cut:
    """A boundary in the order of one key: rows with a smaller key lie below."""

    key: int
    off_by: float  # bytes below it, less those wanted
    within: int | None = None  # the one key that holds the wanted place, if no boundary came near enough
    below: int = 0  # bytes before that key


def order_key(c: Column) -> Column:
    """A hash as a number from 0 to 2 ** KEY_BITS - 1."""
    return F.shiftrightunsigned(c, 64 - KEY_BITS)


def find_cuts(rows: DataFrame, wanted: list[tuple[int, float]], near: float) -> list[Cut]:
    """For each wanted (group, bytes below) a boundary in ``rows(grp, key, size)``.

    Every turn sums the exact bytes between candidate boundaries, in all ranges
    that are still open, and keeps the range that holds the wanted place. A
    range is closed when a boundary is at most ``near`` bytes off, or when it
    holds a single key.
    """
    cuts: dict[int, Cut] = {}
    ranges = {i: (group, 0, 0) for i, (group, _) in enumerate(wanted)}  # group, leading bits of the key, bytes below
    for shift in range(KEY_BITS - PROBE_BITS, -1, -PROBE_BITS):
        groups, leading = ({r[k] for r in ranges.values()} for k in (0, 1))
        inside = F.col("grp").isin(*groups) & F.shiftright("key", shift + PROBE_BITS).isin(*leading)
        counted: dict[tuple[int, int], list] = {}
        for r in (rows.where(inside).groupBy("grp", F.shiftright("key", shift).alias("bits"))
                  .agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high")).collect()):
            counted.setdefault((r["grp"], r["bits"] >> PROBE_BITS), []).append(r)
        for i, (group, bits, below) in list(ranges.items()):
            found = sorted(counted[group, bits], key=lambda r: r["bits"])
            sums = list(accumulate((r["size"] for r in found), initial=below))
            at = min(bisect_right(sums, wanted[i][1]), len(found)) - 1
            hit, edges = found[at], [(sums[at] - wanted[i][1], found[at]["low"]), (sums[at + 1] - wanted[i][1], found[at]["high"] + 1)]
            off_by, key = min(edges, key=lambda e: (abs(e[0]), e[1]))
            if abs(off_by) <= near or hit["low"] == hit["high"]:
                cuts[i] = Cut(key, off_by, None if abs(off_by) <= near else hit["low"], sums[at])
                del ranges[i]
            else:
                ranges[i] = (group, hit["bits"], sums[at])
        if not ranges:
            break
    return [cuts[i] for i in range(len(wanted))]


def find_splitters(rows: DataFrame, shards: int, near: float = 0.001, tolerance: float = 0.05) -> list[tuple[int, int]]:
    """Boundaries (text_key, row_key) between ``shards`` parts of equal bytes.

    ``rows`` has text_key, row_key and size. A boundary as near as ``near``
    (as a share of a shard) ends the search. A text is parted from its copies
    only if the boundary beside them is further off than ``tolerance``.
    """
    total = rows.agg(F.sum("size")).first()[0]
    if not total or shards < 2:
        return [(0, 0)] * (shards - 1)
    share = total / shards
    wanted = [share * i for i in range(1, shards)]
    cuts = find_cuts(rows.select(F.lit(0).alias("grp"), F.col("text_key").alias("key"), "size"),
                     [(0, w) for w in wanted], near * share)
    parted = [i for i, c in enumerate(cuts) if c.within is not None and abs(c.off_by) > tolerance * share]
    splitters = [(c.key, 0) for c in cuts]
    if parted:
        copies = rows.select(F.col("text_key").alias("grp"), F.col("row_key").alias("key"), "size")
        inner = find_cuts(copies, [(cuts[i].within, wanted[i] - cuts[i].below) for i in parted], near * share)
        for i, cut in zip(parted, inner, strict=True):
            splitters[i] = (cuts[i].within, cut.key)
    return sorted(splitters)


def shard_of(splitters: list[tuple[int, int]], first: int = 0) -> Column:
    """The number of splitters at or below a row, found by halving."""
    if not splitters:
        return F.lit(first)
    half = len(splitters) // 2
    text_key, row_key = splitters[half]
    below = (F.col("text_key") < text_key) | ((F.col("text_key") == text_key) & (F.col("row_key") < row_key))
    return F.when(below, shard_of(splitters[:half], first)).otherwise(shard_of(splitters[half + 1:], first + half + 1))


def keyed(docs: DataFrame) -> DataFrame:
    """The rows with their size and their place in the order."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "*", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), order_key(F.xxhash64(text)).alias("text_key"),
        order_key(F.xxhash64(F.monotonically_increasing_id())).alias("row_key"), F.spark_partition_id().alias("task"))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Deal documents to ``shards`` of near equal bytes (text plus 8 a row).

    Per row: doc_id, size, text_crc32, shard, and slot, its place in the shard,
    gapless from 0. Every row is dealt, repeated rows and rows without doc_id
    too; a NULL text counts as empty; an empty table gives no rows; other
    columns are ignored. Shards may stay empty if there are fewer rows. Texts
    are read once and never move.
    """
    narrow = keyed(docs.select("doc_id", "text")).withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    rows = staged(narrow.drop("text"), "sizes")
    dealt = rows.withColumn("shard", shard_of(find_splitters(rows, shards)).cast("int"))
    # Places are counted per shard and reading task, so no task has to hold a shard.
    order = Window.partitionBy("shard", "task").orderBy("text_key", "row_key")
    held = dealt.groupBy("shard", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select("shard", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = dealt.withColumn("nth", F.row_number().over(order)).join(held, ["shard", "task"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("nth") - 1).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, files: int = 1) -> DataFrame:
    """Write whole documents to ``path/shard=<n>``, each shard in ``files``
    files of near equal size, and return (shard, rows, bytes) as written.

    The folder must not exist yet. Rows move once, to the task that writes
    them. A column that is named shard gives way to the new one.
    """
    sizes = staged(keyed(docs.select("text")).select("text_key", "row_key", "size"), "sizes")
    splitters = find_splitters(sizes, shards * files)
    rows = keyed(docs.select("text", F.struct(*[c for c in docs.columns if c != "shard"]).alias("row")))
    parts = rows.select("row.*", shard_of(splitters).alias("__part")).repartitionById(shards * files, F.col("__part"))
    parts.withColumn("shard", F.floor(F.col("__part") / files).cast("int")).drop("__part").write.partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.parquet(path)
    size = F.octet_length(F.coalesce("text", F.lit(""))) + ROW_OVERHEAD
    return written.groupBy("shard").agg(F.count("*").alias("rows"), F.sum(size).alias("bytes"))


def sharded_documents(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """All documents of a folder in 24 shards of near equal bytes."""
    dealt = shard_documents(read_documents(spark, root), shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
