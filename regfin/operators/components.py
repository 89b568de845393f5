"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regfin.session import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, component).
    ``links`` has columns a and b of one type, in any direction; repeated links
    and links of a node to itself change nothing."""
    found = stars(links)
    return found.union(found.select("component", "component")).distinct()


def stars(links: DataFrame) -> DataFrame:
    """As ``connected_components``, without the smallest nodes themselves.

    In turn every node hangs its larger and its smaller neighbours on the
    smallest one it knows, until only stars are left. Neighbours are never
    gathered in one row, and every turn is written, so a lost executor costs
    little.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        hung = larger.join(least, "u")
        edges = staged(hung.select("u", F.col("m").alias("v")).union(hung.where("v <> m").select("v", "m")).distinct(), "links")
