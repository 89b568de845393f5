"""Groups of companies, and each company's nearest ones by a figure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regfin.functions.text import clean_key, each_text, person_name
from regfin.operators.common import rank_within
from regfin.operators.components import connected_components
from regfin.session import staged


def company_links(links: DataFrame) -> DataFrame:
    """The entity links between two companies, each pair once: (a, b) with
    a < b. Links to anything but another ten-digit number are left out."""
    pairs = links.select(clean_key("enterprise_number").alias("x"), clean_key("linked_entity").alias("y"))
    return (pairs.where(F.col("y").rlike("^[0-9]{10}$") & (F.col("x") != F.col("y")))
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())


def corporate_groups(links: DataFrame) -> DataFrame:
    """Companies that entity links join, directly or through others.

    Per linked company the smallest number of its group, the group's size and
    how many companies it is linked to directly. Links count once, whatever
    their direction, type and date."""
    pairs = staged(company_links(links), "company-links")
    members = connected_components(pairs)
    sizes = members.groupBy("component").agg(F.count("*").alias("group_size"))
    direct = pairs.select("a").unionAll(pairs.select("b")).groupBy(F.col("a").alias("node")).agg(F.count("*").alias("direct_links"))
    return members.join(sizes, "component").join(direct, "node").select(
        F.col("node").alias("enterprise_number"), F.col("component").alias("group_id"), "group_size", "direct_links")


GROUP_AMOUNTS = ("ca", "ebitda", "resultat_net", "fonds_propres")


def group_accounts(kpis: DataFrame, groups: DataFrame) -> DataFrame:
    """Yearly amounts of whole company groups. ``kpis`` has one filing per
    company and year, ``groups`` is :func:`corporate_groups`; a company without
    links is a group of its own.

    Dealings between members aren't taken out. ``ca_filers`` tells how many of
    the ``filers`` state their revenue, as many accounts leave it out."""
    members = groups.select(F.col("enterprise_number").alias("member"), "group_id", "group_size")
    own = kpis.join(members, clean_key("enterprise_number") == F.col("member"), "left").withColumns({
        "group_id": F.coalesce("group_id", "enterprise_number"), "group_size": F.coalesce("group_size", F.lit(1).cast("long"))})
    return own.groupBy("group_id", "year").agg(
        F.max("group_size").alias("group_size"), F.count("*").alias("filers"), F.count("ca").alias("ca_filers"),
        *[F.sum(c).alias(c) for c in GROUP_AMOUNTS])


def shared_officers(officers: DataFrame, groups: DataFrame) -> DataFrame:
    """People with an office in at least two companies, and whether entity
    links already join all of these companies (``linked``).

    ``officers`` has enterprise_number, nom and fonction. People are told apart
    by name only, without regard to case, accents and the width of spaces, so
    namesakes count as one."""
    held = officers.select(each_text("nom", person_name).alias("person"), "enterprise_number", "fonction").where("person <> ''").distinct()
    held = held.groupBy("person", "enterprise_number").agg(F.count("*").alias("offices"))
    members = groups.select(F.col("enterprise_number").alias("member"), "group_id")
    found = held.join(members, clean_key("enterprise_number") == F.col("member"), "left").groupBy("person").agg(
        F.count("*").alias("companies"), F.sum("offices").alias("offices"), F.array_sort(F.collect_list("enterprise_number")).alias("enterprises"),
        ((F.count("group_id") == F.count("*")) & (F.min("group_id") == F.max("group_id"))).alias("linked"))
    return found.where("companies > 1").select("person", "companies", "offices", "enterprises", F.coalesce("linked", F.lit(False)).alias("linked"))


def nearest_by_value(rows: DataFrame, k: int, block: int = 4096) -> DataFrame:
    """The k other ids of its groups whose value is nearest to that of each id.

    ``rows`` has columns grp, id and value; an id has one value and may be in
    several groups. Returns id, rank (from 1) and peer, by distance and then by
    peer. Rows without a value take no part.

    No pairs are made: the distinct values of a group stand in order, each with
    the first k + 1 ids that have it, and only k places up and down are looked
    at. The order is cut into blocks, and values near a border are sent to both
    sides of it, so a group of any size spreads over tasks.
    """
    rows = rows.select("grp", "id", F.col("value").cast("double").alias("value")).where("value is not null and grp is not null").distinct()
    nth = F.row_number().over(Window.partitionBy("grp", "value").orderBy("id"))
    values = (rows.withColumn("nth", nth).where(F.col("nth") <= k + 1)
              .groupBy("grp", "value").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    placed = rank_within(values, "grp", [F.col("value")], "place")
    block_of = lambda place: F.floor(place / block)
    dealt = placed.withColumn("block", F.explode(F.array_distinct(F.array(*[block_of(F.col("place") + d) for d in (-k, 0, k)]))))
    order = Window.partitionBy("grp", "block").orderBy("place")
    beside = F.collect_list(F.struct("value", "ids")).over(order.rowsBetween(-k, k))
    here = dealt.withColumn("beside", beside).where(F.col("block") == block_of(F.col("place")))
    peers = F.flatten(F.transform("beside", lambda v: F.transform(v["ids"], lambda i: F.struct(
        F.abs(v["value"] - F.col("value")).alias("distance"), i.alias("peer")))))
    near = here.select("grp", "value", F.slice(F.array_sort(peers), 1, k + 1).alias("peers"))
    found = rows.join(near, ["grp", "value"]).groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("peers"))).alias("peers"))
    others = F.filter(F.array_sort("peers"), lambda p: p["peer"] != F.col("id"))
    return found.select("id", F.posexplode(F.slice(others, 1, k)).alias("pos", "p")).select(
        "id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("p.peer").alias("peer"))
