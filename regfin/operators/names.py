"""An index of company names by three-character pieces, and two searches
through it: names that contain a text, and the names most like another.

The index is three tables. ``pieces`` has a row for every piece of every
different name, sorted by piece, so that a search reads only the parts of the
files that hold its pieces. Each row tells the piece's ``place`` among the
pieces of its name, rarest first, how many the name has, and in ``bits`` and
``more_bits`` a mark for each of them. ``counts`` tells how many names have a
piece, ``owners`` which company has a name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regfin.functions.text import clean_key, each_text, search_name
from regfin.session import staged
from regfin.sources import layers

PIECE = 3
LAYER = "names"


def pieces(name: Column) -> Column:
    """The different pieces of a name; a shorter name is one piece, an empty one has none."""
    places = F.sequence(F.lit(1), F.length(name) - PIECE + 1)
    return (F.when(F.length(name) >= PIECE, F.array_distinct(F.transform(places, lambda i: name.substr(i, F.lit(PIECE)))))
            .when(name != "", F.array(name)).otherwise(F.array().cast("array<string>")))


def _placed(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(piece, place, size, bits, more_bits, name): the pieces of each name, rarest first."""
    rows = names.select("name", F.explode(pieces(F.col("name"))).alias("piece")).join(counts, "piece", "left")
    rarest = F.array_sort(F.collect_list(F.struct(F.coalesce("names", F.lit(0)).alias("names"), "piece")))
    # One of 128 bits for each piece: the low 64, and the others.
    bit = F.pmod(F.xxhash64("piece"), F.lit(128)).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
    marks = [F.bit_or(F.when(half, mark).otherwise(F.lit(0).cast("long"))).alias(n) for n, half in (("bits", bit < 64), ("more_bits", bit >= 64))]
    ordered = rows.groupBy("name").agg(rarest.alias("own"), *marks)
    return ordered.select("name", F.size("own").alias("size"), "bits", "more_bits", F.posexplode("own").alias("pos", "p")).select(
        "p.piece", (F.col("pos") + 1).alias("place"), "size", "bits", "more_bits", "name")


def write_name_index(denomination: DataFrame, enterprises: DataFrame, address: DataFrame, root: str) -> None:
    """Index all names of the companies in ``enterprises`` (EnterpriseNumber)."""
    spark = denomination.sparkSession
    keys = enterprises.select("EnterpriseNumber")
    raw = denomination.select(clean_key("EntityNumber").alias("EnterpriseNumber"), "Denomination").join(keys, "EnterpriseNumber", "left_semi")
    named = raw.select("EnterpriseNumber", each_text("Denomination", search_name).alias("name")).where("name <> ''").distinct()
    named = staged(named, "company-names")
    offices = address.where("TypeOfAddress = 'REGO' and Zipcode is not null").select(
        clean_key("EntityNumber").alias("EnterpriseNumber"), F.col("Zipcode").alias("postcode")).distinct()
    # One company per name, and one per name and postcode: however many share a
    # name, a search meets two rows.
    least = F.min("EnterpriseNumber").alias("enterprise_number")
    owners = named.groupBy("name").agg(least).select("name", F.lit(None).cast("string").alias("postcode"), "enterprise_number")
    owners = owners.union(named.join(offices, "EnterpriseNumber").groupBy("name", "postcode").agg(least))
    layers.write_layer(owners, root, LAYER, "owners")

    names = named.select("name").distinct()
    counts = names.select(F.explode(pieces(F.col("name"))).alias("piece")).groupBy("piece").agg(F.count("*").alias("names"))
    layers.write_layer(counts, root, LAYER, "counts")
    placed = _placed(names, layers.read_layer(spark, root, LAYER, "counts"))
    # By hash, since ranges would have to be sampled, which places all pieces twice; a frequent piece is in up to eight files.
    spread = placed.repartition(F.col("piece"), F.pmod(F.hash("name"), F.lit(8)))
    layers.write_layer(spread.sortWithinPartitions("piece", "name"), root, LAYER, "pieces")


def read_name_index(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: layers.read_layer(spark, root, LAYER, name) for name in ("pieces", "counts", "owners")}


def names_containing(index: Mapping[str, DataFrame], text: str) -> DataFrame:
    """The indexed names (name) that contain ``text``, in its searched form.

    Only the names with the rarest piece of the text are read. A text shorter
    than a piece is looked for within the pieces."""
    wanted = search_name(text)
    rows = index["pieces"]
    if not wanted:
        return rows.select("name").limit(0)
    if len(wanted) < PIECE:
        return rows.where(F.col("piece").contains(wanted)).select("name").distinct()
    own = {wanted[i:i + PIECE] for i in range(len(wanted) - PIECE + 1)}
    known = {r["piece"]: r["names"] for r in index["counts"].where(F.col("piece").isin(*own)).collect()}
    rarest = min(own, key=lambda p: (known.get(p, 0), p))
    return rows.where((F.col("piece") == rarest) & F.col("name").contains(wanted)).select("name")


def similar_names(index: Mapping[str, DataFrame], names: DataFrame, least: float = 0.5) -> DataFrame:
    """For each of ``names`` (name, in searched form, each once), all indexed
    names whose score is the highest and at least ``least``: (name, found, score).

    The score is the share of common pieces among all pieces of both. Two names
    with that score have a common piece early among the rarest of both: after the
    first one there must be room for the others. Nor can they have many bits
    that the other lacks, as each is a piece that is not common. Only pairs that
    pass both are compared piece by piece, and none with the score is missed."""
    share = least / (1 + least)  # of both sizes together, the pieces two names must have in common
    early = (F.col("place") <= F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1)
    given = _placed(names, index["counts"]).where(early)
    given = given.select("piece", *[F.col(c).alias(f"my_{c}") for c in given.columns if c != "piece"])
    alone = lambda one, other: sum(F.bit_count(F.col(one + b).bitwiseAND(F.bitwise_not(other + b))) for b in ("bits", "more_bits"))
    common = F.least(1 + F.col("size") - F.col("place"), 1 + F.col("my_size") - F.col("my_place"),
                     F.col("size") - alone("", "my_"), F.col("my_size") - alone("my_", ""))  # at most
    near = index["pieces"].where(early).join(given, "piece").where(common >= share * (F.col("size") + F.col("my_size")) - 1e-9)
    # Written first, or the costly comparison would be made for every row of the join.
    pairs = staged(near.select(F.col("my_name").alias("name"), F.col("name").alias("found"), (F.col("size") + F.col("my_size")).alias("sizes")).distinct(), "near-names")
    both = F.size(F.array_intersect(pieces(F.col("name")), pieces(F.col("found"))))
    scored = pairs.withColumn("both", both).select("name", "found", (F.col("both") / (F.col("sizes") - F.col("both"))).alias("score"))
    scored = staged(scored.where(F.col("score") >= least), "scored-names")
    best = scored.groupBy("name").agg(F.max("score").alias("score"))
    return scored.join(best, ["name", "score"]).select("name", "found", "score")


def match_companies(index: Mapping[str, DataFrame], wanted: DataFrame, least: float = 0.5) -> DataFrame:
    """The company whose name is most like each of ``wanted`` (name, postcode).

    Among companies with the highest score, one with a registered office in the
    postcode comes first, then the smallest number. Names are compared in their
    searched form. Without a score of ``least`` the match is NULL. Repeated rows
    of ``wanted`` stay."""
    asked = staged(wanted.select("name", "postcode").distinct().withColumn("form", each_text("name", search_name)), "wanted-names")
    similar = staged(similar_names(index, asked.select(F.col("form").alias("name")).where("name <> ''").distinct(), least), "similar-names")
    # Owners of the names found: of any postcode, and of each postcode.
    owners = similar.join(index["owners"].withColumnRenamed("name", "found"), "found")
    choice = owners.groupBy(F.col("name").alias("form"), "postcode").agg(F.min("enterprise_number").alias("number"), F.max("score").alias("score"))
    anywhere = choice.where("postcode is null").select("form", F.col("number").alias("any_number"), "score")
    there = choice.where("postcode is not null").select("form", "postcode", "number")
    matched = asked.join(anywhere, "form", "left").join(there, ["form", "postcode"], "left").select(
        F.col("name").alias("n"), F.col("postcode").alias("p"), F.coalesce("number", "any_number").alias("match_number"), "score")
    rows = wanted.select("name", "postcode")
    return rows.join(matched, rows["name"].eqNullSafe(matched["n"]) & rows["postcode"].eqNullSafe(matched["p"]), "left").drop("n", "p")
