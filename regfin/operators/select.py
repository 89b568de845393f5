"""One row per key: names, addresses, main activity, labelled and
deduplicated activities. All picks are partial aggregates (see best_per_key)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regfin.functions.text import blank_to_null, clean_key, first_present
from regfin.operators.codes import nace_label_by_version
from regfin.operators.common import best_per_key, desc_int_nulls_last, language_rank

NAME_TYPES = {"001": "NomPrincipal", "002": "NomCommercial"}


def preferred_names(denomination: DataFrame, types: Mapping[str, str] = NAME_TYPES,
                    languages: Sequence[str] = ("1", "2")) -> DataFrame:
    """Per entity and name type: French first, then Dutch, then any language;
    ties to the smallest ``_seq``. Names as stored. One row per entity having
    a name of one of the types."""
    d = (denomination.filter(F.col("TypeOfDenomination").isin(*types))
         .select(clean_key("EntityNumber").alias("EntityNumber"), "TypeOfDenomination",
                 language_rank(F.col("Language"), languages).alias("lr"), "_seq", "Denomination"))
    aggs = [F.min(F.when(F.col("TypeOfDenomination") == t,
                         F.struct("lr", "_seq", "Denomination"))).alias(f"__{name}")
            for t, name in types.items()]
    picked = d.groupBy("EntityNumber").agg(*aggs)
    return picked.select("EntityNumber", *[F.col(f"__{n}.Denomination").alias(n) for n in types.values()])


def names_by_language(denomination: DataFrame, languages: Mapping[str, str] | None = None,
                      missing: str = "N/A") -> DataFrame:
    """French and Dutch name per entity: the type 001 name in that language
    with the smallest ``_seq``, else any name in that language, else ``N/A``.
    Blank names count as missing."""
    languages = languages or {"1": "name_fr", "2": "name_nl"}
    d = denomination.select(clean_key("EntityNumber").alias("EntityNumber"), "Language",
                            F.when(F.col("TypeOfDenomination") == "001", 0).otherwise(1).alias("tr"),
                            "_seq", blank_to_null("Denomination").alias("Denomination"))
    aggs = [F.min(F.when((F.col("Language") == lang) & F.col("Denomination").isNotNull(),
                         F.struct("tr", "_seq", "Denomination"))).alias(f"__{out}")
            for lang, out in languages.items()]
    picked = d.groupBy("EntityNumber").agg(*aggs)
    return picked.select("EntityNumber", *[F.coalesce(F.col(f"__{o}.Denomination"), F.lit(missing)).alias(o)
                                           for o in languages.values()])


ADDRESS_FIELDS = ("Zipcode", "MunicipalityFR", "MunicipalityNL", "StreetFR", "StreetNL",
                  "HouseNumber", "Box", "CountryFR", "CountryNL")


def _address_columns(prefix: str = "") -> list:
    return [
        F.col("Zipcode").alias(f"{prefix}CodePostal"),
        first_present("MunicipalityFR", "MunicipalityNL").alias(f"{prefix}Commune"),
        first_present("StreetFR", "StreetNL").alias(f"{prefix}Rue"),
        F.col("HouseNumber").alias(f"{prefix}Numero"),
        F.col("Box").alias(f"{prefix}Boite"),
        first_present("CountryFR", "CountryNL").alias(f"{prefix}Pays"),
    ]


def registered_address(address: DataFrame, fallback_any: bool = False, prefix: str = "") -> DataFrame:
    """One address per entity: its ``REGO`` row with the smallest ``_seq``
    (with ``fallback_any``, else its first row of any type). Each field French
    when present, else Dutch."""
    a = address.select(clean_key("EntityNumber").alias("EntityNumber"), "TypeOfAddress", "_seq",
                       *ADDRESS_FIELDS)
    if fallback_any:
        order = [F.when(F.col("TypeOfAddress") == "REGO", 0).otherwise(1), F.col("_seq")]
    else:
        a = a.filter(F.col("TypeOfAddress") == "REGO")
        order = [F.col("_seq")]
    picked = best_per_key(a, ["EntityNumber"], order, list(ADDRESS_FIELDS))
    return picked.select("EntityNumber", *_address_columns(prefix))


def main_activity(activity: DataFrame) -> DataFrame:
    """Per entity, its ``MAIN`` row with the highest integer NaceVersion
    (non-integers rank below), ties to the smallest ``_seq``."""
    a = (activity.filter(F.col("Classification") == "MAIN")
         .select(clean_key("EntityNumber").alias("EntityNumber"), "NaceCode", "NaceVersion",
                 "ActivityGroup", "_seq"))
    version = F.expr("try_cast(NaceVersion as int)")
    return best_per_key(a, ["EntityNumber"], [*desc_int_nulls_last(version), F.col("_seq")],
                        ["NaceCode", "NaceVersion", "ActivityGroup"])


def label_nace(activity: DataFrame, labels: DataFrame) -> DataFrame:
    """Every activity row with the French label of its own NACE version,
    falling back to the generic ``NaceCode`` category."""
    return nace_label_by_version(activity, labels)


def dedup_activities(activity: DataFrame) -> DataFrame:
    """One row per (entity, NaceCode, Classification).

    Follows a first-seen scan that only replaces the kept row with a later one
    of strictly higher integer version: if the group's first row has no
    integer version it is kept, otherwise the highest integer version wins,
    ties to the smallest ``_seq``. ``first_seq`` is the group's first ``_seq``.
    """
    keys = ["EntityNumber", "NaceCode", "Classification"]
    a = activity.select(clean_key("EntityNumber").alias("EntityNumber"), "NaceCode", "Classification",
                        "NaceVersion", "ActivityGroup", "_seq",
                        F.expr("try_cast(NaceVersion as int)").alias("v"))
    first = F.min(F.struct("_seq", "v", "NaceVersion", "ActivityGroup")).alias("f")
    best = F.min(F.when(F.col("v").isNotNull(),
                        F.struct((-F.col("v")).alias("nv"), "_seq", "NaceVersion", "ActivityGroup"))).alias("b")
    g = a.groupBy(*keys).agg(first, best)
    keep_first = F.col("f.v").isNull()
    return g.select(*keys,
                    F.when(keep_first, F.col("f.NaceVersion")).otherwise(F.col("b.NaceVersion")).alias("NaceVersion"),
                    F.when(keep_first, F.col("f.ActivityGroup")).otherwise(F.col("b.ActivityGroup"))
                    .alias("ActivityGroup"),
                    F.col("f._seq").alias("first_seq"))
