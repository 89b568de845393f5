"""Aggregates, rankings and search over profiles and activities.

Group-bys run as partial then final aggregates; distinct counts are planned by
Spark with an expand step, so a code holding a large share of the activity
rows is pre-aggregated per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regfin.functions.text import clean_key, cut, fold_case
from regfin.operators.common import top_n


def activity_stats(all_activities: DataFrame) -> DataFrame:
    """Per (NaceCode, DescriptionNace): distinct entities and row occurrences."""
    return all_activities.groupBy("NaceCode", "DescriptionNace").agg(
        F.countDistinct("EntityNumber").alias("NbEntreprises"), F.count(F.lit(1)).alias("NbOccurrences"))


SITE_FIELDS = ("EstablishmentNumber", "EstabCodePostal", "EstabCommune", "EstabRue")


def establishment_stats(sites: DataFrame) -> DataFrame:
    """Per (enterprise, name): site count and the sorted list of sites."""
    return sites.groupBy("EnterpriseNumber", "NomEntrepriseParent").agg(
        F.count(F.lit(1)).alias("NbEtablissements"),
        F.sort_array(F.collect_list(F.struct(*SITE_FIELDS))).alias("ListeEtablissements"))


def geo_stats(profile: DataFrame) -> DataFrame:
    """Per (postcode, town): distinct enterprises and distinct main NACE codes."""
    return profile.filter(F.col("CodePostal").isNotNull()).groupBy("CodePostal", "Commune").agg(
        F.countDistinct("EnterpriseNumber").alias("NbEntreprises"), F.countDistinct("NaceCode").alias("NbSecteurs"))


def legal_form_distribution(profile: DataFrame, n: int = 10) -> DataFrame:
    counts = profile.filter(F.col("FormeJuridique").isNotNull()).groupBy("FormeJuridique").agg(
        F.count(F.lit(1)).alias("NbEntreprises"))
    ranked = top_n(counts, [F.col("NbEntreprises").desc(), F.col("FormeJuridique").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "FormeJuridique", "NbEntreprises")


BRUSSELS_ZIPS = tuple(str(z) for z in range(1000, 1211))


def active_by_municipality(directory: DataFrame, zips=BRUSSELS_ZIPS, n: int = 10) -> DataFrame:
    """Top towns by active enterprises among the given postcodes."""
    counts = (directory.filter((F.col("Status") == "AC") & F.col("CodePostal").isin(*zips))
              .groupBy("Commune").agg(F.count(F.lit(1)).alias("NbEntreprises")))
    ranked = top_n(counts, [F.col("NbEntreprises").desc(), F.col("Commune").asc_nulls_last()], n)
    return ranked.select(F.col("rank").cast("int"), "Commune", "NbEntreprises")


def top_sectors(stats: DataFrame, n: int = 15, width: int = 50) -> DataFrame:
    """Top sectors by enterprises; label falls back to the code, cut to ``width``."""
    ranked = top_n(stats, [F.col("NbEntreprises").desc(), F.col("NaceCode").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "NaceCode",
                         cut(F.coalesce("DescriptionNace", "NaceCode"), width).alias("label"), "NbEntreprises")


def top_towns(geo: DataFrame, n: int = 15) -> DataFrame:
    """Postcode and town pairs with most enterprises, from ``geo_stats`` rows."""
    ranked = top_n(geo, [F.col("NbEntreprises").desc(), F.col("CodePostal").asc(), F.col("Commune").asc_nulls_last()], n)
    return ranked.select(F.col("rank").cast("int"), "CodePostal", "Commune", "NbEntreprises", "NbSecteurs")


def top_site_owners(sites: DataFrame, n: int = 10) -> DataFrame:
    """Enterprises with most sites. Sites are only counted, not listed."""
    counts = sites.groupBy("EnterpriseNumber", "NomEntrepriseParent").agg(F.count(F.lit(1)).alias("NbEtablissements"))
    ranked = top_n(counts, [F.col("NbEtablissements").desc(), F.col("EnterpriseNumber").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "EnterpriseNumber", "NomEntrepriseParent", "NbEtablissements")


def recent_completions(state: DataFrame, names: DataFrame, n: int = 8, width: int = 45) -> DataFrame:
    """Latest ``done`` rows by update time, with names cut to ``width``."""
    done = state.filter(F.col("status") == "done")
    ranked = top_n(done, [F.col("updated_at").desc(), F.col("enterprise_number").asc()], n)
    out = ranked.join(names.select("enterprise_number", "name"), "enterprise_number", "left")
    return out.select(F.col("rank").cast("int"), "enterprise_number", cut("name", width).alias("name"),
                      "filings_count", "updated_at")


def rows_of(df: DataFrame, entities: DataFrame, key: str = "EntityNumber") -> DataFrame:
    """Rows of a register table whose key, once cleaned, is among the
    ``EnterpriseNumber`` values of ``entities``."""
    wanted = entities.select(F.col("EnterpriseNumber").alias("__wanted"))
    return df.join(wanted, clean_key(key) == F.col("__wanted"), "left_semi")


SEARCH_LIMIT = 20


def search_hits(enterprises: DataFrame, denomination: DataFrame, q: str, limit: int = SEARCH_LIMIT) -> DataFrame:
    """The first ``limit`` enterprise numbers that match. ``q`` of at least 2
    characters; if it is digits once dots and dashes are removed, hits are
    numbers with that prefix; otherwise enterprises with a name containing
    ``q`` as literal text, ignoring case."""
    q = (q or "").strip()
    keys = enterprises.select("EnterpriseNumber")
    if len(q) < 2:
        hits = keys.limit(0)
    else:
        digits = q.replace(".", "").replace("-", "")
        if digits.isascii() and digits.isdigit():
            hits = keys.filter(F.col("EnterpriseNumber").startswith(digits))
        else:
            named = (denomination.filter(fold_case("Denomination").contains(fold_case(F.lit(q))))
                     .select(clean_key("EntityNumber").alias("EnterpriseNumber")))
            hits = keys.join(named, "EnterpriseNumber", "left_semi")
    return hits.orderBy("EnterpriseNumber").limit(limit)


def search_companies(enterprises: DataFrame, denomination: DataFrame, status_form: DataFrame,
                     address: DataFrame, nace: DataFrame, q: str, limit: int = SEARCH_LIMIT) -> DataFrame:
    """Company search: the hits of :func:`search_hits` with their details."""
    return hit_details(search_hits(enterprises, denomination, q, limit), status_form, address, nace)


def hit_details(hits: DataFrame, status_form: DataFrame, address: DataFrame, nace: DataFrame) -> DataFrame:
    """``status_form`` has (EnterpriseNumber, name, status, form); ``address`` has
    (EnterpriseNumber, city, zip); ``nace`` has (EnterpriseNumber, nace)."""
    out = (hits.join(status_form, "EnterpriseNumber", "left").join(address, "EnterpriseNumber", "left")
           .join(nace, "EnterpriseNumber", "left"))
    return out.select("EnterpriseNumber", "name", "status", "form", "city", "zip",
                      F.coalesce("nace", F.array().cast("array<string>")).alias("nace"))
