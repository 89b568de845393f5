"""Comparing two register extracts, and profiles kept up to date with the later one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regfin.functions.text import clean_key
from regfin.operators.clean import first_enterprises
from regfin.operators.codes import french_labels
from regfin.operators.profiles import enterprise_profile
from regfin.operators.stats import rows_of

COMPARED = ("Status", "JuridicalSituation", "TypeOfEnterprise", "JuridicalForm", "JuridicalFormCAC", "StartDate")
# Tables with rows of enterprises that a profile is made of.
PROFILE_TABLES = ("denomination", "address", "activity", "contact")


def compare_enterprises(old: DataFrame, new: DataFrame) -> DataFrame:
    """Enterprises that are new, removed or changed between two extracts, and
    which of the ``COMPARED`` columns changed, by each one's first line. Values
    are compared as stored; NULL equals NULL."""
    def first(df: DataFrame, name: str) -> DataFrame:
        return first_enterprises(df).select("EnterpriseNumber", F.struct(*COMPARED).alias(name))

    both = first(old, "old").join(first(new, "new"), "EnterpriseNumber", "full_outer")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in COMPARED]))
    change = (F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    listed = F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>"))
    return both.withColumn("change", change).where("change is not null").select(
        "EnterpriseNumber", "change", listed.alias("changed_columns"))


def entities_with_other_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Entities whose rows in a register table, repeated ones counted, are not
    the same in both extracts. Line numbers shift between extracts and don't
    count. Rows come down to one sum per entity before anything is joined."""
    def summed(df: DataFrame, name: str) -> DataFrame:
        values = [c for c in df.columns if not c.startswith("_")]
        # Hashes pass over NULLs, so these get a value of their own.
        total = F.sum(F.xxhash64(*[F.coalesce(c, F.lit("\0")) for c in values]).cast("decimal(38,0)"))
        return df.groupBy(clean_key("EntityNumber").alias("EnterpriseNumber")).agg(total.alias(name))

    both = summed(old, "old").join(summed(new, "new"), "EnterpriseNumber", "full_outer")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("EnterpriseNumber")


def touched_enterprises(changes: DataFrame, old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """Enterprises whose profile may differ: those in ``changes``, and those
    with other names, addresses, activities or contacts. A table that is the
    same object in both extracts isn't read."""
    found = changes.select("EnterpriseNumber")
    for name in PROFILE_TABLES:
        if old[name] is not new[name]:
            found = found.union(entities_with_other_rows(old[name], new[name]))
    return found.distinct()


def updated_profiles(stored: DataFrame, touched: DataFrame, extract: Mapping[str, DataFrame]) -> DataFrame:
    """``stored`` profiles, with those of ``touched`` enterprises computed anew
    from ``extract`` (or dropped, if they are no longer in it). Only rows of
    these enterprises are read into the profile; the rest is carried over. Labels come
    from the code dictionary; after a change of that, build all profiles again."""
    tables = {name: rows_of(extract[name], touched) for name in PROFILE_TABLES}
    enterprise = rows_of(extract["enterprise"], touched, "EnterpriseNumber")
    anew = enterprise_profile(enterprise, *[tables[name] for name in PROFILE_TABLES], french_labels(extract["codes"]))
    return stored.join(touched, "EnterpriseNumber", "left_anti").unionByName(anew)
