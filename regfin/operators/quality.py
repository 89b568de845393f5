"""Rules a register extract must keep, and the rows that break them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regfin.functions.dates import register_date
from regfin.functions.text import clean_key, strip_ws

ENTITY_RULES = ("blank_key", "unknown_entity")
#: The rules of each table, in the order they are reported.
RULES: dict[str, tuple[str, ...]] = {
    "enterprise": ("blank_key", "repeated_key", "bad_date"),
    "establishment": ("unknown_parent", "bad_date"),
    "branch": ("unknown_parent", "bad_date"),
    "denomination": ENTITY_RULES, "address": ENTITY_RULES, "contact": ENTITY_RULES,
    "activity": (*ENTITY_RULES, "unknown_code"),
}
QUARANTINE = "table_name string, rule string, _seq bigint, row string"


def bad_date(c: str) -> Column:
    """Text that is neither empty nor a calendar day in one of the two spellings."""
    return F.coalesce((strip_ws(c) != "") & register_date(c).isNull(), F.lit(False))


def _known(keys: DataFrame, name: str) -> DataFrame:
    """The distinct keys of one column, marked."""
    return keys.toDF("__key").where("__key <> ''").distinct().withColumn(name, F.lit(True))


def failing_rows(register: Mapping[str, DataFrame], name: str) -> DataFrame:
    """One row per row of a table and rule that it breaks: table_name, rule,
    _seq and the whole row as JSON. All rules are tested in one pass over the
    table; what they look up comes down to distinct keys before it is joined."""
    df = register[name].withColumn("__row", F.to_json(F.struct(*register[name].columns)))
    fails: dict[str, Column] = {}
    if name == "enterprise":
        key = F.coalesce(clean_key("EnterpriseNumber"), F.lit(""))
        df = df.withColumn("__at", key)
        # Only keys with several lines can be repeated: few, as a rule, and the first line of each is enough.
        first = df.groupBy(F.col("__at").alias("__key")).agg(F.min("_seq").alias("__first"), F.max("_seq").alias("__last"))
        first = first.where("__key <> '' and __first < __last").drop("__last")
        df = df.join(first, F.col("__at") == F.col("__key"), "left")
        fails = {"blank_key": F.col("__at") == "", "repeated_key": F.coalesce(F.col("_seq") > F.col("__first"), F.lit(False))}
    elif "unknown_parent" in RULES[name]:
        parents = _known(register["enterprise"].select(clean_key("EnterpriseNumber")), "__known")
        df = df.withColumn("__at", clean_key("EnterpriseNumber")).join(parents, F.col("__at") == F.col("__key"), "left")
        fails = {"unknown_parent": F.col("__known").isNull()}
    else:
        entities = register["enterprise"].select(clean_key("EnterpriseNumber"))
        for table, number in (("establishment", "EstablishmentNumber"), ("branch", "Id")):
            entities = entities.unionAll(register[table].select(clean_key(number)))
        df = df.withColumn("__at", F.coalesce(clean_key("EntityNumber"), F.lit("")))
        df = df.join(_known(entities, "__known"), F.col("__at") == F.col("__key"), "left")
        fails = {"blank_key": F.col("__at") == "", "unknown_entity": (F.col("__at") != "") & F.col("__known").isNull()}
    if "bad_date" in RULES[name]:
        fails["bad_date"] = bad_date("StartDate")
    if "unknown_code" in RULES[name]:
        codes = register["codes"].where(F.col("Category").startswith("Nace")).select(
            F.col("Category").alias("__category"), F.col("Code").alias("__code"), F.lit(True).alias("__labelled")).distinct()
        category = F.concat(F.lit("Nace"), F.col("NaceVersion"))
        df = df.join(codes, (category == F.col("__category")) & (F.col("NaceCode") == F.col("__code")), "left")
        fails["unknown_code"] = F.col("__labelled").isNull()
    broken = F.array_compact(F.array(*[F.when(fails[rule], F.lit(rule)) for rule in RULES[name]]))
    return df.select(F.lit(name).alias("table_name"), F.explode(broken).alias("rule"), "_seq", F.col("__row").alias("row"))
