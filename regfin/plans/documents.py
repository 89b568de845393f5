"""Document track over register CSV extracts: lenient read, nesting, cleaning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regfin.operators import codes, profiles
from regfin.sources import layers
from regfin.sources.registry import OVERFLOW, read_registry, register_schema

DOCUMENT_TABLES = ("enterprise", "denomination", "address", "activity", "contact")


def csv_path(csv_root: str, table: str) -> str:
    return f"{csv_root.rstrip('/')}/{table}"


def lenient_report(spark: SparkSession, csv_root: str, tables=DOCUMENT_TABLES) -> DataFrame:
    """Per register CSV: lines read leniently and lines skipped for having too
    many fields (one scan per table)."""
    parts = []
    for name in tables:
        raw = (spark.read.schema(register_schema(name, overflow=True)).option("header", True)
               .option("quote", '"').option("escape", '"').csv(csv_path(csv_root, name)))
        parts.append(raw.agg(F.count_if(F.col(OVERFLOW).isNull()).alias("rows"),
                             F.count_if(F.col(OVERFLOW).isNotNull()).alias("skipped"),
                             F.count_if(F.exists(F.array(*[F.col(c) for c in raw.columns if c != OVERFLOW]),
                                                 lambda v: v == "NA")).alias("na_text"))
                     .select(F.lit(name).alias("table_name"), "rows", "skipped", "na_text"))
    return reduce(DataFrame.unionByName, parts)


def registry_documents(spark: SparkSession, csv_root: str, code_table: DataFrame, lake: str) -> DataFrame:
    """Read the register leniently, nest children per enterprise, clean and
    label each document, and store the documents; returns them as stored."""
    t = {name: read_registry(spark, csv_path(csv_root, name), name, lenient=True).drop("_source")
         for name in DOCUMENT_TABLES}
    labels = codes.french_labels(code_table)
    nested = profiles.nest_children(t["enterprise"], {
        "denominations": t["denomination"], "addresses": t["address"],
        "activities": profiles.labelled_activities(t["activity"], labels), "contacts": t["contact"]})
    docs = profiles.enterprise_documents(nested, labels)
    path = layers.layer_path(lake, "silver", "enterprise_documents")
    docs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
