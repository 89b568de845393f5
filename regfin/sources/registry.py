"""Register extracts as header CSV files: strict and lenient readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Column layout of each register file (every column is text).
REGISTER_COLUMNS: dict[str, tuple[str, ...]] = {
    "enterprise": ("EnterpriseNumber", "Status", "JuridicalSituation", "TypeOfEnterprise", "JuridicalForm",
                   "JuridicalFormCAC", "StartDate"),
    "establishment": ("EstablishmentNumber", "StartDate", "EnterpriseNumber"),
    "branch": ("Id", "StartDate", "EnterpriseNumber"),
    "denomination": ("EntityNumber", "Language", "TypeOfDenomination", "Denomination"),
    "address": ("EntityNumber", "TypeOfAddress", "CountryNL", "CountryFR", "Zipcode", "MunicipalityNL",
                "MunicipalityFR", "StreetNL", "StreetFR", "HouseNumber", "Box", "ExtraAddressInfo",
                "DateStrikingOff"),
    "activity": ("EntityNumber", "ActivityGroup", "NaceVersion", "NaceCode", "Classification"),
    "contact": ("EntityNumber", "EntityContact", "ContactType", "Value"),
    "codes": ("Category", "Code", "Language", "Description"),
    "meta": ("Variable", "Value"),
}

OVERFLOW = "_overflow"


def register_schema(table: str, overflow: bool = False) -> StructType:
    fields = [StructField(c, StringType(), True) for c in REGISTER_COLUMNS[table]]
    if overflow:
        fields.append(StructField(OVERFLOW, StringType(), True))
    return StructType(fields)


def read_registry(spark: SparkSession, path: str, table: str, lenient: bool = False) -> DataFrame:
    """Read one register CSV (a file or a folder of parts) as text columns.

    Quote and escape are both ``"``. A strict read needs the header to name the
    table's columns in their order. With ``lenient``, lines with more fields
    than the layout are skipped (an extra overflow column catches them) and a
    literal ``NA`` stays text. ``_seq`` is the line's place in the source, from
    0: files by name, lines as they stand, skipped ones counted, however the
    files are split for reading. ``_source`` tells the file and the split.
    """
    reader = (spark.read.schema(register_schema(table, overflow=lenient))
              .option("header", True).option("quote", '"').option("escape", '"')
              .option("mode", "PERMISSIVE").option("encoding", "UTF-8").option("enforceSchema", lenient))
    df = numbered_lines(reader.csv(path))
    return df.filter(F.col(OVERFLOW).isNull()).drop(OVERFLOW) if lenient else df


def numbered_lines(files: DataFrame) -> DataFrame:
    """Lines read from files, with ``_source`` and their exact place ``_seq``.

    Spark numbers the lines that one task reads in order; the lines of all
    earlier splits are counted first. That count has one row per split, and the
    driver lists every split anyway to plan the read, so it goes to all tasks
    and no line moves.
    """
    source = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    lines = files.select("*", source.alias("_source"), F.monotonically_increasing_id().alias("_read"))
    splits = lines.groupBy(F.col("_source").alias("_split")).agg(F.count("*").alias("_lines"), F.min("_read").alias("_first"))
    earlier = Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_split", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    placed = lines.join(F.broadcast(splits), F.col("_source") == F.col("_split"))
    return placed.withColumn("_seq", F.col("_read") + F.col("_shift")).drop("_read", "_split", "_shift")
