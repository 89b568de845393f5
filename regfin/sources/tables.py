"""Reading the Parquet tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The nine register tables of a full extract, in load order.
REGISTER_TABLES = ("enterprise", "establishment", "branch", "denomination", "address",
                   "activity", "contact", "codes", "meta")
# Key columns cleaned in the raw layer; branch ``Id`` keeps its dots.
KEY_COLUMNS = ("EnterpriseNumber", "EstablishmentNumber", "EntityNumber")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
