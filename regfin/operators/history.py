"""Every version of each enterprise over successive register extracts.

Versions that still hold are written anew with each extract; closed ones are
written once, by the extract that ended them, and never read again until
somebody looks up the past.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regfin.operators.clean import first_enterprises
from regfin.session import staged
from regfin.sources import layers

FOLLOWED = ("Status", "JuridicalSituation", "JuridicalForm")
VERSION = "EnterpriseNumber string, valid_from int, valid_to int, " + ", ".join(f"{c} string" for c in FOLLOWED)


def _tables(root: str) -> tuple[str, str]:
    return tuple(layers.layer_path(root, "history", name) for name in ("open", "closed"))


def load_extract(enterprise: DataFrame, extract: int, root: str) -> None:
    """Take the register's extract number ``extract`` into the history at ``root``.

    An enterprise's version goes on while ``FOLLOWED`` columns stay as they are
    and it is in every extract loaded; after an absence, or a return to earlier
    values, a new one starts. Extracts are loaded in rising order. The newest
    one may be loaded again, which changes nothing; a load that broke off is
    simply repeated, as it counts only once the open versions are written."""
    spark = enterprise.sparkSession
    opened, closed = _tables(root)
    newest = layers.latest_version(spark, opened)
    if newest == extract:
        return
    if newest is not None and newest > extract:
        raise ValueError(f"extract {extract} is older than {newest}, which is already loaded")
    now = first_enterprises(enterprise).select("EnterpriseNumber", F.struct(*FOLLOWED).alias("now"))
    before = spark.createDataFrame([], VERSION) if newest is None else spark.read.parquet(layers.version_path(opened, newest))
    before = before.select("EnterpriseNumber", "valid_from", F.struct(*FOLLOWED).alias("before"))
    same = F.col("now").isNotNull() & F.col("before").isNotNull() & F.col("now").eqNullSafe(F.col("before"))
    both = staged(before.join(now, "EnterpriseNumber", "full_outer").withColumn("same", same), "compared-extracts")

    def versions(rows: DataFrame, since: F.Column, until: F.Column, values: str) -> DataFrame:
        return rows.select("EnterpriseNumber", since.cast("int").alias("valid_from"), until.cast("int").alias("valid_to"), f"{values}.*")

    ended = both.where("before is not null and not same")
    layers.write_version(versions(ended, F.col("valid_from"), F.lit(newest), "before"), closed, extract)
    since = F.when(F.col("same"), F.col("valid_from")).otherwise(F.lit(extract))
    layers.write_version(versions(both.where("now is not null"), since, F.lit(None), "now"), opened, extract)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions; ``valid_to`` is NULL for those of the newest extract."""
    opened, closed = _tables(root)
    newest = layers.latest_version(spark, opened)
    if newest is None:
        return spark.createDataFrame([], VERSION)
    past = [layers.version_path(closed, v) for v in layers.list_versions(spark, closed) if v <= newest]
    return spark.read.parquet(layers.version_path(opened, newest), *past)


def enterprises_at(history: DataFrame, extract: int) -> DataFrame:
    """The enterprises of a past extract, with their values there."""
    holds = (F.col("valid_from") <= extract) & (F.col("valid_to").isNull() | (F.col("valid_to") >= extract))
    return history.where(holds).select("EnterpriseNumber", *FOLLOWED)
