"""Lake layers on plain Parquet: overwrite writes and versioned tables.

A job cannot overwrite the files it is reading, so tables that are updated
in place (state, histories) are kept as numbered versions
``<table>/data/v=<n>``. A version counts once its commit row
``<table>/commits/v=<n>`` exists, which is written after the data, and readers
take the newest committed version.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def add_lineage(df: DataFrame, layer: str, source: str | None = None, at: datetime | Column | None = None
                ) -> DataFrame:
    """``_<layer>_loaded_at`` (a parameter, else the current time) and, when
    given, ``_<layer>_source``."""
    at_col = at if isinstance(at, Column) else (F.lit(at).cast("timestamp") if at is not None
                                                 else F.current_timestamp())
    out = df
    if source is not None:
        out = out.withColumn(f"_{layer}_source", F.lit(source))
    return out.withColumn(f"_{layer}_loaded_at", at_col)


def layer_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def write_layer(df: DataFrame, root: str, layer: str, name: str) -> str:
    """Overwrite one table of a layer; returns its path."""
    path = layer_path(root, layer, name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_layer(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    return spark.read.parquet(layer_path(root, layer, name))


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/data/v={version:08d}"


def _commit_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/commits/v={version:08d}"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def list_versions(spark: SparkSession, table: str) -> list[int]:
    """Committed version numbers of a versioned table, ascending (one small
    row per version, so the list is as long as the number of updates)."""
    commits = _read_or_none(spark, f"{table.rstrip('/')}/commits")
    if commits is None:
        return []
    return sorted(r["version"] for r in commits.select("version").distinct().collect())


def write_version(df: DataFrame, table: str, version: int) -> str:
    """Write (or rewrite, idempotently) one version, then commit it: the
    commit row is written only after the data write has finished."""
    path = version_path(table, version)
    df.write.mode("overwrite").parquet(path)
    df.sparkSession.createDataFrame([(version,)], "version int").write.mode("overwrite").parquet(
        _commit_path(table, version))
    return path


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    versions = [v for v in list_versions(spark, table) if before is None or v < before]
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """Newest committed version (optionally older than ``before``), or None."""
    v = latest_version(spark, table, before)
    return None if v is None else spark.read.parquet(version_path(table, v))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table (or folder of tables) can be read at ``path``."""
    return _read_or_none(spark, path) is not None
