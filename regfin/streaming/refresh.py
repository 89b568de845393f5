"""Newly landed filing files as a stream; affected histories recomputed.

Each micro-batch:

1. stores its lines under ``lines/batch=<id>/bucket=<hash bucket>``
   (overwrite, so a replayed batch rewrites the same folder);
2. recomputes the KPI rows of every enterprise with a new file from all its
   lines landed up to that batch (reading only the touched buckets), and
   stores them under ``kpis/batch=<id>``.

The current history of an enterprise is its rows from the latest batch that
touched it, so each batch writes only what it changed, a replay changes
nothing, and a restart from the checkpoint sees only files not yet processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from regfin.operators import financials as fin
from regfin.sources import layers
from regfin.sources.filings import lines_of_files

LINE_SCHEMA = StructType([
    StructField("file_path", StringType()), StructField("line_no", IntegerType()),
    StructField("key", StringType()), StructField("value", StringType())])


# Lines are stored per batch and per enterprise-hash bucket, so a batch
# re-reads only the buckets of the enterprises it touched.
BUCKETS = 64


def _enterprise_of(path_col) -> F.Column:
    return F.regexp_extract(path_col, fin.FILING_PATH, 1)


def _bucket(enterprise) -> F.Column:
    return F.pmod(F.xxhash64(enterprise), F.lit(BUCKETS)).cast("int")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, lake: str) -> None:
    lines_root = f"{lake}/lines"
    stored = batch.withColumn("bucket", _bucket(_enterprise_of(F.col("file_path"))))
    stored.write.mode("overwrite").partitionBy("bucket").parquet(f"{lines_root}/batch={batch_id}")
    touched = (batch.select(_enterprise_of(F.col("file_path")).alias("enterprise_number"))
               .filter(F.col("enterprise_number") != "").distinct())
    # At most BUCKETS small integers: the folders to re-read for this batch.
    buckets = [r["bucket"] for r in touched.select(_bucket(F.col("enterprise_number")).alias("bucket"))
               .distinct().collect()]
    landed = (spark.read.parquet(lines_root)
              .filter((F.col("batch") <= batch_id) & F.col("bucket").isin(buckets))
              .withColumn("enterprise_number", _enterprise_of(F.col("file_path"))))
    mine = landed.join(touched, "enterprise_number", "left_semi").select(*LINE_SCHEMA.fieldNames())
    kpis = fin.gold_kpis(mine).select(*fin.BUILD_COLUMNS)
    kpis.write.mode("overwrite").parquet(f"{lake}/kpis/batch={batch_id}")


def current_history(spark: SparkSession, lake: str) -> DataFrame:
    """KPI rows of every enterprise from the latest batch that recomputed it."""
    kpis = spark.read.parquet(f"{lake}/kpis")
    latest = kpis.groupBy("enterprise_number").agg(F.max("batch").alias("batch"))
    return kpis.join(latest, ["enterprise_number", "batch"], "left_semi").select(*fin.BUILD_COLUMNS)


def refresh_stream(spark: SparkSession, landing: str, lake: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, csv_files: bool = False) -> DataFrame:
    """Process every file landed so far (``availableNow``) and return the
    current history rows. ``landing`` holds Parquet files of filing lines,
    or with ``csv_files`` the landed filing CSVs themselves
    (``filings/<enterprise>/<year>/<reference>.csv``), each read whole."""
    if csv_files:
        reader = spark.readStream.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = lines_of_files(reader.text(landing, wholetext=True))
    else:
        reader = spark.readStream.schema(LINE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(landing)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: process_batch(spark, df, batch_id, lake))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if not layers.exists(spark, f"{lake}/kpis"):
        return spark.createDataFrame([], fin_build_schema())
    return current_history(spark, lake)


def fin_build_schema() -> str:
    types = {"year": "int"}
    return ", ".join(f"{c} {types.get(c, 'string' if c in ('enterprise_number', 'reference') else 'double')}"
                     for c in fin.BUILD_COLUMNS)


def _build_sql() -> str:
    from regfin.plans.builds import FILING_KPI_BUILD_SQL
    return FILING_KPI_BUILD_SQL


# After all files, the streamed history equals the full filing build.
REFRESH_STREAM_SQL = _build_sql()
