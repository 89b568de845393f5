"""Collection state maintained from the collection log read as a stream.

Each micro-batch drops replayed events (same ``event_id``), folds its events
per enterprise into ``max`` summaries keyed by ``(at, event_id)``, merges them
with the stored folds of the previous version and writes the merged folds as
version ``<batch id>``. The merge is associative and idempotent, so the final
state does not depend on how the log is split into batches, events that
arrive late still take their place by time, and a replayed batch (same id,
same base version) rewrites the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType, TimestampType)

from regfin.functions.text import clean_key
from regfin.operators import collection as col
from regfin.sources import layers

OUTCOME_SCHEMA = StructType([
    StructField("event_id", LongType()), StructField("enterprise_number", StringType()),
    StructField("status", StringType()), StructField("filings_count", IntegerType()),
    StructField("error", StringType()), StructField("at", TimestampType())])


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str) -> None:
    events = batch.dropDuplicates(["event_id"]).withColumn("enterprise_number", clean_key("enterprise_number"))
    folds = events.groupBy("enterprise_number").agg(*col.fold_aggregates())
    previous = layers.read_latest(spark, table, before=batch_id)
    merged = folds if previous is None else col.merge_folds(previous.unionByName(folds))
    layers.write_version(merged, table, batch_id)


def outcome_state_stream(spark: SparkSession, landing: str, lake: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the log landed so far and return the state (plain fold rules)."""
    table = f"{lake}/state_folds"
    reader = spark.readStream.schema(OUTCOME_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(landing).writeStream
             .foreachBatch(lambda df, batch_id: process_batch(spark, df, batch_id, table))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    folds = layers.read_latest(spark, table)
    if folds is None:
        return spark.createDataFrame([], "enterprise_number string, status string, filings_count int, "
                                         "error string, updated_at timestamp")
    return col.state_from_fold(folds)


def _fold_sql() -> str:
    from regfin.plans.collection import APPLY_OUTCOMES_SQL
    return APPLY_OUTCOMES_SQL


# After the whole log, the streamed state equals the batch fold.
OUTCOME_STATE_STREAM_SQL = _fold_sql()
