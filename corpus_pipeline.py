"""From raw documents to packed training sequences.

Toxic documents go, lines that many documents share go, one document of each
near-duplicate group stays, sources are mixed to their target weights, and the
result is packed into sequences of tokens. Each stage reads what the one before
it has written.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regfin.llm import mixing, near_duplicates, packing, repeated_lines, toxicity
from regfin.llm.idfilter import matching
from regfin.llm.texts import document_key, read_documents
from regfin.session import staged

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a toxicity score below ``TOXIC``, by a model fitted to
    the labels of this folder."""
    model = toxicity.fit_toxicity(read_documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))
    scored = toxicity.score_toxicity(docs.withColumn("__row", F.struct(*docs.columns)), model)
    return scored.where(F.col("toxicity") < TOXIC).select("__row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that others share; n_chars follows the text."""
    cleaned = repeated_lines.drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each
    document. Texts without doc_id are grouped like the others."""
    keyed = docs.withColumn("__key", document_key())
    groups = near_duplicates.near_duplicate_groups(keyed.select(F.col("__key").alias("doc_id"), "text"))
    rows = groups.groupBy(F.col("doc_id").alias("__key")).agg(F.count("*").alias("n"), F.max("kept").alias("kept"))
    special = staged(rows.where("n > 1 or not kept"), "dropped-or-repeated")
    # Only rows that repeat have to meet, so most texts stay put.
    once = matching(keyed, "__key", special.where("kept").select("__key")).dropDuplicates(["__key", "text"])
    return keyed.join(special, "__key", "left_anti").select(*docs.columns).union(once.select(*docs.columns))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as their source's target asks for, or not at all."""
    return mixing.mixed_rows(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all pieces with their places in the packed sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic), ("repeated lines", drop_lines), ("near duplicates", drop_near_duplicates),
    ("source mixing", mix), ("sequence packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next."""
    docs = read_documents(spark, root)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
