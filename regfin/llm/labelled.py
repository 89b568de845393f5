"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regfin.llm.texts import id_and_text, slices


def part_of(doc_id: Column, parts: int) -> Column:
    """Which of ``parts`` parts a document belongs to, by CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled documents: (doc_id, text, label).

    Taken by a hash of doc_id, so every run fits on the same rows. ``usable``
    is a condition on the labels' doc_id. A document with several labels has
    the highest; labels other than 0 and 1 do not count; of rows that repeat a
    doc_id one text is used.
    """
    known = (labels.where(usable & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(label).cast("int").alias("label")))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # At most max_rows short rows: small enough for every task by the limit above.
    return (id_and_text(docs).join(F.broadcast(known), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.max("label").alias("label")))


def score_texts(spark: SparkSession, model) -> Callable[[str], Column]:
    """A column function that gives each text its ``model.score``; the other
    columns of a row stay where they are. A NULL text counts as empty."""
    sent = spark.sparkContext.broadcast(model)

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            batch = pa.record_batch({"text": texts.fill_null("")})
            found = [sent.value.score(part.column("text")) for part in slices([batch])]
            yield pa.array(np.concatenate(found) if found else [], pa.float64())

    return F.arrow_udf(score, "double")
