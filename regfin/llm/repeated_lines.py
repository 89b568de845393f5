"""Removal of lines that many documents share.

A first pass hashes the lines of every document. Per slice of the hash space
two Bloom filters are filled: hashes seen once, and hashes met again after
that. The second filter alone goes back to the documents, and only lines that
it suspects of repeating are shuffled, with their text, to count them exactly
and to choose the document that keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from regfin.llm.hot_keys import join_summary
from regfin.llm.texts import STRIP_BYTES, id_and_text, read_documents, slices, utf8
from regfin.session import staged

SHARDS = 64
BITS_PER_LINE = 16
NO_ID = -(2 ** 63)


def line_key(line: bytes) -> bytes:
    """What makes two lines the same: no outer white space, A-Z in lower case."""
    return line.strip(STRIP_BYTES).lower()


def long_keys(text: bytes, shortest: int) -> set[bytes]:
    """The distinct keys of a text's lines with at least ``shortest`` code points."""
    keys = {line_key(line) for line in text.split(b"\n") if len(line) >= shortest}
    return {k for k in keys if len(k) >= shortest and (k.isascii() or len(k.decode("utf-8", "replace")) >= shortest)}


def seen_twice(docs: DataFrame, shortest: int, max_filter_mb: int) -> np.ndarray:
    """The filter of line hashes found in two documents or more, one row of
    bits per shard. Its size follows the number of lines up to
    ``max_filter_mb``; past that it suspects more lines, and misses none."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = np.array([xxhash.xxh3_64_intdigest(k) for text in utf8(part.column("text")) for k in long_keys(text, shortest)], np.uint64)
            shard, place = (found >> np.uint64(58)).astype(np.int32), found.astype(np.uint32)
            order = np.argsort(shard, kind="stable")
            bounds = np.searchsorted(shard[order], np.arange(SHARDS + 1))
            used = np.flatnonzero(np.diff(bounds))
            yield pa.record_batch({"shard": pa.array(used, pa.int32()),
                                   "places": pa.array([place[order][bounds[s]:bounds[s + 1]].tobytes() for s in used], pa.binary())})

    places = staged(docs.mapInArrow(hashes, "shard int, places binary"), "line-hashes")
    lines = places.agg(F.coalesce(F.sum(F.octet_length("places")), F.lit(0))).first()[0] // 4
    bits = 10
    while (1 << bits) * SHARDS < min(lines * BITS_PER_LINE, max_filter_mb << 23):
        bits += 1

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = {}, {}
        for batch in batches:
            for shard, raw in zip(batch.column("shard").to_pylist(), batch.column("places").to_pylist(), strict=True):
                if shard not in once:
                    once[shard], again[shard] = np.zeros(1 << bits, bool), np.zeros(1 << bits, bool)
                at, times = np.unique(np.frombuffer(raw, np.uint32) >> np.uint32(32 - bits), return_counts=True)
                again[shard][at[once[shard][at] | (times > 1)]] = True
                once[shard][at] = True
        yield pa.record_batch({"shard": pa.array(list(again), pa.int32()),
                               "bits": pa.array([np.packbits(x).tobytes() for x in again.values()], pa.binary())})

    out = np.zeros((SHARDS, (1 << bits) // 8), np.uint8)
    for shard, raw in places.repartition(SHARDS, "shard").mapInArrow(fill, "shard int, bits binary").collect():
        out[shard] = np.frombuffer(raw, np.uint8)
    return out


def suspected(filter_: np.ndarray, digest: int) -> bool:
    bits = (filter_.shape[1] * 8).bit_length() - 1
    place = (digest & 0xFFFFFFFF) >> (32 - bits)
    return bool(filter_[digest >> 58, place >> 3] & (128 >> (place & 7)))


def repeated_lines(docs: DataFrame, shortest: int = 20, least_docs: int = 3, max_filter_mb: int = 64) -> DataFrame:
    """Lines to drop: (doc_id, hashes of the keys that this document loses).

    A key of at least ``shortest`` code points in at least ``least_docs`` (two
    or more) documents stays only in the largest doc_id holding it.
    """
    texts = id_and_text(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    sent = docs.sparkSession.sparkContext.broadcast(seen_twice(texts, shortest, max_filter_mb))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), utf8(part.column("text")), strict=True):
                for key in long_keys(text, shortest):
                    digest = xxhash.xxh3_64_intdigest(key)
                    if suspected(sent.value, digest):
                        rows.append((doc_id, key, _signed(digest)))
            ids, keys, digests = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "key": pa.array(keys, pa.binary()), "digest": pa.array(digests, pa.int64())})

    held = staged(texts.mapInArrow(suspects, "doc_id long, key binary, digest long"), "suspected-lines")
    shared = held.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= least_docs)
    lost = join_summary(held, shared, ["key"], "doc_id").where(F.col("doc_id") < F.col("keeper"))
    return lost.groupBy("doc_id").agg(F.collect_set("digest").alias("lost"))


def drop_repeated_lines(docs: DataFrame, shortest: int = 20, least_docs: int = 3, max_filter_mb: int = 64) -> DataFrame:
    """Documents without the lines that others share: all columns of ``docs``
    with ``text`` cleaned, plus n_lines (before) and n_dropped.

    The key of a line is the line without outer white space and with A-Z in
    lower case. Keys of at least ``shortest`` code points found in at least
    ``least_docs`` documents lose all their lines except in the document with
    the largest doc_id holding them. Other lines stay as they are. A NULL or
    empty text is one empty line, and stays what it is. Rows that repeat a
    doc_id count as documents of their own but are cleaned alike; a row
    without doc_id ranks below all others.
    """
    lost = repeated_lines(docs, shortest, least_docs, max_filter_mb).withColumnRenamed("doc_id", "__of")
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    joined = docs.select(*own).join(lost, F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)) == F.col("__of"), "left")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts, counts, dropped = [], [], []
            for text, gone in zip(part.column("text").to_pylist(), part.column("lost").to_pylist(), strict=True):
                lines = (text or "").split("\n")
                counts.append(len(lines))
                if gone:
                    gone = set(gone)
                    kept = [x for x in lines if len(x) < shortest or _signed(xxhash.xxh3_64_intdigest(line_key(x.encode()))) not in gone]
                    dropped.append(len(lines) - len(kept))
                    texts.append("\n".join(kept))
                else:
                    dropped.append(0)
                    texts.append(text)
            yield pa.record_batch({"row": part.column("row"), "clean": pa.array(texts, pa.string()),
                                   "n_lines": pa.array(counts, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())})

    cleaned = joined.select(F.struct(*[F.col(c) for c in own if c != "text"]).alias("row"), "text", "lost")
    schema = StructType([cleaned.schema["row"], StructField("clean", StringType()), StructField("n_lines", LongType()),
                         StructField("n_dropped", LongType())])
    return (cleaned.mapInArrow(clean, schema)
            .select(*[F.col("clean").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in own], "n_lines", "n_dropped"))


def _signed(digest: int) -> int:
    return digest - (1 << 64) * (digest >> 63)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines, lines dropped, and the SHA-256 of what stays."""
    cleaned = drop_repeated_lines(read_documents(spark, root).select("doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))
