"""Shared helpers for jobs over a ``documents`` table (doc_id, text, ...)."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The white space that separates words: blank and the control characters 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
STRIP_BYTES = b" \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that text jobs read; a NULL text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def document_key() -> Column:
    """The doc_id, or for rows without one a number of at least 2 ** 62 made
    from the text: different texts stay apart, equal ones are one document."""
    made = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 2).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col("doc_id").cast("long"), made)


def release_memory() -> None:
    """Give memory that this worker no longer uses back to the machine.
    Workers live on between tasks and jobs, and share it with the executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 2 << 20,
           max_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of at most ``max_rows`` rows and about
    ``max_bytes`` of text, so that what a task derives from one run stays
    small. A longer text forms a run of its own."""
    release_memory()  # what the task before has left
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = np.array(pc.binary_length(batch.column(column)).fill_null(0), dtype=np.int64)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = min(max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right"))), start + max_rows)
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; NULL as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column as one array, and where each text starts
    (one more entry than texts). No copy of the text is made."""
    if column.null_count:
        column = column.fill_null("")
    wide = column.cast(pa.large_string())
    offsets = np.frombuffer(wide.buffers()[1], dtype=np.int64)[wide.offset:wide.offset + len(wide) + 1]
    if wide.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(wide.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]
