"""Packing of token sequences of bounded length with little padding.

Large-item matching: pieces above a third of the length can share a sequence
at most in pairs, so each is matched with the longest other one that fits;
shorter pieces then go where the least room that suffices is left. The plan
depends only on how many pieces have each length, a table of at most
``max_tokens`` rows, and is worked out on that; texts never move for it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regfin.llm.texts import id_and_text, read_documents, slices
from regfin.llm.tokenizing import TokenIds, loaded
from regfin.session import staged

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of every length into sequences of ``size``.

    Returns runs (length, first piece, pieces, first sequence, offset): the
    pieces of that length from the first on, one to each of as many
    consecutive sequences, all at the same offset.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    used: dict[int, int] = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int]] = []
    by_room: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # (first sequence, sequences) by room left
    sequences = 0

    def put(length: int, many: int, first: int, offset: int) -> None:
        runs.append((length, used[length], many, first, offset))
        used[length] += many
        left[length] -= many

    large = sorted((n for n in left if 3 * n > size), reverse=True)
    for a in large:
        while left[a]:
            b = next((n for n in large if n <= size - a and left[n] > (n == a)), None)
            many = left[a] if b is None else left[a] // 2 if b == a else min(left[a], left[b])
            put(a, many, sequences, 0)
            if b is not None:
                put(b, many, sequences, a)
            by_room[size - a - (b or 0)].append((sequences, many))
            sequences += many
    for n in sorted((n for n in left if 3 * n <= size), reverse=True):
        room = n
        while left[n]:
            while room <= size and not by_room[room]:
                room += 1
            if room > size:  # none has room: open as many as the rest fills
                many = -(-left[n] // (size // n))
                by_room[size].append((sequences, many))
                sequences += many
                room = size
            first, many = by_room[room].pop()
            fit = room // n  # the same sequence stays the best fit until it is full
            whole = min(many, left[n] // fit)
            if whole:
                for k in range(fit):
                    put(n, whole, first, size - room + k * n)
                by_room[room - fit * n].append((first, whole))
            elif left[n]:
                rest, whole = left[n], 1
                for k in range(rest):
                    put(n, 1, first, size - room + k * n)
                by_room[room - rest * n].append((first, 1))
            if many > whole:
                by_room[room].append((first + whole, many - whole))
            room = n
    return runs


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0,
                   keep_ids: bool = False) -> DataFrame:
    """Encode documents, each closed by ``end_id``, and place them into sequences.

    Only documents longer than ``max_tokens`` are cut. One row per piece: its
    place in the document (``piece``, ``start``, ``length``), a CRC-32 of its
    ids, and its place in the packed data (``sequence_id``, ``offset``); with
    ``keep_ids`` also the ids. Every input row is packed, repeated rows too; a
    NULL or empty text is its end id alone; an empty table gives no rows.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = loaded(TokenIds, definition.value), TaskContext.get().partitionId(), {}
        for part in slices(batches):
            rows = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.ids(part.column("text").to_pylist()), strict=True):
                ids += end
                for k, start in enumerate(range(0, len(ids), 4 * max_tokens)):
                    piece = ids[start:start + 4 * max_tokens]
                    n = len(piece) // 4
                    nth = seen[n] = seen.get(n, -1) + 1
                    rows.append((doc_id, k, start // 4, n, zlib.crc32(piece), task, nth, np.frombuffer(piece, "<i4") if keep_ids else None))
            names = [f.split()[0] for f in PIECES.split(", ")] + ["ids"]
            columns = dict(zip(names, map(list, zip(*rows, strict=True)), strict=True))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
            yield pa.record_batch({n: pa.array(columns[n], t) for n, t in list(zip(names, types, strict=True))[:8 if keep_ids else 7]})

    pieces = staged(id_and_text(docs).mapInArrow(encode, PIECES + ", ids array<int>" * keep_ids), "pieces")
    # A piece's number among those of its length: those of earlier tasks, and its own in the task.
    held = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    held = staged(held.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    counts = {r["length"]: r["n"] for r in held.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = sorted(plan_sequences(counts, max_tokens))
    plan = spark.sparkContext.broadcast(np.array(runs, np.int64).reshape(-1, 5))

    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        table = plan.value
        base = int((table[:, 1] + table[:, 2]).max()) + 1
        run = table[np.searchsorted(table[:, 0] * base + table[:, 1], np.asarray(length) * base + np.asarray(nth), side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 3] + np.asarray(nth) - run[:, 1]), pa.array(run[:, 4])], ["sequence_id", "offset"])

    place.__annotations__ = {"length": pa.Array, "nth": pa.Array, "return": pa.Array}
    # Only these two numbers go to Python, whatever else a piece carries.
    at = F.arrow_udf(place, "sequence_id long, offset long")("length", F.col("nth") + F.col("before"))
    placed = pieces.join(held.drop("n"), ["length", "task"]).withColumn("at", at)
    return placed.select(*[c for c in pieces.columns if c not in ("task", "nth")], "at.sequence_id", "at.offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
