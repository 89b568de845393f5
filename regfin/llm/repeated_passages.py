"""Removal of passages that also stand elsewhere, byte by byte.

Equal strings of ``length`` bytes choose the same short piece of themselves as
anchor. Anchors are counted over all documents. Where the whole surroundings
of an anchor are found twice, they are repeated as a whole. Where only the
anchor is, its surroundings are compared by suffix sorting: neighbours in the
sorted order that share ``length`` bytes are the repeats. No sort holds more
than a fixed number of bytes, however many surroundings an anchor has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regfin.llm.idfilter import matching
from regfin.llm.suffixes import suffix_order
from regfin.llm.texts import document_key, id_and_text, read_documents, slices, text_buffer, utf8
from regfin.llm.words import _BACK, mix, powers
from regfin.session import staged

CHUNK_BYTES = 1 << 20
_VALUES = np.random.default_rng(4711).integers(1, 2 ** 64, 256, np.uint64)


class Pieces:
    """Hashes of any pieces of a run of bytes, from sums over its beginnings."""

    def __init__(self, data: np.ndarray):
        self.back = powers(len(data) + 1, _BACK)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers(len(data) + 1)[:len(data)], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start], 31)


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, Pieces]:
    """Where the anchors are: in every string of ``length`` bytes within a text,
    the piece of a third of that with the lowest hash, the first of equals."""
    size, pieces = length // 3, Pieces(data)
    starts = len(data) - length + 1
    if starts <= 0:
        return np.empty(0, np.int64), pieces
    at = np.arange(len(data) - size + 1)
    lowest = pieces.hash(at, at + size) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    span, want = 1, length - size + 1
    while span < want:
        step = min(span, want - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    row = np.searchsorted(offsets, np.arange(starts), side="right") - 1
    chosen = np.zeros(len(data), bool)
    chosen[(lowest[:starts] & np.uint64(0xFFFFFFFF))[np.arange(starts) + length <= offsets[row + 1]].astype(np.int64)] = True
    return np.flatnonzero(chosen), pieces


def anchor_table(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, at, anchor, around): place of each anchor, its hash, and a hash
    of all bytes that share a string of ``length`` with it."""
    size = length // 3

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=2 << 20):
            data, offsets = text_buffer(part.column("text"))
            at, pieces = anchors(data, offsets, length)
            row = np.searchsorted(offsets, at, side="right") - 1
            left, right = np.maximum(at + size - length, offsets[row]), np.minimum(at + length, offsets[row + 1])
            around = pieces.hash(left, right) ^ mix((at - left).astype(np.uint64) << np.uint64(32) | (right - at).astype(np.uint64), 8)
            yield pa.record_batch({"doc_id": part.column("doc_id").take(pa.array(row)), "at": pa.array(at - offsets[row], pa.int64()),
                                   "anchor": pa.array(pieces.hash(at, at + size).view(np.int64)), "around": pa.array(around.view(np.int64))})

    return docs.mapInArrow(find, "doc_id long, at long, anchor long, around long")


def sorted_strings(passages: list[bytes], place: np.ndarray, many: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All strings of ``length`` bytes in the passages, in sorted order: number
    of the passage, start in it, hash, and whether the string is elsewhere too.

    ``place`` tells where a passage starts (equal for equal places), ``many``
    whether it stands for several equal ones.
    """
    sizes = np.array([len(p) for p in passages])
    ends = np.cumsum(sizes)
    data = b"".join(passages)
    order = suffix_order(data, length)
    of = np.searchsorted(ends, order, side="right")
    fits = order + length <= ends[of]
    order, of = order[fits], of[fits]
    hashes = Pieces(np.frombuffer(data, np.uint8)).hash(order, order + length)
    start = order - (ends - sizes)[of]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.empty(0, np.int64)
    if len(first) == 0:
        return first, first, hashes, np.empty(0, bool)
    # Neighbours with a common prefix of the full length repeat unless they are the same place.
    where = mix(place[of] + start.astype(np.uint64), 12)
    again = (np.minimum.reduceat(where, first) != np.maximum.reduceat(where, first)) | np.logical_or.reduceat(many[of], first)
    return of, start, hashes, np.repeat(again, np.diff(np.append(first, len(order))))


def first_and_last(of: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The passages' numbers, and the first and last start in each."""
    order = np.lexsort((start, of))
    of, start = of[order], start[order]
    edge = np.flatnonzero(np.append(True, of[1:] != of[:-1])) if len(of) else np.empty(0, np.int64)
    return of[edge], start[edge], start[np.append(edge[1:], len(of)) - 1] if len(of) else edge


def repeats_by_sorting(passages: list[bytes], place: np.ndarray, many: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which passages hold a string of ``length`` bytes that is elsewhere too:
    their numbers, and the first and last start of such strings in each."""
    of, start, _, again = sorted_strings(passages, place, many, length)
    return first_and_last(of[again], start[again])


def shared_with_edges(anchor: np.ndarray, pieces: list[bytes]) -> np.ndarray:
    """How many leading bytes of each piece the first or the last piece of the
    same anchor begins with; -1 where neither of the two has that anchor."""
    shared = np.full(len(pieces), -1)
    for edge in {0, len(pieces) - 1}:
        rows, n = np.flatnonzero(anchor == anchor[edge]), len(pieces[edge])
        padded = b"".join(pieces[i][:n].ljust(n, b"\0") + b"\1" for i in rows)
        same = np.frombuffer(padded, np.uint8).reshape(-1, n + 1) == np.frombuffer(pieces[edge] + b"\0", np.uint8)
        shared[rows] = np.maximum(shared[rows], np.minimum(same.argmin(1), [len(pieces[i]) for i in rows]))
    return shared


def compared_spans(passages: DataFrame, length: int) -> DataFrame:
    """Spans (doc_id, start, stop) of strings of ``length`` bytes that several
    passages (anchor, doc_id, at, start, many, passage) hold.

    The passages are put in order by what follows from their anchor on, and cut
    into sorts of about ``CHUNK_BYTES``. Those that share a string stand
    together there, so it can only go on in another sort if the first or last
    passage of its own has the same bytes from the anchor on. Passages with such
    strings are sorted once more, in the order of what precedes their anchor.
    The few strings that may go on there too are counted over all sorts. Each
    sort passes a string on once, so one that very many documents share is no
    large group.
    """

    def columns(part: pa.RecordBatch) -> tuple:
        anchor, ids, at, start = (np.asarray(part.column(n)) for n in ("anchor", "doc_id", "at", "start"))
        return anchor, ids, at, start, np.asarray(part.column("many").to_pylist(), bool), part.column("passage").to_pylist()

    def by_following(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "passage", max_bytes=CHUNK_BYTES):
            anchor, ids, at, begin, many, texts = columns(part)
            of, first, last = repeats_by_sorting(texts, _places(ids, begin), many, length)
            span = np.full((2, len(texts)), -1)
            span[:, of] = begin[of] + first, begin[of] + last + length
            span[:, many] = -1
            before = (at - begin).tolist()
            # The last start of a string that may go on in another sort.
            unsure = at - begin + shared_with_edges(anchor, [t[n:] for t, n in zip(texts, before, strict=True)]) - length
            keep = (span[1] >= 0) | (unsure >= 0)
            preceding = [t[:n][::-1] if u >= 0 else None for t, n, u in zip(texts, before, unsure.tolist(), strict=True)]
            found = part.select(["anchor", "doc_id", "at", "start", "many"]).to_pydict() | {
                "passage": pa.array([None if p is None else t for t, p in zip(texts, preceding, strict=True)], pa.binary()),
                "preceding": pa.array(preceding, pa.binary()), "unsure": pa.array(unsure), "first": pa.array(span[0]), "stop": pa.array(span[1])}
            yield pa.record_batch(found).filter(pa.array(keep))

    def by_preceding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "passage", max_bytes=CHUNK_BYTES):
            anchor, ids, at, begin, many, texts = columns(part)
            of, start, hashes, again = sorted_strings(texts, _places(ids, begin), many, length)
            row, first, last = first_and_last(*(x[again & ~many[of]] for x in (of, start)))
            first, stop = begin[row] + first, begin[row] + last + length
            new = (first < np.asarray(part.column("first"))[row]) | (stop > np.asarray(part.column("stop"))[row])
            row, first, stop = row[new], first[new], stop[new]
            yield pa.record_batch({"string": pa.nulls(len(row), pa.int64()), "single": pa.nulls(len(row), pa.bool_()), "doc_id": pa.array(ids[row]),
                                   "at": pa.array(at[row]), "start": pa.array(first), "stop": pa.array(stop)})
            distance = (at - begin)[of] - start
            shared = shared_with_edges(anchor, part.column("preceding").to_pylist())
            unsure = (distance <= shared[of]) & (start <= np.asarray(part.column("unsure"))[of])
            of, start, hashes, again, distance = (x[unsure] for x in (of, start, hashes, again, distance))
            # Equal strings have their anchor at the same distance; two anchors around one place differ in it.
            strings, one = np.unique(mix(hashes + mix(anchor[of].view(np.uint64) + distance.astype(np.uint64), 14), 15), return_index=True)
            of, start = of[one], (begin[of] + start)[one]
            yield pa.record_batch({"string": pa.array(strings.view(np.int64)), "single": pa.array(~again[one]), "doc_id": pa.array(ids[of]),
                                   "at": pa.array(at[of]), "start": pa.array(start), "stop": pa.array(start + length)})

    following = F.expr("substring(passage, cast(at - start + 1 as int))")
    parts = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = passages.repartitionByRange(parts, "anchor", following, "passage").sortWithinPartitions("anchor", following, "passage")
    once = staged(ordered.mapInArrow(by_following, "anchor long, doc_id long, at long, start long, many boolean, passage binary, preceding binary, "
                                     "unsure long, first long, stop long"), "sorted-once")
    ordered = once.where("unsure >= 0").repartitionByRange("anchor", "preceding", "passage").sortWithinPartitions("anchor", "preceding", "passage")
    twice = staged(ordered.mapInArrow(by_preceding, "string long, single boolean, doc_id long, at long, start long, stop long"), "sorted-twice")
    sorts = F.count("*").over(Window.partitionBy("string"))
    across = twice.where("string is not null").withColumn("sorts", sorts).where("single and sorts > 1")
    spans = once.where("stop >= 0").select("doc_id", F.col("first").alias("start"), "stop")
    return spans.union(twice.where("string is null").select("doc_id", "start", "stop")).union(
        # All strings around one place overlap there, so they cover a single span.
        across.groupBy("doc_id", "at").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).select("doc_id", "start", "stop"))


def _places(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return mix(ids.astype(np.uint64), 13) + starts.astype(np.uint64)


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Spans of bytes (doc_id, start, stop) covered by strings of ``length``
    bytes that also start elsewhere; spans of a document may overlap."""
    size = length // 3
    found = staged(anchor_table(docs, length), "anchors")
    twice = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found = staged(found.join(twice, "anchor"), "repeated-anchors")
    held = found.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("one"))
    held = staged(held, "surroundings")
    # Surroundings found twice are repeated as a whole.
    whole = found.join(held.where("n > 1").select("anchor", "around"), ["anchor", "around"])
    whole = whole.select("doc_id", F.greatest(F.col("at") + size - length, F.lit(0)).alias("start"), (F.col("at") + length).alias("stop"))
    # The others are compared with one example of each kind around the same anchor.
    unsure = held.groupBy("anchor").agg(F.min("n").alias("least")).where("least = 1").select("anchor")
    examples = held.join(unsure, "anchor").select("anchor", F.col("one.doc_id").alias("doc_id"), F.col("one.at").alias("at"), (F.col("n") > 1).alias("many"))
    wanted = staged(examples.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "at", "many")).alias("wanted")), "compared")
    texts = matching(docs, "doc_id", wanted.select("doc_id")).dropDuplicates(["doc_id"]).join(wanted, "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for doc_id, text, places in zip(part.column("doc_id").to_pylist(), utf8(part.column("text")), part.column("wanted").to_pylist(), strict=True):
                for p in places:
                    start = max(0, p["at"] + size - length)
                    rows.append((p["anchor"], doc_id, p["at"], start, p["many"], text[start:p["at"] + length]))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 6
            yield pa.record_batch({n: pa.array(c, t) for n, c, t in zip(("anchor", "doc_id", "at", "start", "many", "passage"), columns, (
                pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()), strict=True)})

    passages = staged(texts.mapInArrow(cut, "anchor long, doc_id long, at long, start long, many boolean, passage binary"), "passages")
    return whole.union(compared_spans(passages, length))


def drop_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Documents without the bytes that repeat: (doc_id, n_bytes, spans, kept).

    A byte goes if a string of ``length`` bytes over it also starts at any
    other place, in the same document or another; strings are judged on the
    input. ``spans`` lists the removed runs of bytes (start, stop), ``kept`` is
    what stays, as bytes, since a run may end within a character. A NULL text
    counts as empty. A doc_id names one text; rows that repeat it are places
    of their own, and so are rows without doc_id. Other columns are ignored.
    """
    texts = id_and_text(docs).withColumn("key", document_key())
    spans = repeated_spans(texts.select(F.col("key").alias("doc_id"), "text"), length)
    spans = spans.groupBy(F.col("doc_id").alias("key")).agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sizes, gone, kept = [], [], []
            for text, found in zip(utf8(part.column("text")), part.column("spans").to_pylist(), strict=True):
                runs, rest, end = [], [], 0
                for s in sorted((s["start"], min(s["stop"], len(text))) for s in found or ()):
                    if runs and s[0] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], s[1])
                    else:
                        runs.append(list(s))
                for start, stop in runs:
                    rest.append(text[end:start])
                    end = stop
                sizes.append(len(text))
                gone.append([{"start": a, "stop": b} for a, b in runs])
                kept.append(b"".join([*rest, text[end:]]))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()),
                                   "spans": pa.array(gone, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), "kept": pa.array(kept, pa.binary())})

    joined = texts.join(spans, "key", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed, and the SHA-256 of what stays."""
    done = drop_repeated_passages(read_documents(spark, root))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return done.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
