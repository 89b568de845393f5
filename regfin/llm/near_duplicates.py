"""Near-duplicate documents by circulant MinHash.

A document is the set of its five-word shingles. One permutation spreads the
shingles over a ring, a second one gives every place on the ring a rank, and
shifting that ring by one place at a time yields all coordinates of the
signature from the same two permutations. Documents that agree in a band of
coordinates are candidates; links are confirmed on the full sets.

Equal sets are merged first. A crowded band does not pair all its members:
each is compared with the most similar of the documents chosen as centres of
its bands. Members still outside the largest component of a band meet new
centres from that component, and those that stay outside are compared with the
whole component and with each other, block by block. No candidate between
components stays untested.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regfin.operators.components import stars
from regfin.llm.idfilter import matching
from regfin.llm.texts import id_and_text, read_documents, slices, text_buffer
from regfin.llm.words import mix, powers, word_hashes
from regfin.session import staged

WORDS = 5
BANDS, ROWS = 40, 5
COORDINATES = BANDS * ROWS
RING_BITS = 20
#: Coordinates whose bits may differ between linked documents: 25 of 200 are
#: expected at a similarity of 0.75, with a standard deviation below 5.
MAX_DIFFERENT_BITS = 50
CENTRE_ROUNDS, NEAREST_CENTRES = 2, 4
BLOCK = 512


@cache
def _ring() -> np.ndarray:
    ranks = np.random.default_rng(77).permutation(1 << RING_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:COORDINATES - 1]]), COORDINATES)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, sorted within it, and where each
    text's begin (one entry more than texts). Fewer than five words count as
    one shingle."""
    data, offsets = text_buffer(texts)
    hashes, _, bounds = word_hashes(data, offsets)
    words = np.diff(bounds)
    sizes = np.where(words > 0, np.maximum(words - WORDS + 1, 1), 0)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    padded, factor = np.concatenate([hashes, np.zeros(WORDS, np.uint64)]), powers(8)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(row)) - ends[row] + bounds[row]
    shingles = np.zeros(len(row), np.uint64)
    for k in range(WORDS):
        inside = padded[at + k] * factor[k]
        if (words < WORDS).any():
            inside[at + k >= bounds[row + 1]] = 0
        shingles += inside
    shingles = mix(shingles, 2)
    for a, b in zip(ends.tolist(), ends[1:].tolist()):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
    return shingles[new], np.searchsorted(np.flatnonzero(new), ends)


def signatures(shingles: np.ndarray, bounds: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """All coordinates of every set; the largest number for an empty one."""
    out = np.full((len(bounds) - 1, COORDINATES), np.uint32(0xFFFFFFFF))
    places = (mix(shingles, 9) >> np.uint64(64 - RING_BITS)).astype(np.int64)
    for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
        for start in range(a, b, 2048):
            np.minimum(out[i], ring[places[start:min(b, start + 2048)]].min(axis=0), out=out[i])
    return out


def sign_documents(docs: DataFrame) -> DataFrame:
    """Per document: set size, two sums that identify the set, one bit of each
    coordinate in four numbers, and a hash of each band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ring = _ring()
        lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1)), x.shape[1]).cast(pa.list_(pa.int64()))
        for part in slices(batches):
            shingles, bounds = shingle_sets(part.column("text"))
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles, s), dtype=np.uint64)]) for s in (21, 22)]
            found = mix(signatures(shingles, bounds, ring).astype(np.uint64), 4)
            bits = np.zeros((part.num_rows, 32), np.uint8)
            bits[:, :COORDINATES // 8] = np.packbits((found & np.uint64(1)).astype(np.uint8), axis=1)
            bands = (found.reshape(-1, BANDS, ROWS) * powers(8)[:ROWS]).sum(axis=2, dtype=np.uint64)
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64), 6)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_shingles": pa.array(np.diff(bounds), pa.int64()),
                **{n: pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for n, s in zip(("sum_a", "sum_b"), sums, strict=True)},
                "bits": lists(bits.view(np.int64)), "bands": lists(bands.view(np.int64))})

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, sum_a long, sum_b long, bits array<long>, bands array<long>")


def _alike(a: str, b: str, percent: int) -> tuple[Column, Column]:
    """Different bits of two signatures, and whether sizes and bits allow a link."""
    different = sum((F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(4)), F.lit(0))
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    return different, (small * 100 >= large * percent) & (different <= MAX_DIFFERENT_BITS)


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text_a"):
            (left, x), (right, y) = shingle_sets(part.column("text_a")), shingle_sets(part.column("text_b"))
            keep = []
            for i in range(part.num_rows):
                both = np.sort(np.concatenate([left[x[i]:x[i + 1]], right[y[i]:y[i + 1]]]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    named = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
    return pairs.join(named("a"), "a").join(named("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def linked_in_blocks(asking: DataFrame, members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components of asking documents to those of
    the members of their host.

    Both tables hold (id, host, component). Every asking document is compared
    with every member, but a link is given only if those of the same task have
    not joined its components yet, so links never outnumber the documents. Documents are dealt into blocks of about
    ``BLOCK``, and each task compares one block of either side on full sets:
    the members' shingles are sorted once, and a look-up of an asking
    document's shingles counts what it shares with every member.
    """
    parts = lambda df, name: df.groupBy("host").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = parts(asking, "ask_blocks").join(parts(members, "blocks"), "host")
    deal = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    cell = ["host", "ask_block", "block"]
    asks = asking.join(sizes, "host").select("id", "host", "component", deal("ask_blocks").alias("ask_block"), every("blocks").alias("block"))
    held = members.join(sizes, "host").select("id", "host", "component", deal("blocks").alias("block"), every("ask_blocks").alias("ask_block"))
    text = lambda df, x: df.join(texts.withColumnRenamed("doc_id", "id"), "id").select(F.col("id").alias(x), F.col("text").alias(f"text_{x}"), *[F.col(c).alias(c) for c in ("component", *cell)])

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found: tuple[list[int], list[int]] = ([], [])
        joined: dict[int, int] = {}

        def part(c: int) -> int:
            while (up := joined.get(c, c)) != c:
                joined[c] = joined.get(up, up)
                c = up
            return c

        if left.num_rows and right.num_rows:
            column = lambda table, name: pa.concat_arrays(table.column(name).chunks)
            (asked, x), (shingles, y) = shingle_sets(column(left, "text_a")), shingle_sets(column(right, "text_b"))
            ids, own = np.asarray(right.column("b")), np.asarray(left.column("a"))
            theirs, component = np.asarray(right.column("component")), left.column("component").to_pylist()
            sizes = np.diff(y)
            order = np.argsort(shingles, kind="stable")
            shingles, holder = shingles[order], np.repeat(np.arange(len(ids)), sizes)[order]
            first, last = np.searchsorted(shingles, asked), np.searchsorted(shingles, asked, side="right")
            for i in range(len(own)):
                a, n = first[x[i]:x[i + 1]], (last - first)[x[i]:x[i + 1]]
                at = np.repeat(a - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
                shared = np.bincount(holder[at], minlength=len(ids))
                linked = np.flatnonzero((100 * shared >= percent * (sizes + (x[i + 1] - x[i]) - shared)) & (theirs != component[i]))
                others, at = np.unique(theirs[linked], return_index=True)
                for other, b in zip(others.tolist(), ids[linked[at]].tolist(), strict=True):
                    if part(other) != part(component[i]):
                        joined[part(other)] = part(component[i])
                        found[0].append(own[i])
                        found[1].append(b)
        return pa.table({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})

    return text(asks, "a").groupBy(cell).cogroup(text(held, "b").groupBy(cell)).applyInArrow(compare, "a long, b long")


def _open_bands(crowded: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The members of bands that more than one component shares, with their
    component and the one with most members (``main``)."""
    placed = crowded.withColumn("component", F.col("id"))
    if groups:
        placed = crowded.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    by_band = placed.groupBy("band", "component").agg(F.count("*").alias("n")).groupBy("band")
    mixed = by_band.agg(F.count("*").alias("parts"), F.max_by("component", F.struct("n", "component")).alias("main"))
    return placed.join(mixed.where("parts > 1").drop("parts"), "band")


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of near duplicates: (doc_id, n_shingles, component_id, kept).

    Words are runs of non-white-space with A-Z in lower case. Two documents
    are linked if their sets share at least ``percent`` of their union;
    component_id is the smallest doc_id reachable over links, and the document
    with that id is ``kept``. Documents without words are linked with nothing.
    A doc_id names one text: rows that repeat it share their result. Rows
    without doc_id are kept, with no component. Other columns are ignored.
    """
    docs = id_and_text(docs)
    signed = staged(sign_documents(docs.where("doc_id is not null")), "signatures")
    own_set = ["n_shingles", "sum_a", "sum_b"]
    sets = signed.where("n_shingles > 0").groupBy(own_set).agg(F.min("doc_id").alias("set_id"))
    members = signed.join(sets, own_set, "left").withColumn("set_id", F.coalesce("set_id", "doc_id"))
    first = (F.col("doc_id") == F.col("set_id")) & (F.col("n_shingles") > 0)
    members = staged(members.select("doc_id", "n_shingles", "set_id", F.when(first, F.col("bits")).alias("bits"), F.when(first, F.col("bands")).alias("bands")), "members")
    sketches = members.where("bits is not null").select(F.col("set_id").alias("id"), F.struct(F.col("n_shingles").alias("n"), "bits").alias("s"), "bands").dropDuplicates(["id"])

    # Bands with two sets or more.
    banded = sketches.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("held")).where("held > 1").drop("held")
    crowded = staged(banded.join(shared, "band"), "crowded")
    known = staged(sketches.drop("bands").join(crowded.select("id").distinct(), "id", "left_semi"), "sketches")
    texts = matching(docs, "doc_id", known.select("id")).groupBy("doc_id").agg(F.min("text").alias("text"))
    texts = staged(texts, "candidate-texts")
    side = lambda x: known.select(F.col("id").alias(x), F.col("s").alias(f"s_{x}"))
    different, possible = _alike("s_a", "s_b", percent)

    groups = None
    for turn in range(CENTRE_ROUNDS):
        open_ = _open_bands(crowded, groups)
        centre = F.min(F.when(F.col("component") == F.col("main"), F.struct(F.xxhash64("id", "band", F.lit(turn)), "id")))
        centres = open_.groupBy("band").agg(centre["id"].alias("b"))
        pairs = open_.where("component <> main").join(centres, "band").select(F.col("id").alias("a"), "b").distinct()
        scored = pairs.join(side("a"), "a").join(side("b"), "b").where(possible).select("a", "b", different.alias("different"))
        rank = F.row_number().over(Window.partitionBy("a").orderBy("different", "b"))
        nearest = scored.withColumn("rank", rank).where(F.col("rank") <= NEAREST_CENTRES).select("a", "b")
        found = staged(confirmed(nearest, texts, percent), "links-to-centres")
        groups = stars(groups.union(found).toDF("a", "b") if groups else found).withColumnRenamed("node", "id")

    open_ = staged(_open_bands(crowded, groups), "open-bands")
    outside = open_.where("component <> main").select("id", F.col("main").alias("host"), "component").distinct()
    inside = known.select("id").join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("host"))
    inside = inside.join(outside.select("host").distinct(), "host", "left_semi").select("id", "host", F.col("host").alias("component"))
    found = staged(linked_in_blocks(outside, inside.union(outside).distinct(), texts, percent), "links-between")

    groups = stars(groups.union(found).toDF("a", "b")).withColumnRenamed("node", "set_id")
    found = members.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left").withColumn("component_id", F.coalesce("component", "set_id"))
    found = found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    unnamed = sign_documents(docs.where("doc_id is null")).select("doc_id", "n_shingles", F.lit(None).cast("long"), F.lit(True))
    return found.union(unnamed)


def documents_in_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_documents(spark, root))
