"""Document fingerprints that tell how far two versions of a text differ.

A text is cut into short paragraphs, and the digests of its distinct
paragraphs are added into the cells of an invertible Bloom lookup table. The
tables of two versions subtract cell by cell: what both hold vanishes. Cells
left with a single digest give it away, which frees further cells, until the
differing paragraphs are all recovered. If that fails, both tables are built
again four times as large.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from regfin.llm.texts import slices, text_buffer
from regfin.llm.words import mix, runs, word_hashes

CELLS = 24
PLACES = 3  # cells that hold each digest
GROWTH = 4
WORDS_PER_PARAGRAPH = 4


def paragraph_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct paragraph digests of every text and the row of each.

    A paragraph ends at a line break, and within a line after every word
    whose hash falls in one of ``WORDS_PER_PARAGRAPH`` classes. Ends thus follow the
    words themselves, and an edit changes only the paragraphs it touches.
    """
    data, offsets = text_buffer(texts)
    hashes, starts, bounds = word_hashes(data, offsets)
    if len(hashes) == 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    first = np.zeros(len(hashes), bool)
    first[1:] = hashes[:-1] >> np.uint64(40) & np.uint64(0xFFFF) < np.uint64(0x10000 // WORDS_PER_PARAGRAPH)
    first[1:] |= np.add.reduceat(data == 10, starts)[:-1] > 0
    first[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    at = np.flatnonzero(first)
    digests, rows = runs(hashes, at), np.searchsorted(bounds, at, side="right") - 1
    order = np.lexsort((digests, rows))
    digests, rows = digests[order], rows[order]
    new = changes(rows, digests)
    return digests[new], rows[new]


class Cells:
    """One table per row: how many digests each cell holds, their sum, and the
    sum of their check values (all modulo the size of the number)."""

    def __init__(self, rows: int, cells: int):
        self.cells = cells
        self.count, self.digest, self.check = np.zeros(rows * cells, np.int32), np.zeros(rows * cells, np.uint64), np.zeros(rows * cells, np.uint32)

    def places(self, digests: np.ndarray, rows: np.ndarray) -> np.ndarray:
        part = self.cells // PLACES
        return np.concatenate([rows * self.cells + k * part + (mix(digests, 11 + k) % np.uint64(part)).astype(np.int64) for k in range(PLACES)])

    def add(self, digests: np.ndarray, rows: np.ndarray, sign: np.ndarray | int = 1) -> Cells:
        at, sign = self.places(digests, rows), np.broadcast_to(np.asarray(sign, np.int32), digests.shape)
        np.add.at(self.count, at, np.tile(sign, PLACES))
        np.add.at(self.digest, at, np.tile(digests * sign.astype(np.int64).astype(np.uint64), PLACES))
        np.add.at(self.check, at, np.tile(check_value(digests) * sign.astype(np.uint32), PLACES))
        return self

    def __sub__(self, other: Cells) -> Cells:
        out = Cells(0, self.cells)
        out.count, out.digest, out.check = self.count - other.count, self.digest - other.digest, self.check - other.check
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Recover what the tables hold: the number of digests of each row, and
        whether all of them were found. Empties the tables as far as it can.

        A sum of several digests can pass for a single one. Taken out, it stays
        behind elsewhere with the opposite sign, so digests are counted by their
        signs at the end, and the turns are limited.
        """
        rows = len(self.count) // self.cells
        taken: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int32))]
        for _ in range(self.cells):
            single = np.flatnonzero(np.abs(self.count) == 1)
            sign, row = self.count[single], single // self.cells
            digests = self.digest[single] * sign.astype(np.int64).astype(np.uint64)
            pure = check_value(digests) * sign.astype(np.uint32) == self.check[single]
            pure &= (self.places(digests, row).reshape(PLACES, -1) == single).any(axis=0)
            row, sign, digests = row[pure], sign[pure], digests[pure]
            if len(row) == 0:
                break
            # A digest may stand alone in several of its cells: take it once.
            order = np.lexsort((digests, row))
            keep = order[changes(row[order], digests[order])]
            self.add(digests[keep], row[keep], -sign[keep])
            taken.append((row[keep], digests[keep], sign[keep]))
        row, digests, sign = map(np.concatenate, zip(*taken, strict=True))
        order = np.lexsort((digests, row))
        starts = np.flatnonzero(changes(row[order], digests[order]))
        net = np.add.reduceat(sign[order], starts) if len(starts) else sign
        found = np.bincount(row[order][starts][net != 0], minlength=rows)
        left = (self.count != 0) | (self.digest != 0) | (self.check != 0)
        return found, ~left.reshape(rows, self.cells).any(axis=1)

    def encoded(self) -> list[str]:
        raw = np.concatenate([x.reshape(-1, self.cells).view(np.uint8) for x in (
            self.count.astype("<i4"), self.digest.astype("<u8"), self.check.astype("<u4"))], axis=1)
        return [base64.b64encode(x.tobytes()).decode() for x in raw]


def changes(rows: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Where a sorted list of digests goes on to another digest or row."""
    return np.append(True, (digests[1:] != digests[:-1]) | (rows[1:] != rows[:-1]))[:len(rows)]


def check_value(digests: np.ndarray) -> np.ndarray:
    return mix(digests, 5).astype(np.uint32)


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], rows: int) -> np.ndarray:
    """Shared paragraphs over all paragraphs of two versions, row by row, from
    the number of differing ones that their subtracted tables give up."""
    sizes = np.bincount(a[1], minlength=rows) + np.bincount(b[1], minlength=rows)
    differing, todo, cells = np.zeros(rows, np.int64), np.arange(rows), CELLS
    while len(todo):
        number = np.full(rows, -1)
        number[todo] = np.arange(len(todo))
        tables = [Cells(len(todo), cells).add(d[number[r] >= 0], number[r[number[r] >= 0]]) for d, r in (a, b)]
        found, complete = (tables[0] - tables[1]).peel()
        differing[todo[complete]] = found[complete]
        todo, cells = todo[~complete], cells * GROWTH
    return np.where(sizes == 0, 1.0, (sizes - differing) / np.maximum(sizes + differing, 1))


def compare_versions(docs: DataFrame, text: str, versions: Sequence[str]) -> DataFrame:
    """Fingerprint a text and other versions of it, and compare them.

    Adds to ``docs`` the column ``fingerprint`` of the column ``text``, and for
    each column v of ``versions`` v_fingerprint and v_likeness (0 to 1: shared
    distinct paragraphs over all). Columns of these names are replaced. Equal
    texts have equal fingerprints. NULL counts as empty; two texts without
    words are alike.
    """
    fields = ["fingerprint", *[f"{v}_{x}" for v in versions for x in ("fingerprint", "likeness")]]
    schema = StructType([StructField(f, DoubleType() if f.endswith("_likeness") else StringType()) for f in fields])

    def compare(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for given in columns:
            batch = pa.record_batch({str(i): c.fill_null("") for i, c in enumerate(given)})
            parts = []
            for part in slices([batch], "0", max_bytes=2 << 20, max_rows=2048):
                held = [paragraph_digests(c) for c in part.columns]
                prints = [pa.array(Cells(part.num_rows, CELLS).add(*h).encoded(), pa.string()) for h in held]
                out = [prints[0]]
                for h, p in zip(held[1:], prints[1:], strict=True):
                    out += [p, pa.array(likeness(held[0], h, part.num_rows), pa.float64())]
                parts.append(pa.StructArray.from_arrays(out, names=fields))
            yield pa.concat_arrays(parts) if parts else pa.array([], schema_type)

    schema_type = pa.struct([pa.field(f, pa.float64() if f.endswith("_likeness") else pa.string()) for f in fields])
    found = docs.withColumn("__found", F.arrow_udf(compare, schema)(text, *versions))
    return found.withColumns({f: F.col("__found")[f] for f in fields}).drop("__found")
