"""Tables of stored HTML pages.

Pages are parsed in one pass with the standard parser, which decodes entities.
The open elements are kept on stacks by name, so work and memory grow with the
length of a page only, however deep its elements are nested. What a page gives
is either its table rows, one by one, or a few rows per page for a job that
reads a certain table; the work after that stays in generated code.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from regfin.functions.text import strip_ws

# Elements searched for a heading, in document order.
ANCHOR_TAGS = ("h2", "h3", "caption", "th", "div", "td")
NO_CONTENT = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "wbr"))
FIRST_CELLS = 4  # as many cells of a row as any job reads

ROW = pa.struct([("cells", pa.list_(pa.string())), ("href", pa.string())])
ROWS_DDL = "array<struct<cells: array<string>, href: string>>"
TABLE_ROWS = "table_no int, row_no int, cells array<string>, href string"


class _Text:
    """Growing text that is cut when it is complete."""

    def __init__(self):
        self.pieces: list[str] = []
        self.length = 0

    def add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def __str__(self) -> str:
        self.pieces = ["".join(self.pieces)]
        return self.pieces[0]


class _Row:
    """A row of a table; its cells are places in the texts of the page."""

    __slots__ = ("table", "number", "marked", "own", "first", "href")

    def __init__(self, table: int, number: int, marked: bool):
        self.table, self.number, self.marked = table, number, marked
        self.own: list[_Element] = []  # td and th of this row itself
        self.first: list[_Element] = []  # its first td, those of inner tables too
        self.href: str | None = None


class _Element:
    """Where an element starts and ends in the raw text and in the trimmed one."""

    __slots__ = ("start", "end", "trimmed", "trimmed_end", "tables")

    def __init__(self, page: _Page):
        self.start, self.trimmed, self.tables = page.raw.length, page.trimmed.length, len(page.spans)
        self.end = self.trimmed_end = -1


class _Page(HTMLParser):
    """Rows of all tables in document order, and where headings start and end."""

    def __init__(self, body: str):
        super().__init__(convert_charrefs=True)
        self.raw, self.trimmed, self.piece = _Text(), _Text(), ""
        self.open: list[tuple[str, object]] = []
        self.at: defaultdict[str, list[int]] = defaultdict(list)  # places in ``open`` by name
        self.spans: list[list[int]] = []  # per table: rows before its start, and before its end
        self.counts: list[int] = []  # rows of each table itself
        self.held: list[tuple[int, bool]] = []  # open tables, and whether they or an outer one are of class table
        self.rows: list[_Row] = []
        self.hungry: list[_Row] = []  # open rows that lack first cells
        self.unlinked: list[_Row] = []  # open rows without a link so far
        self.headings: list[_Element] = []
        try:
            self.feed(body)
            self.close()
        except AssertionError:  # the standard parser gives up on some broken declarations
            pass
        self._end_piece()
        self._close_from(0)

    def _end_piece(self) -> None:
        if self.piece:
            self.trimmed.add(self.piece.strip())
            self.piece = ""

    def _last(self, *tags: str) -> int:
        return max((self.at[t][-1] for t in tags if self.at[t]), default=-1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._end_piece()
        given = {k: v or "" for k, v in reversed(attrs)}
        if tag == "tr" and self._last("tr") > self._last("table"):  # a row or cell ends where the next one begins
            self._close_from(self._last("tr"))
        elif tag in ("td", "th") and self._last("td", "th") > self._last("table", "tr"):
            self._close_from(self._last("td", "th"))
        kept: object = None
        if tag == "table":
            marked = "table" in given.get("class", "").split() or bool(self.held and self.held[-1][1])
            kept = len(self.spans)
            self.held.append((kept, marked))
            self.spans.append([len(self.rows), -1])
            self.counts.append(0)
        elif tag == "tr" and self.held:
            table, marked = self.held[-1]
            self.counts[table] += 1
            kept = _Row(table, self.counts[table], marked)
            for rows in (self.rows, self.hungry, self.unlinked):
                rows.append(kept)
        elif tag == "a" and "href" in given:
            for row in self.unlinked:
                row.href = given["href"]
            self.unlinked.clear()
        if tag in ANCHOR_TAGS:
            kept = _Element(self)
            self.headings.append(kept)
            if tag in ("td", "th") and self._last("tr") > self._last("table") >= 0:
                self.open[self._last("tr")][1].own.append(kept)
            if tag == "td" and self.hungry:
                for row in self.hungry:
                    row.first.append(kept)
                self.hungry = [row for row in self.hungry if len(row.first) < FIRST_CELLS]
        if tag not in NO_CONTENT:
            self.at[tag].append(len(self.open))
            self.open.append((tag, kept))

    def _close_from(self, i: int) -> None:
        while len(self.open) > i:
            tag, kept = self.open.pop()
            self.at[tag].pop()
            if isinstance(kept, _Element):
                kept.end, kept.trimmed_end = self.raw.length, self.trimmed.length
            elif isinstance(kept, _Row):
                for rows in (self.hungry, self.unlinked):
                    if rows and rows[-1] is kept:
                        rows.pop()
            elif tag == "table":
                self.spans[kept][1] = len(self.rows)
                self.held.pop()

    def handle_endtag(self, tag: str) -> None:
        self._end_piece()
        if self.at[tag]:
            self._close_from(self.at[tag][-1])

    def handle_comment(self, data: str) -> None:
        self._end_piece()

    def handle_data(self, data: str) -> None:
        self.raw.add(data)
        self.piece += data


def table_rows(body: str | None) -> Iterator[tuple[int, int, list[str], str | None]]:
    """Every row of every table of a page: the table's number by its opening
    tag, the row's number in its innermost table, the texts of its own cells
    (all pieces inside, each trimmed, joined) and its first link."""
    page = _Page(body or "")
    text = str(page.trimmed)
    for row in page.rows:
        yield row.table + 1, row.number, [text[c.trimmed:c.trimmed_end] for c in row.own], row.href


def parse_page(body: str | None, keywords: Sequence[str] = ()) -> dict | None:
    """Rows of a page with the raw texts of their first cells: those inside
    tables of class ``table``, those of each table itself, and those inside the
    first table that starts after the first heading element whose text has a
    keyword."""
    if body is None:
        return None
    page = _Page(body)
    text = str(page.raw)
    rows = [{"cells": [text[c.start:c.end] for c in r.first], "href": r.href or ""} for r in page.rows]
    tables: list[list[dict]] = [[] for _ in page.spans]
    for row, given in zip(page.rows, rows, strict=True):
        tables[row.table].append(given)
    after = None
    if keywords:
        lowered = text.lower() if len(text.lower()) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        found = []
        for word in keywords:
            at = lowered.find(word.lower())
            while at >= 0:
                found.append((at, at + len(word)))
                at = lowered.find(word.lower(), at + 1)
        found.sort()
        for place in page.headings:
            i = bisect_left(found, (place.start, place.start))
            if any(e <= place.end for _, e in found[i:i + len(keywords) + 1]):
                after = rows[slice(*page.spans[place.tables])] if place.tables < len(page.spans) else None
                break
    return {"marked": [g for r, g in zip(page.rows, rows, strict=True) if r.marked], "tables": tables, "after": after}


def rows_of_pages(keys: Sequence[str], body: str, many: int = 5000, size: int = 8 << 20):
    """For ``mapInArrow``: the ``table_rows`` of the column ``body``, each with
    the columns ``keys`` of its page, in batches of bounded size."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            held = 0

            def out() -> pa.RecordBatch:
                at, table, number, cells, href = map(list, zip(*found, strict=True))
                page = batch.select(list(keys)).take(pa.array(at, pa.int64()))
                columns = [pa.array(table, pa.int32()), pa.array(number, pa.int32()), pa.array(cells, pa.list_(pa.string())), pa.array(href, pa.string())]
                return pa.RecordBatch.from_arrays([*page.columns, *columns], [*keys, "table_no", "row_no", "cells", "href"])

            for i, text in enumerate(batch.column(body)):
                for row in table_rows(text.as_py()):
                    found.append((i, *row))
                    held += sum(map(len, row[2]))
                    if len(found) >= many or held > size:
                        yield out()
                        found, held = [], 0
            if found:
                yield out()
    return rows


def _parsed(body: Column, part: str, keywords: Sequence[str] = ()) -> Column:
    """One part of the page, see ``parse_page``."""
    keywords = tuple(keywords)

    def parse(bodies: pa.Array) -> pa.Array:
        pages = (parse_page(b.as_py(), keywords) for b in bodies)
        return pa.array([page and page[part] for page in pages], pa.list_(pa.list_(ROW) if part == "tables" else ROW))

    parse.__annotations__ = {"bodies": pa.Array, "return": pa.Array}
    return F.arrow_udf(parse, f"array<{ROWS_DDL}>" if part == "tables" else ROWS_DDL)(body)


def tables(body: Column) -> Column:
    """The rows of every table itself, in order."""
    return _parsed(body, "tables")


def marked_rows(body: Column) -> Column:
    """All rows inside tables of class ``table``, each once, in order."""
    return _parsed(body, "marked")


def rows_after_anchor(body: Column, keywords: Sequence[str]) -> Column:
    """Rows of the first table starting after the first element of
    ``ANCHOR_TAGS`` with a keyword in its text; NULL when there is none."""
    return _parsed(body, "after", keywords)


def after_first(rows: Column) -> Column:
    """All rows but the first."""
    return F.filter(rows, lambda _, i: i > 0)


def cells(row: Column) -> Column:
    """Text of the first ``td`` cells of a row, without outer white space."""
    return F.transform(row["cells"], strip_ws)
