"""Text expressions: key cleaning, blanks, trimming, number formats."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, written out so the same class works in Java regexes
# and in other engines whose ``\s`` is ASCII only.
WHITESPACE = (r"\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
              r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
KEY_JUNK = f"[.{WHITESPACE}]"
EDGE_WHITESPACE = f"^[{WHITESPACE}]+|[{WHITESPACE}]+$"
BLANK = f"^[{WHITESPACE}]*$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_key(c: str | Column) -> Column:
    """Register key without dots and white space (idempotent)."""
    return F.regexp_replace(col_(c), KEY_JUNK, "")


def strip_ws(c: str | Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(col_(c), EDGE_WHITESPACE, "")


def blank_to_null(c: str | Column) -> Column:
    """NULL for NULL, empty or white-space-only text; the value as stored otherwise."""
    c = col_(c)
    return F.when(~c.rlike(BLANK), c)


def first_present(*cols: str | Column) -> Column:
    """First non-blank value among the columns, as stored."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def dotted_number(c: str | Column) -> Column:
    """``0123.456.789`` for a ten-character number; other values unchanged."""
    c = col_(c)
    return F.when(
        F.length(c) == 10,
        F.concat_ws(".", F.substring(c, 1, 4), F.substring(c, 5, 3), F.substring(c, 8, 3)),
    ).otherwise(c)


def vat_number(c: str | Column) -> Column:
    return F.concat(F.lit("BE "), dotted_number(c))


def pad3(c: str | Column) -> Column:
    """Pad a code with leading zeros to three characters, never truncating."""
    c = col_(c)
    return F.when(F.length(c) < 3, F.lpad(c, 3, "0")).otherwise(c)


def cut(c: str | Column, n: int) -> Column:
    """First ``n`` characters."""
    return F.substring(col_(c), 1, n)


def fold_case(c: str | Column) -> Column:
    """Text in which letters that differ only in case are equal, whatever the
    number of letters: ``ß`` and ``SS``, or the Greek sigmas."""
    return F.upper(F.lower(col_(c)))


def plain_name(text: str) -> str:
    """A name without case, white space and accents. Accents count the same as
    part of a letter and after it; letters such as ``ø`` and ``œ`` are no
    accented forms and stay."""
    if text.isascii():
        return "".join(text.casefold().split())
    letters = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())
    return "".join(c for c in letters if not unicodedata.combining(c) and not c.isspace())


def bare_letters(text: str) -> str:
    """``text`` without accents and case, in this order."""
    if text.isascii():
        return text.casefold()
    without = lambda t: "".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.combining(c))
    return without(without(text).casefold())


def person_name(text: str) -> str:
    """A person's name without accents and case, with single spaces between its words."""
    return " ".join(bare_letters(text).split())


def search_name(text: str) -> str:
    """A company's name as it is searched for: letters and digits without
    accents and case, with one space for whatever stands between them."""
    return " ".join("".join(c if c.isalpha() or c.isdecimal() else " " for c in bare_letters(text)).split())


def each_text(c: str | Column, form: Callable[[str], str]) -> Column:
    """``form`` of every text of a column, NULL for NULL. Used for the forms
    above, as Spark has no function that decomposes letters."""
    def convert(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else form(t) for t in texts.to_pylist()], pa.string())

    convert.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(convert, "string")(col_(c))


def plain(c: str | Column) -> Column:
    """``plain_name`` of a column."""
    return each_text(c, plain_name)
