"""Register dates: ``DD-MM-YYYY`` text to ISO text and a typed date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regfin.functions.text import col_, strip_ws

DMY = r"^([0-9]{2})-([0-9]{2})-([0-9]{4})$"
YMD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_text(c: str | Column) -> Column:
    """Trimmed ``DD-MM-YYYY`` reordered to ``YYYY-MM-DD`` without a calendar
    check; trimmed ISO kept; anything else returned unchanged."""
    raw = col_(c)
    s = strip_ws(raw)
    return (F.when(s.rlike(DMY), F.regexp_replace(s, DMY, "$3-$2-$1"))
            .when(s.rlike(YMD), s)
            .otherwise(raw))


def as_date(c: str | Column) -> Column:
    """ISO text as a calendar date when valid, else NULL."""
    c = col_(c)
    return F.when(c.rlike(YMD), F.try_to_date(c, "yyyy-MM-dd"))


def register_date(c: str | Column) -> Column:
    """Typed date of a register date in either spelling."""
    return as_date(iso_text(c))


def dmy_date(c: str | Column) -> Column:
    """Calendar date of trimmed ``DD-MM-YYYY`` text only; anything else NULL."""
    s = strip_ws(col_(c))
    return F.when(s.rlike(DMY), F.try_to_date(s, "dd-MM-yyyy"))


def any_date(c: str | Column) -> Column:
    """Calendar date of text written DD-MM-YYYY, YYYY-MM-DD or YYYYMMDD;
    anything else, and days that don't exist, NULL."""
    s = strip_ws(col_(c))
    return F.coalesce(dmy_date(s), as_date(s), F.when(s.rlike("^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd")))
