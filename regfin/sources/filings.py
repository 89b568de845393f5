"""Landed annual-account files: a tree ``<root>/filings/<enterprise>/<year>/<reference>.csv``
of small headerless key/value CSVs, read into ``filing_lines`` rows.

Filings are a few kilobytes each, so every file is read whole (one row per
file) and split into numbered lines; the numbering is exact whatever the
file splits, and no line is ever separated from its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# One CSV line of two fields, each quoted (with "" for a quote) or bare.
# The quoted fields never give back what they matched, so long values need no stack.
PAIR = r'^\s*(?:"([^"]*+(?:""[^"]*+)*+)"|([^,"]*)),(?:"([^"]*+(?:""[^"]*+)*+)"|([^"]*?))\s*$'


def _field(quoted: int, bare: int, line) -> F.Column:
    q = F.regexp_extract(line, PAIR, quoted)
    b = F.regexp_extract(line, PAIR, bare)
    return F.when(line.rlike(PAIR), F.when(q != "", F.regexp_replace(q, '""', '"')).otherwise(b))


def read_filing_tree(spark: SparkSession, root: str) -> DataFrame:
    """``(file_path, line_no, key, value)`` for every line of every CSV under
    ``root``. ``file_path`` is the path from its ``filings/`` part on (the
    full path when there is none) and ``line_no`` counts from 1; the blank
    first line of a filing, like any blank line, yields no row. A line that is
    not a key/value pair keeps NULL key and value."""
    base = root.rstrip("/")
    files = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
             .text(base, wholetext=True))
    return lines_of_files(files)


def lines_of_files(files: DataFrame) -> DataFrame:
    """Filing lines from whole-file text rows (``value`` plus the file
    metadata column), in batch or in a stream."""
    files = files.select(F.col("_metadata.file_path").alias("abs_path"), F.col("value").alias("text"))
    rel = F.regexp_extract("abs_path", r"(filings/.*)$", 1)
    lines = files.select(F.when(rel != "", rel).otherwise(F.col("abs_path")).alias("file_path"),
                         F.posexplode(F.split(F.col("text"), r"\r?\n")).alias("i", "line"))
    lines = lines.filter(F.trim(F.col("line")) != "")
    return lines.select("file_path", (F.col("i") + 1).cast("int").alias("line_no"),
                        _field(1, 2, F.col("line")).alias("key"), _field(3, 4, F.col("line")).alias("value"))
