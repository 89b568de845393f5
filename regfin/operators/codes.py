"""Code dictionary: French labels for register codes and NACE activity codes.

The dictionary is bounded by the code system itself (tens of thousands of
rows whatever the register size). Its joins carry no broadcast hint: the
planner broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution re-checks the
real size), and falls back to a sort-merge join beyond it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regfin.functions.text import clean_key, pad3, strip_ws

# Spellings of French in the dictionary's Language column.
FRENCH = ("FR", "1")
# NACE versions, newest first, and their dictionary categories.
NACE_VERSIONS = ("2025", "2008", "2003")


def french_labels(codes: DataFrame) -> DataFrame:
    """(Category, Code, label): the smallest French Description per code."""
    return (codes.filter(F.col("Language").isin(*FRENCH))
            .groupBy("Category", "Code")
            .agg(F.min("Description").alias("label")))


def category_labels(labels: DataFrame, category: str, key: str, label: str) -> DataFrame:
    """Labels of one category as a two-column join side ``(key, label)``."""
    return (labels.filter(F.col("Category") == category)
            .select(F.col("Code").alias(key), F.col("label").alias(label)))


def decode_exact(df: DataFrame, labels: DataFrame, mapping: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Left-join a label for each ``{code_column: (category, label_column)}``;
    exact code match, else NULL."""
    out = df
    for code_col, (category, label_col) in mapping.items():
        key = f"__k_{label_col}"
        side = category_labels(labels, category, key, label_col)
        out = out.join(side, out[code_col] == side[key], "left").drop(key)
    return out


def decode_padded(df: DataFrame, labels: DataFrame, mapping: Mapping[str, tuple[str, str]]) -> DataFrame:
    """As :func:`decode_exact`, then the code padded to three characters
    (only when shorter) is tried; else NULL."""
    out = df
    for code_col, (category, label_col) in mapping.items():
        k1, k2, l1, l2 = (f"__k1_{label_col}", f"__k2_{label_col}",
                          f"__l1_{label_col}", f"__l2_{label_col}")
        exact = category_labels(labels, category, k1, l1)
        padded = category_labels(labels, category, k2, l2)
        out = (out.join(exact, out[code_col] == exact[k1], "left")
               .join(padded, pad3(out[code_col]) == padded[k2], "left")
               .withColumn(label_col, F.coalesce(F.col(l1), F.col(l2)))
               .drop(k1, k2, l1, l2))
    return out


def decode_bracketed(df: DataFrame, labels: DataFrame, mapping: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Fact-sheet decoding: the trimmed code's label, else ``[code]``; NULL stays NULL."""
    out = df
    for code_col, (category, label_col) in mapping.items():
        key, raw = f"__k_{label_col}", f"__l_{label_col}"
        side = category_labels(labels, category, key, raw)
        code = strip_ws(out[code_col])
        out = (out.join(side, code == side[key], "left")
               .withColumn(label_col, F.when(F.col(code_col).isNotNull(),
                                             F.coalesce(F.col(raw), F.concat(F.lit("["), code, F.lit("]")))))
               .drop(key, raw))
    return out


def nace_newest_labels(labels: DataFrame) -> DataFrame:
    """(NaceCode, DescriptionNace): the label from the newest NACE version's
    category that has the code."""
    cats = [f"Nace{v}" for v in NACE_VERSIONS]
    rank = F.lit(len(cats))
    for i, cat in reversed(list(enumerate(cats))):
        rank = F.when(F.col("Category") == cat, F.lit(i)).otherwise(rank)
    best = (labels.filter(F.col("Category").isin(*cats))
            .groupBy(F.col("Code").alias("NaceCode"))
            .agg(F.min(F.struct(rank.alias("r"), F.col("label"))).alias("b")))
    return best.select("NaceCode", F.col("b.label").alias("DescriptionNace"))


def nace_label_by_version(df: DataFrame, labels: DataFrame, code: str = "NaceCode",
                          version: str = "NaceVersion", out: str = "DescriptionNace") -> DataFrame:
    """Label of the code in category ``Nace<version>``, else category ``NaceCode``, else NULL."""
    versioned = (labels.filter(F.col("Category").startswith("Nace"))
                 .select(F.col("Category").alias("__cat"), F.col("Code").alias("__code"), F.col("label").alias("__lv")))
    generic = category_labels(labels, "NaceCode", "__gcode", "__lg")
    joined = (df.join(versioned, (F.concat(F.lit("Nace"), df[version]) == versioned["__cat"])
                      & (df[code] == versioned["__code"]), "left")
              .join(generic, df[code] == generic["__gcode"], "left"))
    return (joined.withColumn(out, F.coalesce(F.col("__lv"), F.col("__lg")))
            .drop("__cat", "__code", "__lv", "__gcode", "__lg"))



def nace_crosswalk(activity: DataFrame, labels: DataFrame, versions: Sequence[str] = NACE_VERSIONS) -> DataFrame:
    """For each activity code of an older version, the code of the newest one
    that most entities with the old code have as well.

    Only main activities count. Repeated rows are dropped first, so an entity
    comes to the join with its few different codes, however many rows it has.
    ``labels`` is :func:`french_labels`."""
    newest, *older = versions
    main = (activity.filter((F.col("Classification") == "MAIN") & F.col("NaceVersion").isin(*versions))
            .select(clean_key("EntityNumber").alias("entity"), "NaceVersion", "NaceCode").filter("entity <> ''").distinct())
    new = main.filter(F.col("NaceVersion") == newest).select("entity", F.col("NaceCode").alias("new_code"))
    old = main.filter(F.col("NaceVersion").isin(*older)).select("entity", F.col("NaceVersion").alias("old_version"), F.col("NaceCode").alias("old_code"))
    key = ["old_version", "old_code"]
    entities = old.join(new, "entity", "left_semi").groupBy(*key).agg(F.count("*").alias("entities"))
    steps = old.join(new, "entity").groupBy(*key, "new_code").agg(F.count("*").alias("supporters"))
    best = F.min(F.struct(-F.col("supporters"), F.col("new_code") != F.col("old_code"), "new_code", "supporters")).alias("b")
    found = steps.groupBy(*key).agg(best).select(*key, "b.new_code", "b.supporters").join(entities, key)
    return found.join(category_labels(labels, f"Nace{newest}", "new_code", "label"), "new_code", "left").select(
        *key, "new_code", "supporters", "entities", "label")
