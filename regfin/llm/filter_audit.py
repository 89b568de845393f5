"""How quality filters interact: what each removes in every order of use.

A document's failures fit in one small number, its mask, so all documents come
down to a few counts per mask. Each count is then folded across the array of
all filter orders by higher-order SQL functions, and the results are summed
place by place; documents are never gone through again for another order.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regfin.llm.texts import WORD_PATTERN, read_documents
from regfin.session import staged

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
COPY = 1 << FILTERS.index("E")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> Column:
    """The filters that a text fails on its own, one bit each: A under 50
    words, B under 65 % distinct words, C over 5 % capital letters, D holds
    one of ``#$%&*|``."""
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [F.size(words) < 50, F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
             capitals * 100 > F.length(text) * 5, text.rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per source and mask of failed filters: part, mask, n, good, toxic.

    Filter E fails every copy of a text but the one of smallest doc_id. The
    copies are counted as if all failed, then the first ones are taken back,
    so no group of copies has to meet in one task.
    """
    text = F.coalesce("text", F.lit(""))
    # The mask needs a text's words several times: it is worked out once, and kept with a digest.
    seen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
                       text_failures(text).alias("mask"), F.unhex(F.md5(text)).alias("digest"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    rows = staged(seen.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "failures")
    firsts = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "mask", "good", "toxic")).alias("r")).select("r.*")
    signed = (rows.select("part", (F.col("mask") + COPY).alias("mask"), F.lit(1).alias("n"), "good", "toxic")
              .unionAll(firsts.select("part", "mask", F.lit(1), "good", "toxic"))
              .unionAll(firsts.select("part", F.col("mask") + COPY, F.lit(-1), -F.col("good"), -F.col("toxic"))))
    return signed.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")]).where("n > 0")


def folded(cell: Column, orders: Column) -> Column:
    """One count folded across all orders: a struct of ``COUNTS`` for every
    step of every order, weighted by the documents that the cell stands for."""
    def steps(order: Column) -> Column:
        hit = lambda bit: cell["mask"].bitwiseAND(bit) != 0
        # The step at which the documents go; 0 if they pass all filters.
        start = F.struct(F.lit(0).alias("step"), F.lit(0).alias("gone"))
        gone = F.aggregate(order, start, lambda a, bit: F.struct(
            (a["step"] + 1).alias("step"), F.when((a["gone"] == 0) & hit(bit), a["step"] + 1).otherwise(a["gone"]).alias("gone")),
            lambda a: a["gone"])
        weight = lambda test, many: F.when(test, cell[many]).otherwise(F.lit(0).cast("long"))

        def counts(at: Column, bit: Column, i: Column) -> Column:
            here = at == i + 1
            return F.struct(weight((at == 0) | (at > i + 1), "n").alias("kept"), weight(here, "n").alias("removed"),
                            weight(hit(bit) & (at <= i), "n").alias("redundant"), weight(cell["mask"] == bit, "n").alias("unique_fails"),
                            weight(here, "good").alias("good_lost"), weight(here, "toxic").alias("toxic_lost"))

        # A one-element array holds the folded step, so that it is worked out once per order.
        return F.flatten(F.transform(F.array(gone), lambda at: F.transform(order, lambda bit, i: counts(at, bit, i))))

    return F.flatten(F.transform(orders, steps))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply five filters in all 120 orders and report every step, per source.

    Per part (source; '' for NULL), filter_order and step: documents kept after
    it, removed by it, redundant (failing its filter, removed earlier),
    unique_fails (failing only its filter), good_lost and toxic_lost (labelled
    good or toxic, removed here), and shapley (what its filter removes, summed
    over all orders). NULL texts count as empty. Of rows that share doc_id and
    text one counts as the first, the others as copies; a missing doc_id
    counts as smaller than any. A source without documents has no rows; an
    empty table gives none. Repeated labels count as good or toxic if one is.
    """
    orders = F.array(*[F.array(*[F.lit(1 << FILTERS.index(f)) for f in order]) for order in ORDERS])
    zero = F.array_repeat(F.struct(*[F.lit(0).cast("long").alias(c) for c in COUNTS]), len(ORDERS) * len(FILTERS))
    plus = lambda a, b: F.struct(*[(a[c] + b[c]).alias(c) for c in COUNTS])
    # At most 32 masks a source meet here.
    cells = failure_counts(docs, labels).groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    summed = cells.select("part", F.posexplode(F.aggregate("cells", zero, lambda sums, cell: F.zip_with(sums, folded(cell, orders), plus))))
    named = summed.select("part", F.element_at(F.array(*map(F.lit, ORDERS)), F.floor(F.col("pos") / 5).cast("int") + 1).alias("filter_order"),
                          (F.col("pos") % 5 + 1).cast("int").alias("step"), "col.*")
    letter = F.substr("filter_order", "step", F.lit(1))
    shares = named.groupBy("part", letter.alias("letter")).agg(F.sum("removed").alias("shapley"))
    return named.withColumn("letter", letter).join(shares, ["part", "letter"]).drop("letter")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The filter audit over all documents of a folder."""
    return audit_filters(read_documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))


#: The audit stated directly: every document through every order.
FILTER_AUDIT_SQL = r"""
WITH d AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents),
w AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
             min(doc_id) OVER (PARTITION BY text) AS first_id FROM d),
f AS (SELECT w.doc_id, part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
        MAP {'A': len(words) < 50, 'B': 100 * len(list_distinct(words)) < 65 * len(words),
             'C': 100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * len(text),
             'D': regexp_matches(text, '[#$%&*|]'), 'E': w.doc_id > first_id} AS fails
      FROM w LEFT JOIN labels USING (doc_id)),
l AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
o AS (SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM l a, l b, l c, l d, l e
      WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
g AS (SELECT *, list_position(list_transform(string_split(filter_order, ''), lambda x: fails[x]), true) AS gone,
             len(list_filter(map_values(fails), lambda x: x)) AS failed FROM f, o),
s AS (SELECT part, filter_order, step, filter_order[step] AS letter,
        count(*) FILTER (gone IS NULL OR gone > step) AS kept, count(*) FILTER (gone = step) AS removed,
        count(*) FILTER (fails[filter_order[step]] AND gone < step) AS redundant,
        count(*) FILTER (fails[filter_order[step]] AND failed = 1) AS unique_fails,
        count(*) FILTER (gone = step AND good) AS good_lost, count(*) FILTER (gone = step AND toxic) AS toxic_lost
      FROM g, (SELECT CAST(unnest([1, 2, 3, 4, 5]) AS INTEGER) AS step) GROUP BY ALL)
SELECT * EXCLUDE (letter), CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley FROM s
"""
