"""Revenue estimated from the other accounts of a filing.

Abridged accounts may leave revenue out. What its other amounts tell about it is
learnt from filings that state it: for each account code, the usual ratio of
revenue to the amount, and how far the ratio spreads. A filing takes its
estimate from the code it has whose ratio is the surest.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regfin.operators.financials import FILING_KEYS, amount

REVENUE = "70"


def revenue_estimates(values: DataFrame, folds: int = 5) -> DataFrame:
    """An estimate for every filing (``filing_values`` rows) with an amount under
    any account code but revenue, also where revenue (``ca``) is known.

    Companies are dealt into ``folds``, and a company's estimates rest on the
    others' filings only: no revenue of its own, of any year, has a part in
    them. A filing without a positive amount takes the middle revenue of the
    others, or 0 if none is known."""
    stated = F.when(amount(REVENUE) != 0, amount(REVENUE)).alias("ca")
    others = F.map_filter("amounts", lambda code, _: code.rlike("^[0-9]") & (code != REVENUE)).alias("others")
    fold = F.pmod(F.xxhash64("enterprise_number"), F.lit(folds)).cast("int").alias("fold")
    filings = values.select(*FILING_KEYS, stated, others, fold).where(F.size("others") > 0)
    amounts = filings.select(*FILING_KEYS, "ca", "fold", F.explode("others").alias("code", "value")).where("value > 0")

    # What is known in one fold serves all others.
    served = F.explode(F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("fold"))).alias("fold")
    ratio = F.try_divide("ca", "value")
    known = amounts.where((ratio > 0) & (ratio < float("inf"))).select(served, "code", F.ln(ratio).alias("ratio"))
    quarters = F.percentile_approx("ratio", [0.25, 0.5, 0.75], 1000).alias("q")
    learnt = known.groupBy("fold", "code").agg(quarters, F.count("*").alias("n")).select(
        "fold", "code", F.col("q")[1].alias("usual"), (F.col("q")[2] - F.col("q")[0] + 1 / F.col("n")).alias("doubt"))
    surest = F.min(F.struct("doubt", "code", (F.col("value") * F.exp("usual")).alias("estimate"))).alias("s")
    best = amounts.join(learnt, ["fold", "code"]).groupBy(*FILING_KEYS).agg(surest).select(*FILING_KEYS, "s.estimate")

    middle = filings.where("ca > 0").select(served, "ca").groupBy("fold").agg(F.percentile_approx("ca", 0.5, 1000).alias("middle"))
    found = filings.select(*FILING_KEYS, "ca", "fold").join(best, list(FILING_KEYS), "left").join(middle, "fold", "left")
    estimate = F.least(F.coalesce("estimate", "middle", F.lit(0.0)), F.lit(sys.float_info.max))
    return found.select(*FILING_KEYS, "ca", estimate.alias("estimate"))
