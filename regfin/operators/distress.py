"""Early signs of financial trouble in a company's filings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regfin.functions.dates import as_date
from regfin.operators.financials import FILING_KEYS, GOLD_MAPPING, amount, first_amount, one_per_year, revenue_growth

LIQUIDATION = "Liquidation flag"
_READ = ("ca", "resultat_net", "fonds_propres", "capital_souscrit")


def deposit_delays(deposits: DataFrame) -> DataFrame:
    """The fewest days from the end of the period to the deposit, per company
    and reference (the id where a deposit has none). Deposits without two
    valid dates are left out."""
    days = F.datediff(as_date("deposit_date"), as_date("period_end_date"))
    named = deposits.select("enterprise_number", F.coalesce("reference", "id").alias("reference"), days.alias("days"))
    return named.where("days is not null").groupBy("enterprise_number", "reference").agg(F.min("days").alias("deposit_days"))


def early_warnings(values: DataFrame, deposits: DataFrame) -> DataFrame:
    """One row per company with filings, as of its latest year.

    ``loss_years`` and ``falling_years`` count the years without a gap, back
    from the latest, that end in a loss or in less revenue than the year
    before. ``equity_low``: equity is below half of the subscribed capital
    (NULL where either is not stated). ``deposit_days`` as in
    :func:`deposit_delays`, ``in_liquidation`` as the filing says.

    ``values`` is ``filing_values``; of several filings of a year the greatest
    reference counts."""
    measures = {m: first_amount(GOLD_MAPPING[m]) for m in _READ}
    equity = first_amount(GOLD_MAPPING["fonds_propres"], None)
    low = F.when((measures["capital_souscrit"] != 0) & equity.isNotNull(), equity < measures["capital_souscrit"] / 2)
    # The flag stands among the texts; a number there is no TRUE either.
    flag = F.coalesce(F.upper(F.try_element_at("texts", F.lit(LIQUIDATION))) == "TRUE", F.when(amount(LIQUIDATION).isNotNull(), False))
    filings = values.select(*FILING_KEYS, F.when(measures["ca"] != 0, measures["ca"]).alias("ca"),
                            (measures["resultat_net"] < 0).alias("loss"), low.alias("equity_low"), flag.alias("in_liquidation"))
    years = revenue_growth(one_per_year(filings), consecutive_only=True)

    company = Window.partitionBy("enterprise_number")  # a few dozen years at most
    years = years.withColumns({"back": F.row_number().over(company.orderBy(F.desc("year"))) - 1, "latest": F.max("year").over(company)})

    def run(sign: Column) -> Column:
        """Years from the latest back to the first without the sign, or to a gap."""
        holds = (F.col("latest") - F.col("year") == F.col("back")) & F.coalesce(sign, F.lit(False))
        return F.coalesce(F.min(F.when(~holds, F.col("back"))), F.count("*")).cast("int")

    last = F.max_by(F.struct("year", "reference", "equity_low", "in_liquidation"), "year").alias("last")
    found = years.groupBy("enterprise_number").agg(last, run(F.col("loss")).alias("loss_years"), run(F.col("growth_pct") < 0).alias("falling_years"))
    found = found.select("enterprise_number", "last.*", "loss_years", "falling_years")
    return found.join(deposit_delays(deposits), ["enterprise_number", "reference"], "left").select(
        "enterprise_number", "year", "reference", "loss_years", "falling_years", "equity_low", "deposit_days", "in_liquidation")
