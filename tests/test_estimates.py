"""Revenue estimates: accuracy on filings that state their revenue, and no use of a company's own."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from regfin.operators.estimates import revenue_estimates
from regfin.operators.financials import filing_values
from regfin.plans import financials

VALUES = "enterprise_number string, year int, reference string, amounts map<string,double>, texts map<string,string>"


def test_estimates_come_near_known_revenue(spark, sf1):
    rows = financials.revenue_estimates(spark, sf1).collect()
    assert all(r["estimate"] is not None and 0 <= r["estimate"] < math.inf for r in rows)
    known = [r for r in rows if r["ca"] and r["ca"] > 0]
    near = sum(abs(r["estimate"] - r["ca"]) <= 0.25 * r["ca"] for r in known)
    assert len(known) >= 200 and near >= 0.75 * len(known), f"{near} of {len(known)}"


def test_own_revenue_has_no_part(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/filing_lines.parquet")
    before = {tuple(r)[:3]: r["estimate"] for r in revenue_estimates(filing_values(lines)).collect()}
    for company in sorted({k[0] for k in before})[:3]:
        mine = F.col("file_path").contains(f"/{company}/") & (F.trim(F.translate("key", '"', "")) == "70")
        changed = lines.withColumn("value", F.when(mine, "123456789").otherwise(F.col("value")))
        after = {tuple(r)[:3]: r["estimate"] for r in revenue_estimates(filing_values(changed)).collect()}
        assert {k: v for k, v in after.items() if k[0] == company} == {k: v for k, v in before.items() if k[0] == company}


def test_odd_filings(spark):
    rows = [("a", 2024, "none", {"70": 5.0}, {}), ("a", 2024, "text", {"Model": 3.0}, {}), ("b", 2024, "minus", {"9904": -3.0}, {}),
            ("c", 2024, "huge", {"9904": math.inf}, {}), ("d", 2024, "zero", {"70": 0.0, "10": 0.0}, {})]
    got = revenue_estimates(spark.createDataFrame(rows, VALUES)).collect()
    assert {(r["reference"], r["ca"], r["estimate"]) for r in got} == {("minus", None, 0.0), ("huge", None, 0.0), ("zero", None, 0.0)}
    rows += [(f"k{i}", 2024, "known", {"70": 200.0, "9900": 100.0, "10": float(i + 1)}, {}) for i in range(40)] + [("e", 2024, "wanted", {"9900": 7.0, "10": 1.0}, {})]
    got = {r["reference"]: r["estimate"] for r in revenue_estimates(spark.createDataFrame(rows, VALUES)).collect()}
    assert round(got["wanted"], 6) == 14.0 and got["minus"] == 200.0
    assert revenue_estimates(spark.createDataFrame([], VALUES)).collect() == []
