"""Golden and edge cases of the filing parse and the three KPI rule sets."""

from __future__ import annotations

import pytest

from regfin.operators import financials as fin

PATH = "filings/0123456789/2024/2025-00000001.csv"


def lines(spark, pairs, path=PATH):
    rows = [(path, i + 2, k, v) for i, (k, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, "file_path string, line_no int, key string, value string")


# Amounts of a small hotel filing, written by hand for the test.
SAMPLE = [("Reference number", "2025-00000001"), ("Model code", "m07-f"), ("70", "388152"), ("9901", "-8925"),
          ("630", "14159"), ("9904", "-2647"), ("54/58", "471320"), ("10/15", "83458"), ("20/58", "703675"),
          ("9087", "2")]


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_gold_example(spark):
    r = one(fin.gold_kpis(lines(spark, SAMPLE)))
    assert r["marge_brute"] == 388152 and r["marge_brute_pct"] == 100.0
    assert r["ebitda"] == 5234 and r["taux_ebitda_pct"] == 1.35
    assert r["marge_nette_pct"] == -0.68 and r["roe_pct"] == -3.17
    assert r["dettes_financieres"] is None and r["taux_endettement_pct"] == 0.0 and r["liquidite"] is None


def test_refresh_rules(spark):
    m = fin.account_measures(fin.filing_values(lines(spark, SAMPLE)))
    r = one(fin.filing_kpis(m, "refresh"))
    assert r["taux_endettement_pct"] is None and r["roe_pct"] == -3.17


def test_summary_rules(spark):
    r = one(fin.summary_kpis(fin.filing_values(lines(spark, SAMPLE))))
    assert r["dettes_fin"] == 0.0 and r["dette_nette"] == -471320 and r["autonomie_fin"] == 11.86
    assert r["taux_ebitda"] == 1.35


def test_published_example(spark):
    # Net result, cash, debt and equity of a filing without revenue (made up for the test).
    pairs = [("9904", "-2731522.96"), ("54/58", "3097140.01"), ("17", "11087065.19"), ("10/15", "3792890.12")]
    r = one(fin.gold_kpis(lines(spark, pairs)))
    assert r["roe_pct"] == -72.02 and r["liquidite"] == 0.279 and r["taux_endettement_pct"] == 292.31
    assert r["ca"] is None and r["marge_nette_pct"] is None


def test_parse_quirks(spark):
    pairs = [("70", '"1 000"'), (" 70 ", "1234,5"), ("60", "NaN"), ("71", "1d"), ("9901", "n/a"), ("9904", ""),
             ("54/58", "0"), ("54", "99"), (None, None), ("Entity name", ' "HOTEL" ')]
    v = one(fin.filing_values(lines(spark, pairs)))
    assert v["amounts"]["70"] == 1234.5  # the last duplicate key wins
    assert v["texts"]["60"] == "NaN" and v["texts"]["71"] == "1d" and v["texts"]["Entity name"] == "HOTEL"
    r = one(fin.account_measures(fin.filing_values(lines(spark, pairs))))
    assert r["tresorerie"] == 0.0  # a present zero stops the fallback
    assert r["entity_name"] == "HOTEL"


def test_non_year_folder_and_metadata_only(spark):
    bad = lines(spark, [("70", "5")], path="filings/0123456789/archive/x.csv")
    assert fin.filing_values(bad).count() == 0
    meta = one(fin.gold_kpis(lines(spark, [("Reference number", "r"), ("Model code", "m87-p")])))
    assert all(meta[c] is None for c in ("ca", "ebitda", "resultat_net", "roe_pct", "marge_nette_pct"))


def test_zero_ebit_and_zero_revenue(spark):
    r = one(fin.gold_kpis(lines(spark, [("70", "0"), ("9901", "0"), ("630", "10"), ("9904", "5")])))
    assert r["ebitda"] is None and r["marge_brute"] is None and r["marge_nette_pct"] is None


@pytest.mark.parametrize("consecutive", [False, True])
def test_growth_example(spark, consecutive):
    years = [2019, 2020, 2021, 2023, 2024] if consecutive else [2019, 2020, 2021, 2022, 2023]
    ca = [63066577, 77386505, 94095721, 92512761, 95789805]
    df = spark.createDataFrame([("e", y, float(c)) for y, c in zip(years, ca)], "enterprise_number string, "
                                                                               "year int, ca double")
    got = [r["growth_pct"] for r in fin.revenue_growth(df, consecutive_only=consecutive).orderBy("year").collect()]
    assert got == ([None, 22.7, 21.6, None, 3.5] if consecutive else [None, 22.7, 21.6, -1.7, 3.5])


def test_income_flows_sum_to_inflow(spark):
    flows = fin.income_flows(fin.summary_kpis(fin.filing_values(lines(spark, SAMPLE + [("60", "1000")]))))
    edges = {(r["source"], r["target"]): r["value"] for r in flows.collect()}
    assert edges[("CA", "Marge brute")] + edges[("CA", "Coût des ventes")] == 388152
    assert edges[("Marge brute", "EBITDA")] + edges[("Marge brute", "Charges opér.")] == edges[("CA", "Marge brute")]
    assert edges[("EBITDA", "Résultat net")] + edges[("EBITDA", "Impôts & charges")] == edges[("Marge brute", "EBITDA")]


def test_history_orders_years_and_keeps_all(spark):
    df = spark.createDataFrame([("e", 2022, "b", 1.0), ("e", 2023, "a", 2.0), ("e", 2022, "a", 3.0)],
                               "enterprise_number string, year int, reference string, ca double")
    df = df.selectExpr("*", "null as ebitda", "null as resultat_net", "null as roe_pct")
    h = fin.financial_history(df).collect()[0]
    assert h["n_filings"] == 3
    assert [(y["year"], y["reference"]) for y in h["years"]] == [(2023, "a"), (2022, "a"), (2022, "b")]


def test_rounding_ties_go_away_from_zero(spark):
    # 1 / 800 * 100 = 0.125 exactly: half away from zero gives 0.13 (and -0.13).
    pos = one(fin.gold_kpis(lines(spark, [("9904", "1"), ("10/15", "800")])))
    neg = one(fin.gold_kpis(lines(spark, [("9904", "-1"), ("10/15", "800")])))
    assert pos["roe_pct"] == 0.13 and neg["roe_pct"] == -0.13


def test_sector_quantiles_match_exact_on_small_groups(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    # Group "hot" holds two thirds of the rows.
    groups = ["hot"] * 200 + ["a"] * 60 + ["b"] * 40
    vals = [float(round(v, 2)) for v in rng.normal(5, 10, len(groups))]
    df = spark.createDataFrame(list(zip(groups, vals, vals[::-1])), "g string, m double, r double")
    got = {r.g: r for r in fin.sector_quantiles(df, "g", ["m", "r"]).collect()}
    for g in ("hot", "a", "b"):
        ms = [v for gg, v in zip(groups, vals) if gg == g]
        want = np.percentile(ms, [25, 50, 75], method="inverted_cdf")
        assert got[g].members == len(ms)
        assert [got[g].m_q1, got[g].m_median, got[g].m_q3] == list(want)


def test_filing_year_gaps(spark):
    df = spark.createDataFrame([("e", 2019), ("e", 2022), ("e", 2022), ("e", 2023), ("f", 2021)],
                               "enterprise_number string, year int")
    got = {r.enterprise_number: (r.first_year, r.last_year, r.filed_years, r.missing_years, r.n_missing)
           for r in fin.filing_year_gaps(df).collect()}
    assert got == {"e": (2019, 2023, 3, [2020, 2021], 2), "f": (2021, 2021, 1, [], 0)}
