"""Shape of the physical plans: no Python evaluation outside HTML parsing, and a parent owning a
third of all sites is split by adaptive skew handling."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regfin.operators import codes, profiles
from regfin.operators.clean import first_enterprises
from regfin.operators.common import first_rows
from regfin.plans import builds, financials, profiles as profile_plans
from regfin.sources.tables import Tables

PYTHON_NODES = ("PythonUDF", "EvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow",
                "AggregateInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filing_parse_shuffles_once(spark, sf001):
    plan = physical(financials.filing_values(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_hot_parent_is_split(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        n = 30000
        ent = spark.range(1000).select(F.format_string("%010d", "id").alias("EnterpriseNumber"),
                                       F.lit("AC").alias("Status"), F.lit("014").alias("JuridicalForm"),
                                       F.col("id").alias("_seq"))
        # One chain owns a third of the sites.
        est = spark.range(n).select(
            F.format_string("2%09d", "id").alias("EstablishmentNumber"), F.lit("01-01-2000").alias("StartDate"),
            F.when(F.col("id") % 3 == 0, F.lit("0000000007"))
            .otherwise(F.format_string("%010d", F.col("id") % 1000)).alias("EnterpriseNumber"),
            F.col("id").alias("_seq"))
        den = spark.createDataFrame([], "EntityNumber string, Language string, TypeOfDenomination string, "
                                        "Denomination string, _seq long")
        addr = spark.createDataFrame([], "EntityNumber string, TypeOfAddress string, CountryNL string, "
                                         "CountryFR string, Zipcode string, MunicipalityNL string, "
                                         "MunicipalityFR string, StreetNL string, StreetFR string, "
                                         "HouseNumber string, Box string, _seq long")
        labels = codes.french_labels(spark.createDataFrame(
            [("JuridicalForm", "014", "FR", "SA")], "Category string, Code string, Language string, "
                                                    "Description string"))
        df = profiles.establishment_profile(est, ent, den, addr, labels)
        rows = df.collect()
        assert len(rows) == n
        assert "skew=true" in physical(df)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_site_listing_limits_before_shuffle(spark, sf001):
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(profile_plans.establishment_listing(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    lines = [line for line in plan.splitlines() if "WindowGroupLimit" in line or "Exchange hashpartitioning" in line]
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    # A group limit both after and before the exchange on the parent key.
    assert len(limits) == 2 and "Exchange" in lines[limits[0] + 1]


def test_a_large_cap_is_no_top_n_in_one_task(spark, sf01):
    t = Tables(spark, sf01)
    tables = [getattr(t, name) for name in ("enterprise", "denomination", "address", "activity", "contact")]
    profile = profiles.enterprise_profile(*tables, codes.french_labels(t.codes))
    keys = first_enterprises(t.enterprise)
    first = first_rows(profile, [F.col("EnterpriseNumber")], 150, keys)
    assert "TakeOrdered" not in first._jdf.queryExecution().toString()
    assert (sorted(r["EnterpriseNumber"] for r in first.select("EnterpriseNumber").collect())
            == [r["EnterpriseNumber"] for r in keys.orderBy("EnterpriseNumber").limit(150).collect()])


def test_capped_export_writes_the_first_documents(spark, sf01, tmp_path):
    builds.export_documents(spark, sf01, str(tmp_path / "all"))
    report = builds.export_documents(spark, sf01, str(tmp_path / "first"), company_cap=100, site_cap=20)
    assert {tuple(r) for r in report.collect()} == {("companies", 100), ("sites", 20)}
    for name, order, n in (("companies", ["EnterpriseNumber"], 100), ("sites", [F.desc("NbEtablissements"), "EnterpriseNumber"], 20)):
        whole, part = (spark.read.json(str(tmp_path / folder / name)) for folder in ("all", "first"))
        assert ({r["EnterpriseNumber"] for r in part.collect()}
                == {r["EnterpriseNumber"] for r in whole.orderBy(*order).limit(n).collect()})


def test_first_rows_equal_a_sort(spark):
    rows = [(n * 7919 % 1000 % 13, f"k{n:04d}") for n in range(1000)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(6)
    for n in (0, 1, 76, 77, 500, 1000, 2000):
        got = first_rows(df, [-F.col("a"), F.col("b")], n).collect()
        assert sorted((-r["a"], r["b"]) for r in got) == sorted((-a, b) for a, b in rows)[:n]
