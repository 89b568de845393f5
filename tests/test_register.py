"""Register cleansing, selection and decoding on small hand-built tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from regfin.functions.dates import iso_text, register_date
from regfin.functions.text import clean_key
from regfin.operators import codes, profiles, select, stats
from regfin.operators.clean import first_enterprises


def test_clean_key_idempotent(spark):
    df = spark.createDataFrame([("0123.456.789",), (" 0123 456 789 ",), ("",)], "k string")
    once = df.select(clean_key("k").alias("k"))
    twice = once.select(clean_key("k").alias("k"))
    assert [r.k for r in once.collect()] == ["0123456789", "0123456789", ""]
    assert once.collect() == twice.collect()


def test_dates(spark):
    vals = ["15-10-2001", " 31-02-2020 ", "2001-10-15", "", None, "unknown"]
    df = spark.createDataFrame([(v,) for v in vals], "d string")
    got = df.select(iso_text("d").alias("iso"), register_date("d").alias("dt")).collect()
    assert [r.iso for r in got] == ["2001-10-15", "2020-02-31", "2001-10-15", "", None, "unknown"]
    assert got[1].dt is None and str(got[0].dt) == "2001-10-15"


def test_first_enterprise_per_key(spark):
    df = spark.createDataFrame([("0123.456.789", "ST", 5), ("0123456789", "AC", 2), ("  ", "AC", 1)],
                               "EnterpriseNumber string, Status string, _seq long")
    rows = first_enterprises(df).collect()
    assert len(rows) == 1 and rows[0].Status == "AC"


def test_preferred_names_language_order(spark):
    d = spark.createDataFrame([
        ("e1", "2", "001", "Naam", 1), ("e1", "1", "001", "Nom", 2), ("e1", "3", "002", "Name", 3),
        ("e2", "2", "002", "Enkel", 4)], "EntityNumber string, Language string, TypeOfDenomination string, "
                                         "Denomination string, _seq long")
    got = {r.EntityNumber: (r.NomPrincipal, r.NomCommercial) for r in select.preferred_names(d).collect()}
    assert got == {"e1": ("Nom", "Name"), "e2": (None, "Enkel")}


def test_dedup_keeps_unparseable_first(spark):
    a = spark.createDataFrame([
        ("e", "55100", "MAIN", "x", "001", 1), ("e", "55100", "MAIN", "2025", "001", 2),
        ("f", "55100", "MAIN", "2008", "001", 3), ("f", "55100", "MAIN", "2025", "003", 4),
        ("f", "55100", "MAIN", "2025", "007", 5), ("f", "55100", "MAIN", "", "001", 6)],
        "EntityNumber string, NaceCode string, Classification string, NaceVersion string, ActivityGroup string, "
        "_seq long")
    got = {r.EntityNumber: (r.NaceVersion, r.ActivityGroup, r.first_seq) for r in select.dedup_activities(a).collect()}
    assert got == {"e": ("x", "001", 1), "f": ("2025", "003", 3)}


def test_main_activity_version_order(spark):
    a = spark.createDataFrame([("e", "1", "2008", "001", "MAIN", 1), ("e", "2", "08", "001", "MAIN", 2),
                               ("e", "3", "x", "001", "MAIN", 3), ("e", "4", "2025", "001", "SECO", 4)],
                              "EntityNumber string, NaceCode string, NaceVersion string, ActivityGroup string, "
                              "Classification string, _seq long")
    assert select.main_activity(a).collect()[0].NaceCode == "1"


def test_decode_padded_and_bracketed(spark):
    c = spark.createDataFrame([("JuridicalForm", "014", "FR", "SA"), ("JuridicalForm", "014", "1", "Anonyme"),
                               ("JuridicalForm", "610", "NL", "BV")],
                              "Category string, Code string, Language string, Description string")
    labels = codes.french_labels(c)
    e = spark.createDataFrame([("14",), ("610",), (None,)], "JuridicalForm string")
    padded = codes.decode_padded(e, labels, {"JuridicalForm": ("JuridicalForm", "l")}).collect()
    assert sorted([(r.JuridicalForm, r.l) for r in padded], key=str) == sorted(
        [("14", "Anonyme"), ("610", None), (None, None)], key=str)
    br = codes.decode_bracketed(e, labels, {"JuridicalForm": ("JuridicalForm", "l")}).collect()
    assert sorted([r.l for r in br], key=str) == sorted(["[14]", "[610]", None], key=str)


def test_address_line_fallbacks(spark):
    a = spark.createDataFrame([
        ("e1", "BAET", None, None, "1000", "Brussel", None, "Straat", None, "5", None, 1),
        ("e1", "REGO", None, None, "1000", "Brussel", "Bruxelles", "Straat", " ", "7", "A", 2),
        ("e2", "BAET", None, None, None, None, None, None, None, None, None, 3)],
        "EntityNumber string, TypeOfAddress string, CountryNL string, CountryFR string, Zipcode string, "
        "MunicipalityNL string, MunicipalityFR string, StreetNL string, StreetFR string, HouseNumber string, "
        "Box string, _seq long")
    got = {r.EntityNumber: r.address_line for r in profiles.address_lines(a).collect()}
    assert got == {"e1": "Straat 7 bte A, 1000 Bruxelles", "e2": "N/A"}


def test_search_literal_and_prefix(spark):
    ent = spark.createDataFrame([("0123456789",), ("0123999999",), ("0999999999",)], "EnterpriseNumber string")
    den = spark.createDataFrame([("0123.456.789", "Hôtel (A+B)"), ("0999999999", "Other")],
                                "EntityNumber string, Denomination string")
    empty = spark.createDataFrame([], "EnterpriseNumber string, name string, status string, form string")
    addr = spark.createDataFrame([], "EnterpriseNumber string, city string, zip string")
    nace = spark.createDataFrame([], "EnterpriseNumber string, nace array<string>")

    def hits(q):
        return [r.EnterpriseNumber for r in
                stats.search_companies(ent, den, empty, addr, nace, q).orderBy("EnterpriseNumber").collect()]

    assert hits("0123") == ["0123456789", "0123999999"]
    assert hits("0123.45") == ["0123456789"]
    assert hits("hÔTEL (a+b") == ["0123456789"]
    assert hits("x") == []


def test_best_pick_independent_of_partitioning(spark):
    rows = [("k%d" % (i % 7), i, "v%d" % i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, _seq long, v string")
    from regfin.operators.common import best_per_key
    a = best_per_key(df, ["k"], [F.col("_seq")], ["v"]).orderBy("k").collect()
    b = best_per_key(df.repartition(13), ["k"], [F.col("_seq")], ["v"]).orderBy("k").collect()
    assert a == b and a[0].v == "v0"


def test_rank_within_hot_key_matches_row_number(spark):
    from pyspark.sql import Window
    from regfin.operators.common import rank_within
    df = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("k"),
        (F.col("id") % 11).alias("v"), F.col("id").alias("_seq"))
    order = [F.col("v").desc(), F.col("_seq")]
    got = rank_within(df, "k", order, partitions=16).select("_seq", "rank")
    want = df.select("_seq", F.row_number().over(Window.partitionBy("k").orderBy(*order)).alias("rank"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_search_keeps_first_twenty_by_number(spark):
    ent = spark.createDataFrame([(f"0{n:09d}",) for n in range(30, 0, -1)], "EnterpriseNumber string")
    den = spark.createDataFrame([(f"0{n:09d}", f"Hotel {n}") for n in range(1, 31)],
                                "EntityNumber string, Denomination string")
    empty = spark.createDataFrame([], "EnterpriseNumber string, name string, status string, form string")
    addr = spark.createDataFrame([], "EnterpriseNumber string, city string, zip string")
    nace = spark.createDataFrame([], "EnterpriseNumber string, nace array<string>")
    hits = stats.search_companies(ent, den, empty, addr, nace, "hotel")
    assert sorted(r.EnterpriseNumber for r in hits.collect()) == [f"0{n:09d}" for n in range(1, 21)]
