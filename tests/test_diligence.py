"""People, groups and warnings on rows made up for these tests."""

from __future__ import annotations

import datetime

from regfin.operators import timeline
from regfin.operators.codes import nace_crosswalk
from regfin.operators.distress import early_warnings
from regfin.operators.groups import corporate_groups, group_accounts, shared_officers

LINKS = "enterprise_number string, linked_entity string, link_type string"
VALUES = "enterprise_number string, year int, reference string, amounts map<string,double>, texts map<string,string>"
DEPOSITS = "enterprise_number string, id string, reference string, period_end_date string, deposit_date string"
A, B, C, D = (f"{n:010d}" for n in (1, 2, 3, 4))


def groups(spark):
    return corporate_groups(spark.createDataFrame([(A, B, "x"), (B, C, "x")], LINKS))


def test_shared_officers(spark):
    rows = [(A, "Renée  STRAß", "Gérant"), (A, "Renée  STRAß", "Gérant"), (A, "renee strass", "Président"),
            (C, " Renée Strass ", "Gérant"),
            (A, "Jon Sørby", "x"), (B, "Jon Sorby", "x"),  # another letter, another person
            (A, "Strass Renée", "x"),  # another order, another person
            (A, "Ann Oak", None), (D, "ANN OAK", "x"), (A, "", "x"), (B, " ", "x"), (B, None, "x")]
    got = shared_officers(spark.createDataFrame(rows, "enterprise_number string, nom string, fonction string"), groups(spark))
    assert {r["person"]: tuple(r)[1:] for r in got.collect()} == {
        "renee strass": (2, 3, [A, C], True), "ann oak": (2, 2, [A, D], False)}


def test_group_accounts(spark):
    kpis = spark.createDataFrame([(A, 2023, 10.0, None, -1.0, 5.0), (B, 2023, None, None, 2.0, None), (A, 2024, 20.0, 1.0, 1.0, 1.0),
                                  (D, 2023, 7.0, 1.0, None, 1.0)],
                                 "enterprise_number string, year int, ca double, ebitda double, resultat_net double, fonds_propres double")
    got = {(r["group_id"], r["year"]): tuple(r)[2:] for r in group_accounts(kpis, groups(spark)).collect()}
    assert got == {(A, 2023): (3, 2, 1, 10.0, None, 1.0, 5.0), (A, 2024): (3, 1, 1, 20.0, 1.0, 1.0, 1.0), (D, 2023): (1, 1, 1, 7.0, 1.0, None, 1.0)}


def test_early_warnings(spark):
    def filing(company, year, reference, revenue, result, flag=None, **codes):
        amounts = {"70": revenue, "9904": result, **{c[1:].replace("_", "/"): v for c, v in codes.items()}}
        return company, year, reference, {k: v for k, v in amounts.items() if v is not None}, {} if flag is None else {"Liquidation flag": flag}

    rows = [filing(A, 2024, "r1", 50.0, -1.0, "true", _10_15=10.0, _100=30.0), filing(A, 2024, "r0", 500.0, 9.0),  # the greatest reference counts
            filing(A, 2023, "r", 60.0, -2.0), filing(A, 2022, "r", 70.0, 3.0), filing(A, 2021, "r", 80.0, -3.0),
            filing(B, 2024, "r", 50.0, -1.0, "FALSE", _10=20.0, _100=30.0), filing(B, 2022, "r", 60.0, -2.0),  # a year is missing
            filing(C, 2024, "r", None, 1.0, _100=30.0), filing(C, 2023, "r", 1.0, -1.0),
            filing(D, 2024, "r", 1.0, 0.0, _10_15=-5.0)]
    deposits = [(A, "x", "r1", "2024-12-31", "2025-03-01"), (A, "y", "r1", "2024-12-31", "2025-02-01"), (A, "z", "r1", "2024-12-31", "2025-02-30"),
                (B, "r", None, "2024-12-31", "2025-01-01"), (C, "r", "other", "2024-12-31", "2025-01-01"), (D, "q", "r", None, "2025-01-01")]
    got = early_warnings(spark.createDataFrame(rows, VALUES), spark.createDataFrame(deposits, DEPOSITS))
    assert {r["enterprise_number"]: tuple(r)[1:] for r in got.collect()} == {
        A: (2024, "r1", 2, 3, True, 32, True), B: (2024, "r", 1, 0, False, 1, False),
        C: (2024, "r", 0, 0, None, None, None), D: (2024, "r", 0, 0, None, None, None)}


def test_nace_crosswalk(spark):
    main = [("0.1", "2008", "55100"), ("01", "2025", "55101"), ("01", "2025", "55101"), ("02", "2008", "55100"), ("02", "2025", "55101"),
            ("02", "2025", "55100"), ("03", "2008", "55100"), ("03", "2025", "55100"), ("04", "2008", "55100"), ("05", "2003", "9"), (" ", "2025", "9")]
    rows = [(*r, "MAIN") for r in main] + [("05", "2025", "9", "SECO")]
    activity = spark.createDataFrame(rows, "EntityNumber string, NaceVersion string, NaceCode string, Classification string")
    labels = spark.createDataFrame([("Nace2025", "55100", "Hôtels"), ("Nace2008", "55100", "old")], "Category string, Code string, label string")
    # Both new codes have two supporters: the same code wins.
    assert [tuple(r) for r in nace_crosswalk(activity, labels).collect()] == [("2008", "55100", "55100", 2, 3, "Hôtels")]


def test_timeline(spark):
    start = spark.createDataFrame([(A, "01-02-2020"), (B, None)], "EnterpriseNumber string, StartDate string")
    sites = spark.createDataFrame([("0.000.000.001", "2.1", " 2020-02-01 "), (A, "22", "30-02-2020"), (D, "23", "20191231"), (" ", "24", "20191231")],
                                  "EnterpriseNumber string, EstablishmentNumber string, StartDate string")
    officers = spark.createDataFrame([(A, "Ann", "x", "01-02-2020"), (A, "Ann", "x", "2020-02-01"), (A, "Ann", None, "20200201"), (A, "Bo", "x", "soon")],
                                     "enterprise_number string, nom string, fonction string, depuis string")
    events = timeline.events(start, {"site": sites, "officer": officers})
    day = datetime.date(2020, 2, 1)
    assert sorted((tuple(r) for r in timeline.chronology(events).collect()), key=lambda r: r[:2]) == [
        (A, 1, day, "officer", "Ann", None), (A, 2, day, "officer", "Ann", "x"), (A, 3, day, "site", "21", None), (A, 4, day, "start", None, None),
        (D, 1, datetime.date(2019, 12, 31), "site", "23", None)]
    assert {tuple(r) for r in timeline.undated(events).collect()} == {
        (A, "site", "22", None, "30-02-2020"), (A, "officer", "Bo", "x", "soon"), (B, "start", None, None, None)}
