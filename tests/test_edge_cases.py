"""Rows that must not get lost, and pages of unusual shape; all input is made up."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from regfin.functions.text import plain_name
from regfin.operators import collection as col
from regfin.operators import extract as ex
from regfin.operators import financials as fin
from regfin.operators import stats
from regfin.operators.common import rank_within
from regfin.plans import collection as plans
from regfin.sources import layers
from regfin.sources.filings import PAIR

OFFICERS = ("<table class='data table'><tr><td>a</td><td>b</td><td>c</td></tr>"
            "<tr><td>X &amp; Y&nbsp;SA</td><td>G&eacute;rant</td><td> 2020 </td></tr></table>")


def pages(spark, source, *bodies, status=200):
    rows = [("0100000001", source, i + 1, status, b, datetime(2026, 7, 1 + i)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "enterprise_number string, source string, page int, status int, body string, fetched_at timestamp")


def test_ranks_include_rows_without_key(spark):
    df = spark.createDataFrame([("a", 2), ("a", 1), (None, 1), (None, 3)], "k string, v int")
    assert sorted(map(tuple, rank_within(df, "k", [F.col("v")]).collect()), key=str) == [("a", 1, 1), ("a", 2, 2), (None, 1, 1), (None, 3, 2)]


def test_entities_in_cells_and_links(spark):
    row = ex.officers_from_table(pages(spark, "register", OFFICERS)).first()
    assert (row["nom"], row["fonction"], row["depuis"]) == ("X & Y SA", "Gérant", "2020")
    listing = "<table><tr><td>h</td></tr><tr><td>2024</td><td>1</td><td>t</td><td><a href='/a?x=1&amp;y=2'>l</a></td></tr></table>"
    assert ex.legal_publications(pages(spark, "publications", listing), host="http://h").first()["link"] == "http://h/a?x=1&y=2"


def test_heading_after_long_text_and_in_nested_elements(spark):
    table = "<table><tr><td>head</td></tr><tr><td>{}</td><td>r</td></tr></table>"
    body = f"<div>{'long text ' * 10_000}</div>" + table.format("early") + f"<div><div>Fonctions</div>{table.format('late')}</div>"
    assert [r["name"] for r in ex.officers_after_heading(pages(spark, "register", body)).collect()] == ["late"]
    outer = f"<div>{table.format('first')}<div>Fonctions</div></div>" + table.format("second")
    assert [r["name"] for r in ex.officers_after_heading(pages(spark, "register", outer)).collect()] == ["first"]


def test_failed_page_is_not_cached(spark):
    assert ex.merge_officers(pages(spark, "register", OFFICERS, status=500)).count() == 0
    assert ex.merge_officers(pages(spark, "register", "", OFFICERS)).count() == 1


def test_json_after_a_line_break_and_deeds_without_id(spark):
    deposit = '\n{"content":[{"id":"7","reference":"r"}]}'
    assert col.deposit_rows(pages(spark, "deposits", deposit)).count() == 1
    deeds = '\n{"totalItems":3,"statutes":[{"documentStatus":"DONE"},{"documentId":"1","documentStatus":"DONE"},{"documentId":"1","documentStatus":"DONE"}]}'
    assert ex.completed_statutes(pages(spark, "deeds", deeds)).count() == 3
    assert ex.statute_listing(pages(spark, "statutes", '\n[{"date":"2020"}]')).count() == 1


def test_commas_in_texts_and_numbers(spark):
    lines = spark.createDataFrame([("filings/0100000001/2023/r.csv", 2, "Entity name", "Hotel A, Gent"),
                                   ("filings/0100000001/2023/r.csv", 3, "70", "1234,5")], "file_path string, line_no int, key string, value string")
    row = fin.filing_values(lines).first()
    assert row["texts"]["Entity name"] == "Hotel A, Gent" and row["amounts"]["70"] == 1234.5


def test_long_quoted_value(spark):
    line = '"name","' + 'x""y ' * 30_000 + '"'
    df = spark.createDataFrame([(line,)], "line string")
    assert len(df.select(F.regexp_extract("line", PAIR, 3)).first()[0]) == 5 * 30_000


def test_yearly_refresh_and_seeding_twice(spark, sf001, tmp_path):
    lake = f"file://{tmp_path}"
    plans.hotel_cohort(spark, sf001, lake)
    first = {r["enterprise_number"]: r["updated_at"] for r in plans.stored_state(spark, sf001, lake).collect()}
    assert first and all(first.values())
    plans.hotel_cohort(spark, sf001, lake)
    assert {r["enterprise_number"]: r["updated_at"] for r in plans.stored_state(spark, sf001, lake).collect()} == first
    before = plans.yearly_refresh(spark, sf001, lake).first()
    versions = layers.list_versions(spark, f"{lake}/gold/financial_history")
    after = plans.yearly_refresh(spark, sf001, lake).first()
    assert before["checked"] == after["checked"] and after["changed"] <= before["changed"]
    assert layers.list_versions(spark, f"{lake}/gold/financial_history")[:len(versions)] == versions


def test_a_second_refresh_settles(spark, sf01, tmp_path):
    lake = f"file://{tmp_path}"
    stored = {r["enterprise_number"]: r for r in plans.stored_state(spark, sf01, lake).collect()}
    first, second = ({r["enterprise_number"]: r for r in plans.state_after_refresh(spark, sf01, lake).collect()} for _ in range(2))
    assert first.keys() == second.keys() == stored.keys() and any(r["recounted"] for r in first.values())
    for key, a in first.items():
        b = second[key]
        assert (a["filings_count"], a["open_filings"]) == (b["filings_count"], b["open_filings"])
        if not a["recounted"]:
            assert (a["updated_at"], a["filings_count"]) == (stored[key]["updated_at"], stored[key]["filings_count"])
        if a["recounted"] and not a["open_filings"]:
            assert not b["recounted"] and b["updated_at"] == a["updated_at"]


def test_names_that_differ_in_case_accents_or_space(spark):
    """Spellings of one name, made up for the test, and letters that are not accents."""
    same = ["Hôtel  Straße", "HO\u0302TEL STRASSE", "hotel\u00a0strasse", "Hotel Stra\u1e9ee"]
    assert {plain_name(n) for n in same} == {"hotelstrasse"}
    assert plain_name("Øst") != plain_name("Ost") and plain_name("Cœur") != plain_name("Coeur")
    key = lambda line, code, value: ("filings/0100000001/2023/r.csv", line, code, value)
    lines = spark.createDataFrame([
        key(2, "Entity number", "0100.000.001"), key(3, "Accounting period end date", "2022-12-31"), key(4, "Entity name", "Other"),
        key(5, "Entity name", ' "HOTEL\u00a0STRASSE" '), key(6, "Entity postal code", "1000"),
        ("filings/0100000002/2023/q.csv", 2, "70", "1"), ("filings/0100000002/2023/q.csv", 3, "Entity name", "X")],
        "file_path string, line_no int, key string, value string")
    names = spark.createDataFrame([("0100.000.001", n) for n in ("Autre", "Ho\u0302tel Straße")] + [("0100000002", " ")], "EntityNumber string, Denomination string")
    homes = spark.createDataFrame([("0100000001", "REGO", "9000"), ("0100000001", "BAET", "1000")], "EntityNumber string, TypeOfAddress string, Zipcode string")
    got = [tuple(r) for r in fin.filing_register_check(lines, names, homes).orderBy("enterprise_number").collect()]
    assert got == [("0100000001", 2023, "r", True, False, True, False), ("0100000002", 2023, "q", None, None, None, None)]


def test_search_folds_case_and_keeps_inner_spaces(spark):
    numbers = spark.createDataFrame([("0109114000",), ("0200000000",)], "EnterpriseNumber string")
    names = spark.createDataFrame([("0109114000", "Hotel Straße"), ("0200000000", "Room 0109 114")], "EntityNumber string, Denomination string")
    found = lambda q: [r[0] for r in stats.search_hits(numbers, names, q).collect()]
    assert found("STRASSE") == found("straße") == found(" 0109.114 ") == found("0109-114") == ["0109114000"]
    assert found("0109 114") == ["0200000000"]
