"""Register rules on rows made up for the tests."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

from regfin.operators.quality import RULES
from regfin.plans.builds import register_quality

ROWS = {
    "enterprise": ("EnterpriseNumber, StartDate", [
        ("0100.000.001", "01-02-2000"), ("0100000002", "31-02-2000"), ("0100 000 001", " 2000-01-31 "), (" . ", "2000-13-01"),
        ("0100000003", None), ("0100000004", ""), ("0100000005", "1-2-2000"), ("0100000001", "29-02-2023")]),
    "establishment": ("EstablishmentNumber, EnterpriseNumber, StartDate", [
        ("2.000.000.001", "0100000001", "29-02-2024"), ("2000000002", "0999999999", "soon"), ("2000000003", "", None)]),
    "branch": ("Id, EnterpriseNumber, StartDate", [("9.000.000.001", "0100.000.002", "01-01-1999")]),
    "denomination": ("EntityNumber, Denomination", [("0100.000.003", "a"), ("9000000001", "b"), ("2000000003", "c"), ("0777777777", "d"), ("", "e")]),
    "address": ("EntityNumber, Zipcode", []),
    "contact": ("EntityNumber, Value", [("0100000001", "x")] * 3),
    "activity": ("EntityNumber, NaceVersion, NaceCode", [
        ("0100000001", "2008", "55100"), ("0100000001", "2025", "55100"), ("0888888888", "", "1"), ("0100000002", "x", "55100")]),
    "codes": ("Category, Code, Language, Description", [("Nace2008", "55100", "DE", "Hotel"), ("NaceCode", "1", "FR", "?")]),
}
WANT = {
    ("enterprise", "blank_key"): 1, ("enterprise", "repeated_key"): 2, ("enterprise", "bad_date"): 4,
    ("establishment", "unknown_parent"): 2, ("establishment", "bad_date"): 1,
    ("denomination", "blank_key"): 1, ("denomination", "unknown_entity"): 1,
    ("activity", "unknown_entity"): 1, ("activity", "unknown_code"): 3,
}


def test_each_rule_counts_and_sets_aside_its_rows(spark):
    root = tempfile.mkdtemp(prefix="run-quality-", dir="/tmp")
    for name, (columns, rows) in ROWS.items():
        schema = ", ".join(f"{c} string" for c in columns.split(", ")) + ", _seq bigint"
        spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], schema).write.parquet(f"{root}/{name}.parquet")
    before = {n: spark.read.parquet(f"{root}/{n}.parquet").collect() for n in ROWS}
    report = {(r["table_name"], r["rule"]): r["failed"] for r in register_quality(spark, root, f"{root}/lake").collect()}
    assert report == {(t, r): WANT.get((t, r), 0) for t, rules in RULES.items() for r in rules}
    aside = spark.read.parquet(f"{root}/lake/quarantine/register_rows").collect()
    assert Counter((r["table_name"], r["rule"]) for r in aside) == WANT
    assert all(json.loads(r["row"])["_seq"] == r["_seq"] for r in aside)
    assert before == {n: spark.read.parquet(f"{root}/{n}.parquet").collect() for n in ROWS}
    assert os.path.isdir(f"{root}/lake")
