"""The filter audit against SQL and against a plain walk through all orders."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import duckdb

from regfin.llm.filter_audit import COUNTS, FILTER_AUDIT_SQL, ORDERS, audit_filters, filter_interactions
from tests.llm.rows import ODD_TEXTS, documents
from tests.oracle import rows as normal


def walked(docs: list[tuple], labels: dict) -> dict:
    """(part, order, step) -> counts, one document at a time."""
    first: dict = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    out: dict = defaultdict(lambda: [0] * 7)
    for doc_id, text, source in docs:
        text, part = text or "", source or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": doc_id > first[text]}
        good, toxic = labels.get(doc_id, (0, 0))
        for order in ORDERS:
            gone = next((i for i, f in enumerate(order) if fails[f]), 9)
            for i, f in enumerate(order):
                row = out[part, order, i + 1]
                for k, add in enumerate((gone > i, gone == i, fails[f] and gone < i, fails[f] and sum(fails.values()) == 1,
                                         good * (gone == i), toxic * (gone == i))):
                    row[k] += add
    for part in {p for p, _, _ in out}:
        for f in "ABCDE":
            places = [(part, o, o.index(f) + 1) for o in ORDERS]
            total = sum(out[p][1] for p in places)
            for p in places:
                out[p][6] = total
    return {k: tuple(v) for k, v in out.items()}


def test_every_order_equals_a_plain_walk(spark):
    texts = [*ODD_TEXTS, "SHOUT " * 60, "a b c", "a b c", *(" ".join(f"{p}{i}" for i in range(60)) for p in ("w", "w", "# w", "# w", "W")), "", "x"]
    docs = documents(spark, texts)
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, len(texts), 2)}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = audit_filters(docs, table).collect()
    want = walked([(r["doc_id"], r["text"], r["source"]) for r in docs.collect()], labels)
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in (*COUNTS, "shapley")) for r in got} == want
    assert len(got) == len(want)
    assert audit_filters(docs.limit(0), table).collect() == []


def test_repeated_rows_keep_one(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = documents(spark, [text] * 4).selectExpr("if(doc_id > 1, 1, null) as doc_id", "text", "'s' as source", "lang")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0)], "doc_id long, quality int, toxic int")
    row = audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (row["kept"], row["removed"], row["good_lost"], row["shapley"]) == (1, 3, 2, 360)


def test_query_equals_sql(spark, sf01):
    con = duckdb.connect()
    for t in ("documents", "labels"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf01, t)}.parquet')")
    want = con.sql(FILTER_AUDIT_SQL).df()
    got = filter_interactions(spark, sf01).toPandas()
    assert set(got.columns) == set(want.columns)
    assert normal(got, want.columns) == normal(want, want.columns)
