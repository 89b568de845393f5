"""Laws of the collection-state fold and of the streaming jobs."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from regfin.operators import collection as col
from regfin.operators import financials as fin
from regfin.streaming import outcomes as outcome_stream
from regfin.streaming import refresh as refresh_stream

T0 = datetime(2026, 6, 20, 8, 0, 0)


def log(spark, rows):
    return spark.createDataFrame(rows, "event_id long, enterprise_number string, status string, "
                                       "filings_count int, error string, at timestamp")


def sample_log(spark):
    long_error = "x" * 250  # an over-long error message, made up for the test
    return log(spark, [
        (1, "0123.456.789", "in_progress", None, None, T0),
        (2, "0123456789", "failed", None, long_error, T0 + timedelta(minutes=1)),
        (3, "0123456789", "in_progress", None, None, T0 + timedelta(minutes=5)),
        (4, "0123456789", "done", 3, None, T0 + timedelta(minutes=6)),
        (5, "0999999999", "done", 2, None, T0 + timedelta(minutes=2)),
        (6, "0999999999", "in_progress", None, None, T0 + timedelta(minutes=9)),
        (7, "0999999999", "failed", None, "boom", T0 + timedelta(minutes=3)),  # arrives late
    ])


def state(df):
    return {r.enterprise_number: (r.status, r.filings_count, r.error) for r in df.collect()}


def test_fold_rules(spark):
    got = state(col.apply_outcomes(sample_log(spark)))
    assert got == {"0123456789": ("done", 3, None), "0999999999": ("in_progress", 2, "boom")}
    rec = state(col.collection_state(sample_log(spark)))
    assert rec["0999999999"] == ("failed", 2, "interrupted")


def test_fold_replay_and_split_invariant(spark):
    base = sample_log(spark)
    once = sorted(col.apply_outcomes(base).collect())
    replayed = sorted(col.apply_outcomes(base.unionByName(base)).collect())
    assert once == replayed
    a, b = base.filter("event_id <= 3"), base.filter("event_id > 3")
    merged = col.merge_folds(col.outcome_fold(a).unionByName(col.outcome_fold(b)))
    assert sorted(col.state_from_fold(merged).collect()) == once


def test_upsert_and_insert_missing(spark):
    target = spark.createDataFrame([("a", "done", 1), ("b", "failed", 0)], "k string, status string, n int")
    rows = spark.createDataFrame([("b", 5), ("c", 7)], "k string, n int")
    up = {r.k: (r.status, r.n) for r in col.upsert(target, rows, "k").collect()}
    assert up == {"a": ("done", 1), "b": ("failed", 5), "c": (None, 7)}
    new = spark.createDataFrame([("a", "pending", 0), ("d", "pending", 0)], "k string, status string, n int")
    ins = col.insert_missing(target, new, "k")
    assert sorted(r.k for r in ins.collect()) == ["a", "b", "d"]
    assert sorted(col.insert_missing(ins, new, "k").collect()) == sorted(ins.collect())


def test_outcome_stream_equals_batch_and_restarts(spark):
    base = tempfile.mkdtemp(prefix="run-test-stream-", dir="/tmp")
    landing = os.path.join(base, "landing")
    full = sample_log(spark)
    full.filter("event_id <= 4").write.parquet(os.path.join(landing, "a"))
    full.filter("event_id > 4").unionByName(full.filter("event_id = 2")).write.parquet(os.path.join(landing, "b"))
    files = [os.path.join(landing, d, f) for d in ("a", "b") for f in os.listdir(os.path.join(landing, d))
             if f.endswith(".parquet")]
    flat = os.path.join(base, "flat")
    os.makedirs(flat)
    for i, f in enumerate(sorted(files)):
        os.link(f, os.path.join(flat, f"part-{i:03d}.parquet"))
    lake, ckpt = os.path.join(base, "lake"), os.path.join(base, "ckpt")
    got = outcome_stream.outcome_state_stream(spark, flat, lake, ckpt, max_files_per_trigger=1)
    want = col.apply_outcomes(full)
    assert sorted(got.collect()) == sorted(want.collect())
    again = outcome_stream.outcome_state_stream(spark, flat, lake, ckpt)
    assert sorted(again.collect()) == sorted(want.collect())


def test_refresh_stream_equals_rebuild(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/filing_lines.parquet")
    base = tempfile.mkdtemp(prefix="run-test-refresh-", dir="/tmp")
    landing = os.path.join(base, "landing")
    lines.repartition(3, "file_path").write.parquet(landing)
    lake, ckpt = os.path.join(base, "lake"), os.path.join(base, "ckpt")
    got = refresh_stream.refresh_stream(spark, landing, lake, ckpt, max_files_per_trigger=1)
    want = fin.gold_kpis(lines).select(*fin.BUILD_COLUMNS)
    assert sorted(got.collect()) == sorted(want.collect())
    again = refresh_stream.refresh_stream(spark, landing, lake, ckpt)
    assert sorted(again.collect()) == sorted(want.collect())
    # A newly landed file of one enterprise replaces only that enterprise's rows.
    ent = lines.select(F.regexp_extract("file_path", fin.FILING_PATH, 1).alias("e")).filter("e != ''").first().e
    extra = spark.createDataFrame([(f"filings/{ent}/2030/2031-99999999.csv", 2, "70", "1000")],
                                  "file_path string, line_no int, key string, value string")
    extra.write.mode("append").parquet(landing)
    after = refresh_stream.refresh_stream(spark, landing, lake, ckpt)
    want2 = fin.gold_kpis(lines.unionByName(extra)).select(*fin.BUILD_COLUMNS)
    assert sorted(after.collect()) == sorted(want2.collect())


def deposit_pages(spark, items, enterprise="0123456789", fetched=T0):
    import json
    body = json.dumps({"totalElements": len(items), "content": items})
    return spark.createDataFrame([(enterprise, "deposits", 1, 200, body, fetched)],
                                 "enterprise_number string, source string, page int, status int, body string, "
                                 "fetched_at timestamp")


def test_eligibility_edge_cases(spark):
    items = [
        {"id": "a", "reference": "2024-1", "periodEndDate": "2023-12-31", "periodEndDateYear": 2023,
         "depositDate": "2024-05-01", "migration": False},
        {"id": "b", "reference": "2022-1", "periodEndDate": "2021-12-31", "periodEndDateYear": None,
         "depositDate": "2022-05-01", "migration": None},
        {"id": "c", "reference": "2021-1", "periodEndDate": "2020-12-31", "periodEndDateYear": 2020,
         "depositDate": "2021-05-01", "migration": False},
        {"id": "d", "reference": "2023-9", "periodEndDate": "2022-12-31", "periodEndDateYear": 2022,
         "depositDate": "2023-05-01", "migration": True},
        {"id": "e", "reference": None, "periodEndDate": "??", "depositDate": "2019-01-01"},
        {"id": "f", "periodEndDate": "2024-12-31", "depositDate": "2025-05-01"}]
    cat = col.deposit_catalog(deposit_pages(spark, items))
    # Period end dates are compared as text, so the unreadable "??" sorts first.
    assert [r.id for r in cat.orderBy("rank").collect()] == ["e", "f", "a", "d", "b", "c"]
    elig = {(r.reference, r.year) for r in col.eligible_deposits(cat).collect()}
    assert elig == {("2024-1", 2023), ("2022-1", 2021), ("f", 2024)}
    landed = spark.createDataFrame([("filings/0123456789/2023/2024-1.csv",)], "file_path string")
    missing = {r.target_path for r in col.missing_filings(col.eligible_deposits(cat), landed).collect()}
    assert missing == {"filings/0123456789/2021/2022-1.csv", "filings/0123456789/2024/f.csv"}


def test_replaced_reference_is_missing_though_count_is_unchanged(spark):
    items = [{"id": "x", "reference": "2025-2", "periodEndDate": "2024-12-31", "periodEndDateYear": 2024}]
    elig = col.eligible_deposits(col.deposit_catalog(deposit_pages(spark, items)))
    state = log(spark, [(1, "0123456789", "done", 1, None, T0)])
    assert col.detect_new_filings(col.collection_state(state), elig).count() == 0
    landed = spark.createDataFrame([("filings/0123456789/2024/2025-1.csv",)], "file_path string")
    assert [r.reference for r in col.missing_filings(elig, landed).collect()] == ["2025-2"]


def test_refresh_stream_over_landed_csv_files(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/filing_lines.parquet").filter(F.col("key").isNotNull())
    base = tempfile.mkdtemp(prefix="run-test-csvstream-", dir="/tmp")
    landing = os.path.join(base, "landing")
    by_file: dict = {}
    for r in lines.collect():
        by_file.setdefault(r.file_path, {})[r.line_no] = r

    def q(v):
        return '"' + v.replace('"', '""') + '"'

    for path, rows in by_file.items():
        target = os.path.join(landing, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            for n in range(1, max(rows) + 1):
                r = rows.get(n)
                fh.write("\n" if r is None else f"{q(r.key)},{q(r.value or '')}\n")
    got = refresh_stream.refresh_stream(spark, landing, os.path.join(base, "lake"), os.path.join(base, "ckpt"),
                                        max_files_per_trigger=50, csv_files=True)
    as_written = lines.withColumn("value", F.coalesce("value", F.lit("")))
    want = fin.gold_kpis(as_written).select(*fin.BUILD_COLUMNS)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
