"""Line removal against a plain count over all lines."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from regfin.llm import repeated_lines
from regfin.llm.texts import read_documents
from tests.llm.rows import ODD_TEXTS, documents

WHITE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE))


def cleaned(rows):
    holders = defaultdict(set)
    for r in rows:
        for line in (r["text"] or "").split("\n"):
            holders[key(line)].add(r["doc_id"])
    gone = {k: max(ids) for k, ids in holders.items() if len(k) >= 20 and len(ids) >= 3}
    return {r["doc_id"]: [x for x in (r["text"] or "").split("\n") if gone.get(key(x), r["doc_id"]) == r["doc_id"]] for r in rows}


@pytest.mark.parametrize("max_filter_mb", [64, 0])
def test_made_up_lines(spark, max_filter_mb):
    rng = random.Random(3)
    shared = ["A line that many documents hold", "  a LINE that many documents hold\r", "ünïcode line of twenty+", "only nineteen chars",
              "ééééééééééé", "exactly twenty chars"]
    texts = ["\n".join(rng.choice([*shared, f"own line number {i} {j} here", ""]) for j in range(rng.randint(1, 6))) for i in range(120)]
    docs = documents(spark, [*texts, *ODD_TEXTS, *["the same text in two documents"] * 2, *["and the same text in three"] * 3]).cache()
    rows = docs.collect()
    expected = cleaned(rows)
    found = repeated_lines.drop_repeated_lines(docs, max_filter_mb=max_filter_mb)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    before = {r["doc_id"]: r for r in rows}
    for r in found.collect():
        old = before[r["doc_id"]]
        lines = (old["text"] or "").split("\n")
        assert (r["text"] or "") == "\n".join(expected[r["doc_id"]])
        assert (r["n_lines"], r["n_dropped"]) == (len(lines), len(lines) - len(expected[r["doc_id"]]))
        assert {c: r[c] for c in docs.columns if c != "text"} == {c: old[c] for c in docs.columns if c != "text"}
        assert r["text"] is not None or old["text"] is None


def test_all_documents(spark, odd):
    rows = read_documents(spark, odd).collect()
    expected = {i: hashlib.sha256("\n".join(x).encode()).hexdigest() for i, x in cleaned(rows).items()}
    found = repeated_lines.documents_without_repeated_lines(spark, odd).collect()
    assert {r["doc_id"]: r["kept_sha256"] for r in found} == expected
    assert sum(r["n_dropped"] for r in found) > 0


def test_empty_table(spark):
    assert repeated_lines.drop_repeated_lines(documents(spark, ["a"]).where("false")).count() == 0
