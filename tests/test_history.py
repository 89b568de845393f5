"""Register history on extracts made up for these tests."""

from __future__ import annotations

import random

import pytest

from regfin.operators.history import enterprises_at, load_extract, read_history

COLUMNS = "EnterpriseNumber string, _seq long, Status string, JuridicalSituation string, JuridicalForm string"


def test_history_gives_back_every_extract(spark, tmp_path):
    rng, root = random.Random(3), str(tmp_path / "lake")
    assert read_history(spark, root).collect() == []
    extracts = {}
    for k in (1, 2, 5, 6):
        rows = [(f"{n:03d}", n, rng.choice(["AC", "ST", None]), rng.choice(["000", None]), "1") for n in range(40) if rng.random() < 0.8]
        extracts[k] = {r[0]: r[2:] for r in rows}
        rows += [("0.0.1", 99, "later", "line", "x"), (" ", 100, "no", "key", "x"), (None, 101, "no", "key", "x")] if "001" in extracts[k] else []
        load_extract(spark.createDataFrame(rows, COLUMNS), k, root)
    history = read_history(spark, root)
    for k, want in extracts.items():
        got = enterprises_at(history, k).collect()
        assert len(got) == len(want) and {r[0]: tuple(r)[1:] for r in got} == want
    # Versions are as long as possible: one follows another directly only with other values.
    versions = {(r["EnterpriseNumber"], r["valid_from"]): r for r in history.collect()}
    after = {1: 2, 2: 5, 5: 6}
    for r in versions.values():
        following = versions.get((r["EnterpriseNumber"], after.get(r["valid_to"])))
        assert following is None or tuple(following)[3:] != tuple(r)[3:]

    load_extract(spark.createDataFrame([], COLUMNS), 6, root)  # known already
    assert sorted(map(repr, read_history(spark, root).collect())) == sorted(map(repr, versions.values()))
    with pytest.raises(ValueError, match="older"):
        load_extract(spark.createDataFrame([], COLUMNS), 3, root)
    load_extract(spark.createDataFrame([], COLUMNS), 7, root)
    assert enterprises_at(read_history(spark, root), 7).collect() == []
