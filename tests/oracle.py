"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

from tests.conftest import TABLES


def duck(root: str, query: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(query).to_arrow_table().to_pandas(date_as_object=True)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        # Structs come back as dicts from one engine and as rows from the other:
        # compare field values in field order.
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")).isoformat()
    if isinstance(v, datetime.datetime):
        return _norm(pd.Timestamp(v))
    if isinstance(v, datetime.date):
        return v.isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _norm_map(v):
    """A map as sorted (key, value) pairs, from a dict or from a list of pairs."""
    if v is None:
        return None
    items = v.items() if isinstance(v, dict) else [tuple(x) for x in v]
    return tuple(sorted((k, _norm(x)) for k, x in items))


def rows(df: pd.DataFrame, cols, map_cols=()) -> list[tuple]:
    out = [tuple(_norm_map(r[c]) if c in map_cols else _norm(r[c]) for c in cols) for _, r in df.iterrows()]
    return sorted(out, key=lambda t: repr(t))


def assert_same(spark_df, root: str, query: str, cols=None, map_cols=()) -> None:
    got = spark_df.toPandas()
    want = duck(root, query)
    cols = list(cols or want.columns)
    assert set(cols) <= set(got.columns) and set(cols) <= set(want.columns), (
        f"columns differ: {list(got.columns)} vs {list(want.columns)}")
    g, w = rows(got, cols, map_cols), rows(want, cols, map_cols)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    diffs = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
