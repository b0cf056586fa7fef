"""Helpers to compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each Parquet table of a folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_localize(None) if v.tzinfo is not None else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm_value(x) for x in v.tolist())
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    return v


def _rows(df: pd.DataFrame, columns):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    """Collect a Spark DataFrame to pandas without Arrow timezone surprises."""
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def assert_same_rows(spark_df, sql: str, tables_dir: str, rel: float = 1e-9) -> int:
    """Assert a Spark result equals the DuckDB SQL result as a multiset of rows."""
    got = spark_rows(spark_df)
    con = duckdb_over(tables_dir)
    want = con.execute(sql).df()
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    g = sorted(_rows(got, columns), key=_key)
    w = sorted(_rows(want, columns), key=_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(g)
