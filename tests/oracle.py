"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the Parquet tables of ``folder``,
    each registered as a view under its file name."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) if not isinstance(v, float)
                 else (False, "num", round(v, 4)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.date) and isinstance(b, dt.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False) -> None:
    """Same columns, same row count and the same rows (floats within a
    relative 1e-9), compared in order when ``ordered`` else as multisets."""
    got_cols = spark_df.columns
    g = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want_cols, w = duck_rows(folder, sql)
    w = [tuple(_norm(v) for v in r) for r in w]
    assert list(got_cols) == list(want_cols), (list(got_cols), list(want_cols))
    assert len(g) == len(w), (len(g), len(w))
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b)
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y), f"row {i} column {got_cols[j]}: {x!r} != {y!r}\n{a}\n{b}"
