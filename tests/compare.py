"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from arrearlytics.sources.tables import SCHEMAS


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per source table in ``folder``."""
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    if hasattr(v, "to_pydatetime"):
        return _norm(v.to_pydatetime())
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, str(v)))
    return out


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duckdb(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def same_value(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, con, sql):
    cols, expected = rows_of_duckdb(con, sql)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    assert_same(cols, rows_of_spark(spark_df), expected)


def assert_same_frames(one, other, what=""):
    """Two Spark results with the same columns have the same rows in any order."""
    assert one.columns == other.columns, what
    assert_same(one.columns, rows_of_spark(one), rows_of_spark(other), what)


def assert_same(cols, got, expected, what=""):
    assert len(got) == len(expected), f"{what} row count {len(got)} vs {len(expected)}"
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        for c, a, b in zip(cols, g, e):
            assert same_value(a, b), f"{what} {c}: {a!r} vs {b!r}\n got      {g}\n expected {e}"
