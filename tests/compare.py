"""Compare a Spark result with a DuckDB reference query over the same tables.

Both sides are compared as sorted lists of plain Python values: rows from
``collect()`` and from DuckDB's ``fetchall()``. Doubles compare to ten
significant digits; decimals compare as doubles.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["cities", "api_responses", "weather_obs", "raw_weather", "sync_summaries"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        if v == int(v) and abs(v) < 2**53:
            return int(v)
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(sdf, con, sql: str):
    cols = sdf.columns
    got = sorted((tuple(_norm(x) for x in r) for r in sdf.collect()), key=_key)
    cur = con.execute(sql)
    ref_cols = [d[0] for d in cur.description]
    assert ref_cols == cols, (ref_cols, cols)
    want = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), (g, w)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
