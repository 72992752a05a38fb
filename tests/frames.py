"""Comparison of a Spark result with the same analysis in DuckDB SQL."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ("daily_reports", "places", "state_reports", "series_confirmed",
          "series_recovered", "mobility", "forecast_horizon")


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits=6):
    """Rows with comparable values, sorted on values rounded to ``digits``."""
    out = [tuple(_norm(v, 15) for v in r) for r in rows]
    return sorted(out, key=lambda r: _key(tuple(_norm(v, digits) if isinstance(v, float) else v
                                               for v in r)))


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, digits: int = 6, rel: float = 1e-7):
    """Assert the Spark DataFrame and the SQL give the same multiset of rows."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    exp = normalise(expected, digits)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), f"{g} != {e}"
