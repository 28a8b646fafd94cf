"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "deputies", "parties", "expenses", "votes", "vehicle_prices", "town_snapshots", "metro_areas",
    "weather_daily", "forecasts", "air_quality", "creatures", "api_pages",
    "district_snapshots", "regional_groupings", "landed_responses", "expense_requests",
]


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, float):
        return round(v, 4)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if isinstance(x, (float, decimal.Decimal)) else str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same(spark_cols, spark_rows, duck_cols, duck_rows, tol: float = 0.011):
    """Equal columns and rows; decimals exactly, floating-point numbers within ``tol``."""
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    a, b = normalized(spark_rows), normalized(duck_rows)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, decimal.Decimal)) or isinstance(y, float) and isinstance(x, decimal.Decimal):
                assert abs(float(x) - float(y)) <= tol, (ra, rb)
            else:
                assert x == y, (ra, rb)
