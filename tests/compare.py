"""Compare a DataFrame with a reference statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["src_customers", "src_products", "src_orders", "src_order_items", "bronze_customers",
          "bronze_products", "bronze_orders", "bronze_order_items", "source_catalog"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, decimal.Decimal)):
        return ("num", str(decimal.Decimal(v).normalize()))
    if isinstance(v, float):
        return ("num", str(decimal.Decimal(repr(v)).normalize()))
    if v is None:
        return ("null",)
    return (type(v).__name__, str(v))


def rows(values) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in values)


def assert_same(df, sql: str, tables_dir: str) -> int:
    """Assert equal multisets of rows; returns the row count."""
    got = rows(df.collect())
    want = rows(duck(tables_dir).sql(sql).fetchall())
    extra, missing = list((got - want).elements())[:3], list((want - got).elements())[:3]
    assert not extra and not missing, f"only in Spark: {extra}; only in reference: {missing}"
    return sum(got.values())
