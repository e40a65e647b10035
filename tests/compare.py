"""Comparing Spark results with DuckDB results, independent of row order and value types."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from vendorscope.sources.tables import RAW_TABLES, table_path


def duck(tables_dir: str, stored: dict[str, str] | None = None):
    """DuckDB with a view for each raw table, and for each folder of Parquet files in ``stored``."""
    con = duckdb.connect()
    for name, folder in (stored or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    for name in (*RAW_TABLES, "purchase_orders", "stock_counts", "vendor_offers"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, int)):
        return Decimal(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is None, isinstance(v, str), round(float(v), 6) if isinstance(v, (float, Decimal)) else v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return isinstance(a, (float, Decimal)) and isinstance(b, (float, Decimal)) and math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(spark_df, con, sql, rel=1e-9):
    cols = spark_df.columns
    got = sorted(rows_of_spark(spark_df, cols), key=_key)
    want = sorted(rows_of_duck(con, sql, cols), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"row {g} != expected {w}"
