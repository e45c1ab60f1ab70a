"""Comparing a Spark result with plain SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("purchases", "shoppers", "products", "refunds", "purchase_feed", "web_sales", "web_refunds", "events")


def duckdb_rows(sql: str, data_dir: str, tables=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def spark_rows(df):
    return df.columns, [tuple(normalise(v) for v in row) for row in df.collect()]


def assert_same_rows(df, sql: str, data_dir: str, ordered_by: list[str] | None = None):
    """Same columns and the same multiset of rows; optionally the same order
    of the ``ordered_by`` columns."""
    spark_cols, got = spark_rows(df)
    sql_cols, raw = duckdb_rows(sql, data_dir)
    expected = [tuple(normalise(v) for v in row) for row in raw]
    assert spark_cols == list(sql_cols), (spark_cols, sql_cols)
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, (
        f"{len(got)} vs {len(expected)} rows; missing {list(missing.items())[:5]}; "
        f"extra {list(extra.items())[:5]}")
    if ordered_by:
        idx = [spark_cols.index(c) for c in ordered_by]
        got_keys = [tuple(r[i] for i in idx) for r in got]
        exp_keys = [tuple(r[i] for i in idx) for r in expected]
        assert got_keys == exp_keys, "row order differs"
