"""Helpers to compare Spark results with reference SQL as typed bags of rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

from ledgerline.sources.tables import SCHEMAS, table_path


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process SQL engine with every trade table as a view."""
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return ("num", value.as_integer_ratio())
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", (value, 1))
    if isinstance(value, float):
        return ("float", round(value, 6))
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    return ("v", value)


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_bag(spark_df, con, sql: str) -> int:
    """Assert the Spark frame and the SQL give the same columns and rows."""
    rel = con.sql(sql)
    expected_cols = [c.lower() for c in rel.columns]
    assert [c.lower() for c in spark_df.columns] == expected_cols
    got = bag(tuple(r) for r in spark_df.collect())
    want = bag(rel.fetchall())
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ; only in Spark: {extra}; only in SQL: {missing}")
    return sum(want.values())
