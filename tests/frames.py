"""Comparing a Spark result with rows computed by DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("venue_roster", "listing_pages", "quiz_results", "result_pages", "result_docs", "venue_info",
          "venue_pages")


def duckdb_rows(base: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (0, "")
        return (1, repr(round(value, 9)))
    if isinstance(value, bool):
        return (1, str(value))
    if isinstance(value, (int,)):
        return (1, repr(float(value)) if abs(value) < 2**53 else str(value))
    if isinstance(value, dt.datetime):
        return (1, value.isoformat(sep=" "))
    if isinstance(value, dt.date):
        return (1, value.isoformat())
    return (1, str(value))


def as_multiset(rows):
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def assert_same(spark_df, base: str, sql: str):
    cols, expected = duckdb_rows(base, sql)
    assert cols == spark_df.columns, (cols, spark_df.columns)
    got = as_multiset(tuple(r) for r in spark_df.collect())
    want = as_multiset(expected)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:3]
