"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["tariff_plan", "tariff_feed", "file_archive_log", "subscriber", "subscriber_feed",
          "subscriber_plan", "subscriber_plan_feed", "call_detail_record", "cdr_feed", "invoice",
          "payment_request", "cdr_stream_log"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if isinstance(value, decimal.Decimal):
        return f"{value.normalize():f}" if value == value.to_integral() else f"{value:.10f}".rstrip("0")
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, tables_dir: str, sql: str):
    cols, expected = duckdb_rows(tables_dir, sql)
    actual = spark_df.select(*cols).collect()
    got, want = as_multiset(actual), as_multiset(expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}")
