"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, 6)
    if isinstance(v, int):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(sql: str, folder: str, tables=("shop_events", "bronze_arrivals", "bus_messages", "csv_lines")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(spark_df, sql: str, folder: str, columns: list[str] | None = None):
    got_rows = spark_df.collect()
    cols, want_rows = duck_rows(sql, folder)
    if columns is not None:
        assert spark_df.columns == columns
    assert len(spark_df.columns) == len(cols), (spark_df.columns, cols)
    got, want = normalize(got_rows), normalize(want_rows)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"rows differ: {len(got_rows)} vs {len(want_rows)}\nmissing: {missing}\nextra: {extra}"
        )
