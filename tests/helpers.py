"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

FEED_TABLES = ["circuits", "races", "constructors", "drivers", "results", "pit_stops",
               "lap_times", "qualifying"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "item"):
        return normalise(value.item())
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def canonical(rows) -> list[tuple]:
    out = [tuple(normalise(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, repr(v)) for v in r))


def assert_same_rows(spark_df, sql: str, data_dir: str, check_columns: bool = True):
    cols, expected = duckdb_rows(sql, data_dir)
    got = spark_df.collect()
    if check_columns:
        assert spark_df.columns == cols, (spark_df.columns, cols)
    got_c, exp_c = canonical(got), canonical(expected)
    assert len(got_c) == len(exp_c), (len(got_c), len(exp_c))
    for g, e in zip(got_c, exp_c):
        assert g == e, (g, e)
    return got
