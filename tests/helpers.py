"""Comparison helpers: Spark results against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = [
    "custom_events",
    "stream_messages",
    "log_lines",
    "rating_lines",
    "census_lines",
    "dense_points",
    "people_lines",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits: int = 6):
    if isinstance(value, Row):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return int(value.timestamp() * 1_000_000)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def spark_rows(df: DataFrame, digits: int = 6) -> Counter:
    return Counter(norm(tuple(r), digits) for r in df.collect())


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> Counter:
    return Counter(norm(tuple(r), digits) for r in con.execute(sql).fetchall())


def assert_same_rows(df: DataFrame, con, sql: str, digits: int = 6) -> None:
    got = spark_rows(df, digits)
    want = sql_rows(con, sql, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {len(missing)} e.g. {list(missing)[:3]}; extra {len(extra)} e.g. {list(extra)[:3]}"
    )
