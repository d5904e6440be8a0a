"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import Row


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return decimal.Decimal(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> Counter:
    return Counter(norm(r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(norm(r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(con, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
