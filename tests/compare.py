"""Row-set comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ["campaigns", "ad_stats", "app_users", "activity", "purchases",
              "purchase_lines", "products"]


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(spark_df, con, sql: str) -> None:
    ref = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert spark_df.columns == cols
    got = normalised(tuple(r) for r in spark_df.collect())
    want = normalised(ref)
    assert len(got) == len(want)
    assert got == want
