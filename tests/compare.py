"""Multiset comparison of a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW = ["film", "film_temp", "revenues_per_day", "revenue_csv", "lookup_responses"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    extra = list((spark_rows - duck_rows).items())[:limit]
    missing = list((duck_rows - spark_rows).items())[:limit]
    return f"spark-only {sum((spark_rows - duck_rows).values())}: {extra}\nsql-only {sum((duck_rows - spark_rows).values())}: {missing}"
