"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["bank_notes", "suggestion_requests", "suggestion_scores", "suggestion_responses",
          "label_edits", "execution_events", "token_vectors", "etl_summary_log"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    if hasattr(value, "isoformat"):
        iso = value.isoformat()
        return iso.replace("+00:00", "")
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    return value


def spark_rows(df, digits: int = 6) -> tuple[list[str], Counter]:
    rows = df.collect()
    return df.columns, Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return cols, Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    s_cols, s_rows = spark_rows(df, digits)
    d_cols, d_rows = duck_rows(con, sql, digits)
    assert s_cols == d_cols, (s_cols, d_cols)
    only_spark = s_rows - d_rows
    only_duck = d_rows - s_rows
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} only in SQL, e.g. {list(only_duck)[:3]}")
