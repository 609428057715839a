"""Run a query on Spark and its DuckDB restatement on the same folder and compare."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ("raw_products", "raw_sales", "raw_wholesale_prices", "raw_loss_rates")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        return v
    return v


def differences(spark_cols, spark_rows, duck_cols, duck_rows, limit: int = 5) -> list[str]:
    """Human-readable differences between two results compared as multisets (empty when equal)."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: spark={list(spark_cols)} duckdb={list(duck_cols)}")
        return problems
    a = Counter(tuple(_norm(v) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in duck_rows)
    if a != b:
        only_a, only_b = a - b, b - a
        problems.append(f"rows differ: spark={len(spark_rows)} duckdb={len(duck_rows)} "
                        f"only_spark={sum(only_a.values())} only_duckdb={sum(only_b.values())}")
        for r in list(only_a)[:limit]:
            problems.append(f"  spark only:  {r}")
        for r in list(only_b)[:limit]:
            problems.append(f"  duckdb only: {r}")
    return problems
