"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["categories", "stock_items", "locations", "movements", "movement_requests", "catalog_changes",
          "legacy_items", "legacy_movements", "ledger_corrections"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return "|".join(str(_norm(x)) for x in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, n: int = 5):
    return list((a - b).items())[:n], list((b - a).items())[:n]
