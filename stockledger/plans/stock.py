"""Stock jobs: balances, store reorder analysis and headline counts.

Every function takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators import audit, ledger, periods, reorder
from stockledger.schema import STORE_ID
from stockledger.sources.tables import Tables


def balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance of every item at every location the ledger touched."""
    return ledger.balances(Tables(spark, tables_dir).movements)


def stock_at_date(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Balance of every item and location at the end of a calendar day, for
    month-end inventory counts. By default the day is the last one of the month
    before the newest movement, so the result depends on the data alone."""
    import datetime as dt

    from pyspark.sql import functions as F

    movements = Tables(spark, tables_dir).movements
    if as_of is None:
        newest = movements.agg(F.max("created_at")).first()[0]
        if newest is None:  # no movement has a time, so none counts on any day
            return ledger.balances_at_date(movements, dt.date(1970, 1, 1)).limit(0)
        as_of = newest.date().replace(day=1) - dt.timedelta(days=1)
    return ledger.balances_at_date(movements, as_of)


def stale_stock(spark: SparkSession, tables_dir: str, min_days: int = 180) -> DataFrame:
    """Stock sitting unmoved at apartments for at least ``min_days`` days."""
    t = Tables(spark, tables_dir)
    return ledger.stale_stock(t.movements, t.locations, min_days)


def total_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall stock of every catalog item, inactive included."""
    t = Tables(spark, tables_dir)
    return ledger.total_balances(t.stock_items, t.movements)


def location_stock(spark: SparkSession, tables_dir: str, location_ids: list[int] | None = None) -> DataFrame:
    """Stock list of every location (or of ``location_ids``)."""
    t = Tables(spark, tables_dir)
    return ledger.location_stock(t.movements, t.stock_items, t.categories, location_ids)


def stock_sections(spark: SparkSession, tables_dir: str, location_ids: list[int] | None = None) -> DataFrame:
    """Where each upper-cased category section starts in the location stock lists."""
    return ledger.stock_sections(location_stock(spark, tables_dir, location_ids))


def negative_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item and location pairs below zero, largest shortfall first."""
    t = Tables(spark, tables_dir)
    return ledger.negative_balances(t.movements, t.stock_items, t.locations)


def running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance after each movement at each place it touches, with overdrafts."""
    return ledger.running_balance(Tables(spark, tables_dir).movements)


def critical_items(spark: SparkSession, tables_dir: str, k: int | None = 10, store_id: int = STORE_ID) -> DataFrame:
    """The k most urgent reorders at the central store."""
    t = Tables(spark, tables_dir)
    return reorder.critical_items(t.stock_items, t.movements, k, store_id)


def critical_count(spark: SparkSession, tables_dir: str, store_id: int = STORE_ID) -> DataFrame:
    """Number of active items at or below their minimum at the store."""
    t = Tables(spark, tables_dir)
    return reorder.critical_count(t.stock_items, t.movements, store_id)


def catalog_kpis(spark: SparkSession, tables_dir: str, store_id: int = STORE_ID) -> DataFrame:
    """All items, active items and the critical count."""
    t = Tables(spark, tables_dir)
    return reorder.catalog_kpis(t.stock_items, t.movements, store_id)


def dashboard_kpis(spark: SparkSession, tables_dir: str, store_id: int = STORE_ID) -> DataFrame:
    """Active items, active apartments, critical count and movements recorded."""
    t = Tables(spark, tables_dir)
    return reorder.dashboard_kpis(t.stock_items, t.locations, t.movements, store_id)


def stranded_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock of deactivated or unknown items, or at deactivated or unknown locations."""
    t = Tables(spark, tables_dir)
    return audit.stranded_stock(t.movements, t.stock_items, t.locations)


def monthly_stock_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening and closing balance and what moved, by item, location and month."""
    return periods.monthly_stock_report(Tables(spark, tables_dir).movements)


def restock_plan(spark: SparkSession, tables_dir: str, store_id: int = STORE_ID) -> DataFrame:
    """What to fetch from deactivated apartments and what to buy to reach every minimum."""
    t = Tables(spark, tables_dir)
    return reorder.restock_plan(t.stock_items, t.locations, t.movements, store_id)
