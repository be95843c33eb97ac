"""History and report jobs over the tables in ``tables_dir``.

Each takes an optional ``HistoryFilter`` (kind, item, location at either end,
calendar period); without one the whole ledger is used, with no row cap.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators import audit, corrections, history, periods, reports
from stockledger.operators.history import NO_FILTER, HistoryFilter
from stockledger.sources.tables import Tables


def filter_movements(spark: SparkSession, tables_dir: str, flt: HistoryFilter = NO_FILTER) -> DataFrame:
    """Distinct movements passing the filter."""
    return history.filter_movements(Tables(spark, tables_dir).movements, flt)


def enrich_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movement with item, source and destination names."""
    t = Tables(spark, tables_dir)
    return history.enrich_movements(t.movements, t.stock_items, t.locations)


def page_movements(spark: SparkSession, tables_dir: str, flt: HistoryFilter = NO_FILTER, offset: int = 0,
                   limit: int = 10) -> DataFrame:
    """One page of the filtered history, newest first."""
    return history.page_movements(Tables(spark, tables_dir).movements, flt, offset, limit)


def recent_movements(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The newest movements for the dashboard."""
    t = Tables(spark, tables_dir)
    return history.recent_movements(t.movements, t.stock_items, k)


def item_activity(spark: SparkSession, tables_dir: str, flt: HistoryFilter = NO_FILTER) -> DataFrame:
    """Movements per item."""
    return reports.item_activity(Tables(spark, tables_dir).movements, flt)


def loss_report(spark: SparkSession, tables_dir: str, flt: HistoryFilter = NO_FILTER) -> DataFrame:
    """Losses per item, largest first."""
    t = Tables(spark, tables_dir)
    return reports.loss_report(t.movements, t.stock_items, flt)


def location_turnover(spark: SparkSession, tables_dir: str, flt: HistoryFilter = NO_FILTER) -> DataFrame:
    """Movement ends per location."""
    return reports.location_turnover(Tables(spark, tables_dir).movements, flt)


def type_share(spark: SparkSession, tables_dir: str, flt: HistoryFilter = NO_FILTER) -> DataFrame:
    """Share of movements per kind."""
    return reports.type_share(Tables(spark, tables_dir).movements, flt)


def period_summary(spark: SparkSession, tables_dir: str, flt: HistoryFilter = NO_FILTER) -> DataFrame:
    """One-row summary of the filtered history."""
    t = Tables(spark, tables_dir)
    return reports.period_summary(t.movements, t.stock_items, t.locations, flt)


def report_alerts(spark: SparkSession, tables_dir: str, flt: HistoryFilter = NO_FILTER) -> DataFrame:
    """Loss, low-stock and busiest-location notes."""
    t = Tables(spark, tables_dir)
    return reports.report_alerts(t.movements, t.stock_items, t.locations, flt)


def top_moved_items(spark: SparkSession, tables_dir: str, flt: HistoryFilter = NO_FILTER, k: int = 5) -> DataFrame:
    """Most-moved items."""
    t = Tables(spark, tables_dir)
    return reports.top_moved_items(t.movements, t.stock_items, flt, k)


def top_lost_items(spark: SparkSession, tables_dir: str, flt: HistoryFilter = NO_FILTER, k: int = 5) -> DataFrame:
    """Most-lost items, honouring the kind filter."""
    t = Tables(spark, tables_dir)
    return reports.top_lost_items(t.movements, t.stock_items, flt, k)


def unusual_quantities(spark: SparkSession, tables_dir: str, factor: int | Decimal = 10) -> DataFrame:
    """Movements of many times the item's usual quantity."""
    return audit.unusual_quantities(Tables(spark, tables_dir).movements, factor)


def movement_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reversals of movements paired with the entries that replace them."""
    t = Tables(spark, tables_dir)
    return corrections.movement_corrections(t.ledger_corrections, t.movements)


def tenancy_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Losses in every apartment while it was occupied, vacant or inactive."""
    t = Tables(spark, tables_dir)
    return periods.tenancy_losses(t.locations, t.catalog_changes, t.movements)
