"""Catalog and apartment jobs over the tables in ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators import audit, catalog
from stockledger.schema import STORE_ID
from stockledger.sources.tables import Tables


def items_with_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item with its current category name and display label."""
    t = Tables(spark, tables_dir)
    return catalog.items_with_category(t.stock_items, t.categories)


def search_items(spark: SparkSession, tables_dir: str, term: str | None = None,
                 category: str | None = None) -> DataFrame:
    """Active items matching a term in their name or category name."""
    t = Tables(spark, tables_dir)
    return catalog.search_items(t.stock_items, t.categories, term, category)


def page_items(spark: SparkSession, tables_dir: str, term: str | None = None, category: str | None = None,
               offset: int = 0, limit: int = 12) -> DataFrame:
    """One page of the item search in name order."""
    t = Tables(spark, tables_dir)
    return catalog.page_items(t.stock_items, t.categories, term, category, offset, limit)


def item_stock_status(spark: SparkSession, tables_dir: str, term: str | None = None, category: str | None = None,
                      status: str = "all", store_id: int = STORE_ID) -> DataFrame:
    """Search results with store balance and reorder status."""
    t = Tables(spark, tables_dir)
    return catalog.item_stock_status(t.stock_items, t.categories, t.movements, term, category, status, store_id)


def item_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Used and never-moved items."""
    t = Tables(spark, tables_dir)
    return catalog.item_usage(t.stock_items, t.movements)


def list_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories in name order."""
    return catalog.list_categories(Tables(spark, tables_dir).categories)


def filter_apartments(spark: SparkSession, tables_dir: str, term: str | None = None, mode: str = "all") -> DataFrame:
    """Apartments by name search and status mode."""
    return catalog.filter_apartments(Tables(spark, tables_dir).locations, term, mode)


def apartment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display status of every location."""
    return catalog.apartment_status(Tables(spark, tables_dir).locations)


def natural_sort_apartments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apartments in natural name order."""
    return catalog.natural_sort_apartments(Tables(spark, tables_dir).locations)


def eligible_locations(spark: SparkSession, tables_dir: str, source_id: int | None = None) -> DataFrame:
    """Locations usable as an end of a new movement."""
    return catalog.eligible_locations(Tables(spark, tables_dir).locations, source_id)


def apartments_screen(spark: SparkSession, tables_dir: str, term: str | None = None, mode: str = "all") -> DataFrame:
    """The apartments screen list."""
    return catalog.apartments_screen(Tables(spark, tables_dir).locations, term, mode)


def apartment_overview(spark: SparkSession, tables_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Every apartment with its stock, losses, last movement and rank by movements."""
    t = Tables(spark, tables_dir)
    return audit.apartment_overview(t.locations, t.movements, t.stock_items, start_date, end_date)


def portuguese_name_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, categories and locations in alphabetical order."""
    t = Tables(spark, tables_dir)
    return catalog.portuguese_name_order(stock_items=t.stock_items, categories=t.categories, locations=t.locations)
