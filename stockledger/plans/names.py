"""Catalog name consolidation job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators import consolidate
from stockledger.sources.output import new_run_dir, write_table
from stockledger.sources.tables import Tables


def consolidate_item_names(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Map every item to the smallest id of its group of spelling variants, write
    that mapping and the ledger re-keyed to canonical ids; returns the mapping."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "consolidate_names")
    write_table(consolidate.consolidate_item_names(t.stock_items), f"{out}/canonical")
    canonical = spark.read.parquet(f"{out}/canonical")
    write_table(consolidate.rekey_ledger(t.movements, canonical), f"{out}/movements")
    return canonical
