"""Read the ledger tables from a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.schema import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table as Parquet with its declared schema (never inferred).

    Column pruning and filter pushdown reach the scan through Catalyst, so callers
    select and filter as early as they like.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, d).movements`` scans ``d/movements.parquet``.

    With ``ledger_table``, ``movements`` reads that catalog table instead, e.g. the
    id-bucketed ledger written by ``load_ledger``; dropping copies by id then needs
    no shuffle, because every id already sits in one bucket. ``added_movements`` names
    folders of rows that ``append_movements`` added; they are read with the ledger."""

    def __init__(self, spark: SparkSession, tables_dir: str, ledger_table: str | None = None,
                 added_movements: tuple[str, ...] = ()):
        self.spark = spark
        self.tables_dir = tables_dir
        self.ledger_table = ledger_table
        self.added_movements = added_movements

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name == "movements" and self.ledger_table:
            table = self.spark.table(self.ledger_table).select(*SCHEMAS[name].fieldNames())
        else:
            table = read_table(self.spark, self.tables_dir, name)
        if name == "movements" and self.added_movements:
            table = table.unionByName(self.spark.read.schema(SCHEMAS[name]).parquet(*self.added_movements))
        return table
