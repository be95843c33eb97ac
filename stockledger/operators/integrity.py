"""Audit of the constraints of the relational schema the tables come from.

Files enforce no keys, so the primary keys, unique names, required columns and
foreign keys become a table of violations (rule, table_name, row_id,
column_name, value). Identical redelivered movement rows are not violations, and
a repeated movement reports each violation once. Every rule is an aggregate or
an anti-join; no pairs of rows are ever formed. The ledger's references and required
values are checked together: first the distinct keys that no table has, then the
movements that hold one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions.ledger import is_place
from stockledger.operators.positions import checkpointed

#: Up to so many distinct faulty keys (about 50 MB) are sent to every executor.
BROADCAST_KEYS = 1_000_000


def _rows(df: DataFrame, rule: str, table: str, column: str, value) -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                     F.lit(column).alias("column_name"), value.cast("string").alias("value"))


def row_fingerprint(df: DataFrame) -> F.Column:
    """128 bits summarising a whole row: two independent 64-bit hashes over every
    column and its null marker (so (1, null) and (null, 1) differ). Comparing
    fingerprints instead of rows keeps the shuffle to (id, fingerprint)."""
    parts = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit("salt"), *parts).alias("h2"))


def _duplicate_ids(df: DataFrame, table: str) -> DataFrame:
    groups = df.select("id", row_fingerprint(df).alias("_fp")).groupBy("id").agg(
        F.count_distinct("_fp").alias("_variants"))
    return _rows(groups.where(F.col("_variants") > 1), "duplicate_id", table, "id", F.col("id"))


def _duplicate_names(df: DataFrame, table: str) -> DataFrame:
    ids = df.where(F.col("nome").isNotNull()).select("id", "nome").distinct()
    shared = ids.groupBy("nome").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("nome")
    return _rows(ids.join(shared, "nome"), "duplicate_name", table, "nome", F.col("nome"))


def _nulls(df: DataFrame, table: str, columns: list[str]) -> list[DataFrame]:
    return [_rows(df.where(F.col(c).isNull()).select("id").distinct(), "null_required", table, c, F.lit(None))
            for c in columns]


def _orphan_categories(items: DataFrame, categories: DataFrame) -> DataFrame:
    keys = categories.select(F.col("id").alias("category_id")).distinct()
    missing = items.select("id", "category_id").where(F.col("category_id").isNotNull()).distinct().join(
        keys, "category_id", "left_anti")
    return _rows(missing, "orphan_category", "stock_items", "category_id", F.col("category_id"))


def movement_faults(movements: DataFrame, items: DataFrame, locations: DataFrame,
                     broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """Missing required values and references that match no id. A movement end that is null
    or 0 means outside and is not a reference. A missing value is looked up as a key of the
    table ``none``, which has no rows, so that one pass finds both kinds of fault."""
    def check(rule: str, column: str, table: str, key: F.Column) -> F.Column:
        return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                        F.lit(table).alias("parent"), key.cast("bigint").alias("key"))

    place = lambda c: F.when(is_place(F.col(c)), F.col(c))
    checks = F.array(
        *[check("null_required", c, "none", F.when(F.col(c).isNull(), 0)) for c in ("item_id", "quantidade", "tipo")],
        check("orphan_item", "item_id", "items", F.col("item_id")),
        check("orphan_source", "origem_id", "locations", place("origem_id")),
        check("orphan_destination", "destino_id", "locations", place("destino_id")))
    checked = movements.select("id", F.inline(F.filter(checks, lambda c: c["key"].isNotNull())))
    known = items.select(F.lit("items").alias("parent"), F.col("id").alias("key")).unionByName(
        locations.select(F.lit("locations").alias("parent"), F.col("id").alias("key")))
    missing = checkpointed(checked.select("parent", "key").distinct().join(known, ["parent", "key"], "left_anti"))
    few = missing.count() <= broadcast_keys
    faults = checked.join(F.broadcast(missing) if few else missing, ["parent", "key"])
    return faults.select(
        "rule", F.lit("movements").alias("table_name"), F.col("id").alias("row_id"), "column_name",
        F.when(F.col("parent") != "none", F.col("key")).cast("string").alias("value")).distinct()


def integrity_violations(categories: DataFrame, items: DataFrame, locations: DataFrame,
                         movements: DataFrame) -> DataFrame:
    """Every broken key, name, required value and reference, one row per violation."""
    parts = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit("salt"), *parts).alias("h2"))


def _duplicate_ids(df: DataFrame, table: str) -> DataFrame:
    groups = df.select("id", row_fingerprint(df).alias("_fp")).groupBy("id").agg(
        F.count_distinct("_fp").alias("_variants"))
    return _rows(groups.where(F.col("_variants") > 1), "duplicate_id", table, "id", F.col("id"))


def _duplicate_names(df: DataFrame, table: str) -> DataFrame:
    ids = df.where(F.col("nome").isNotNull()).select("id", "nome").distinct()
    shared = ids.groupBy("nome").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("nome")
    return _rows(ids.join(shared, "nome"), "duplicate_name", table, "nome", F.col("nome"))


def _nulls(df: DataFrame, table: str, columns: list[str]) -> list[DataFrame]:
    return [_rows(df.where(F.col(c).isNull()).select("id").distinct(), "null_required", table, c, F.lit(None))
            for c in columns]


def _orphan_categories(items: DataFrame, categories: DataFrame) -> DataFrame:
    keys = categories.select(F.col("id").alias("category_id")).distinct()
    missing = items.select("id", "category_id").where(F.col("category_id").isNotNull()).distinct().join(
        keys, "category_id", "left_anti")
    return _rows(missing, "orphan_category", "stock_items", "category_id", F.col("category_id"))


def movement_faults(movements: DataFrame, items: DataFrame, locations: DataFrame,
                     broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """Missing required values and references that match no id. A movement end that is null
    or 0 means outside and is not a reference. A missing value is looked up as a key of the
    table ``none``, which has no rows, so that one pass finds both kinds of fault."""
    def check(rule: str, column: str, table: str, key: F.Column) -> F.Column:
        return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                        F.lit(table).alias("parent"), key.cast("bigint").alias("key"))

    place = lambda c: F.when(is_place(F.col(c)), F.col(c))
    checks = F.array(
        *[check("null_required", c, "none", F.when(F.col(c).isNull(), 0)) for c in ("item_id", "quantidade", "tipo")],
        check("orphan_item", "item_id", "items", F.col("item_id")),
        check("orphan_source", "origem_id", "locations", place("origem_id")),
        check("orphan_destination", "destino_id", "locations", place("destino_id")))
    checked = movements.select("id", F.inline(F.filter(checks, lambda c: c["key"].isNotNull())))
    known = items.select(F.lit("items").alias("parent"), F.col("id").alias("key")).unionByName(
        locations.select(F.lit("locations").alias("parent"), F.col("id").alias("key")))
    missing = checkpointed(checked.select("parent", "key").distinct().join(known, ["parent", "key"], "left_anti"))
    few = missing.count() <= broadcast_keys
    faults = checked.join(F.broadcast(missing) if few else missing, ["parent", "key"])
    return faults.select(
        "rule", F.lit("movements").alias("table_name"), F.col("id").alias("row_id"), "column_name",
        F.when(F.col("parent") != "none", F.col("key")).cast("string").alias("value")).distinct()


def integrity_violations(categories: DataFrame, items: DataFrame, locations: DataFrame,
                         movements: DataFrame) -> DataFrame:
    """Every broken key, name, required value and reference, one row per violation."""
    # Every movement rule reads only (id, column) pairs made distinct, so copies
    # report once without deduplicating whole rows.
    moves = movements
    parts = [
        _duplicate_ids(categories, "categories"), _duplicate_ids(items, "stock_items"),
        _duplicate_ids(locations, "locations"), _duplicate_ids(movements, "movements"),
        _duplicate_names(categories, "categories"), _duplicate_names(items, "stock_items"),
        _duplicate_names(locations, "locations"),
        *_nulls(categories, "categories", ["nome"]), *_nulls(items, "stock_items", ["nome"]),
        *_nulls(locations, "locations", ["nome", "tipo"]),
        _orphan_categories(items, categories), movement_faults(movements, items, locations),
    ]
    return reduce(DataFrame.unionByName, parts)
