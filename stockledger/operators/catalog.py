"""Catalog and location lookups: categories, search, paging, status, pick lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions.ordering import natural_sort_key
from stockledger.operators.ledger import current_category, distinct_movements, location_balance
from stockledger.operators.positions import checkpointed, per_key_position, take_ranked, with_position
from stockledger.schema import (APARTAMENTO, BALANCE, DISPONIVEL, INATIVO, LABEL_GENERAL, OCUPADO,
                                STORE_ID)


def _is_true(c: str) -> F.Column:
    return F.col(c) == F.lit(True)


def items_with_category(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Every item with its category's current name, and a label that falls back to
    'Geral' when the item has no category or its id matches none."""
    return current_category(items, categories).select(
        "id", "nome", "category_id", "category_name",
        F.coalesce("category_name", F.lit(LABEL_GENERAL)).alias("category_label"),
        "quantidade_minima", "ativo",
    )


def search_pattern(term: str) -> str:
    """A LIKE pattern for texts that contain ``term``, in which '%' stands for any text, '_'
    for one character, and a backslash makes the next character literal. LIKE itself
    refuses a backslash before any other character than these three."""
    marks, literal = [], False
    for ch in term:
        if ch == "\\" and not literal:
            literal = True
            continue
        marks.append("\\" + ch if literal and ch in "%_\\" else ch)
        literal = False
    return "%" + "".join(marks) + ("\\\\" if literal else "") + "%"


def _search(items: DataFrame, categories: DataFrame, term: str | None, category: str | None,
            wildcards: bool = False) -> DataFrame:
    rows = current_category(items.where(_is_true("ativo")).drop("categoria"), categories)
    if term is not None and term != "":
        if wildcards:
            pattern = F.lower(F.lit(search_pattern(term)))
            name_hit, cat_hit = F.like(F.lower("nome"), pattern), F.like(F.lower("category_name"), pattern)
        else:
            t = F.lower(F.lit(term))
            name_hit, cat_hit = F.lower("nome").contains(t), F.lower("category_name").contains(t)
        rows = rows.where(F.coalesce(name_hit, F.lit(False)) | F.coalesce(cat_hit, F.lit(False)))
    if category is not None:
        rows = rows.where(F.col("category_name") == F.lit(category))
    return rows.withColumnRenamed("category_name", "categoria")


def search_items(items: DataFrame, categories: DataFrame, term: str | None = None,
                 category: str | None = None, wildcards: bool = False) -> DataFrame:
    """Active items whose name or current category name contains ``term`` (a literal
    substring, case ignored, accents kept; with ``wildcards`` a LIKE pattern),
    optionally within one category name."""
    return _search(items, categories, term, category, wildcards).select("id", "nome", "categoria")


def page_items(items: DataFrame, categories: DataFrame, term: str | None = None, category: str | None = None,
               offset: int = 0, limit: int = 12) -> DataFrame:
    """One page of the search, by name then id."""
    rows = _search(items, categories, term, category)
    page = take_ranked(rows, [F.col("nome").asc(), F.col("id").asc()], limit, "position", offset, "bigint")
    return page.select("position", "id", "nome", "categoria")


def item_stock_status(items: DataFrame, categories: DataFrame, movements: DataFrame, term: str | None = None,
                      category: str | None = None, status: str = "all", store_id: int = STORE_ID,
                      offset: int = 0, limit: int | None = None) -> DataFrame:
    """Search results with the store balance and 'REPOR' / 'OK'; the status filter
    applies to the whole result before it is numbered, so a page (``offset``,
    ``limit``) is never short because of the filter."""
    rows = _search(items, categories, term, category)
    rows = _with_status(rows, movements, status, store_id)
    order = [F.col("nome").asc(), F.col("id").asc()]
    if limit is None:
        ranked = with_position(rows, order)
    else:
        ranked = take_ranked(rows, order, limit, "position", offset, "bigint")
    return ranked.select("position", "id", "nome", "store_balance", "quantidade_minima", "status")


def _with_status(rows: DataFrame, movements: DataFrame, status: str, store_id: int) -> DataFrame:
    """Items with ``store_balance`` and reorder ``status``, of which 'below' and 'above' keep one."""
    store = location_balance(movements, store_id).withColumnRenamed("item_id", "id")
    rows = rows.join(store, "id", "left").withColumn(
        "store_balance", F.coalesce("balance", F.lit(0).cast(BALANCE))
    )
    minimum = F.col("quantidade_minima")
    rows = rows.withColumn(
        "status",
        F.when(minimum.isNull(), F.lit(None).cast("string"))
        .when(F.col("store_balance") <= minimum, F.lit("REPOR"))
        .otherwise(F.lit("OK")),
    )
    if status == "below":
        return rows.where(F.col("status") == "REPOR")
    if status == "above":
        return rows.where(F.col("status") == "OK")
    if status != "all":
        raise ValueError(f"unknown status filter {status!r}")
    return rows


def items_screen(items: DataFrame, categories: DataFrame, movements: DataFrame, term: str | None = None,
                 category: str | None = None, status: str | None = None, offset: int = 0, limit: int | None = None,
                 store_id: int = STORE_ID) -> DataFrame:
    """One page of the items screen: search (with ``search_pattern``'s wildcards), category and
    reorder status narrow the whole catalog before it is paged. ``matches`` is the number of
    all items found. A page has 12 items, or 50 with a status.

    What was found is saved once, so that the page and the count come from one pass over
    the ledger."""
    rows = _with_status(_search(items, categories, term, category, wildcards=True), movements, status or "all", store_id)
    found = checkpointed(rows.select("id", "nome", F.coalesce("categoria", F.lit(LABEL_GENERAL)).alias("categoria"),
                                     "store_balance", "quantidade_minima", "status"))
    page = take_ranked(found, [F.col("nome").asc(), F.col("id").asc()], limit or (50 if status else 12), "position", offset, "bigint")
    return page.select("position", "id", "nome", "categoria", "store_balance", "quantidade_minima", "status",
                       F.lit(found.count()).cast("bigint").alias("matches"))


def item_usage(items: DataFrame, movements: DataFrame) -> DataFrame:
    """Whether each catalog item occurs in the ledger, and in how many movements."""
    counts = distinct_movements(movements, ["id", "item_id"]).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("movement_count")
    )
    return (
        items.select("id")
        .join(counts.withColumnRenamed("item_id", "id"), "id", "left")
        .select("id", F.col("movement_count").isNotNull().alias("used"),
                F.coalesce("movement_count", F.lit(0)).cast("bigint").alias("movement_count"))
    )


def list_categories(categories: DataFrame) -> DataFrame:
    """All categories by name then id."""
    return with_position(categories.select("id", "nome"), [F.col("nome").asc(), F.col("id").asc()]).select("position", "id", "nome")


def portuguese_name_order(**tables: DataFrame) -> DataFrame:
    """The names of several tables (table name = rows with ``id`` and ``nome``), each numbered in
    Portuguese alphabetical order: base letters decide, then accents, then lower before upper
    case. Equal names go by id.

    Portuguese follows Unicode's root collation, by which Spark can also split the rows into
    ranges, so no table is sorted in one task."""
    rows = reduce(DataFrame.unionByName, [t.select(F.lit(name).alias("table_name"), "id", "nome") for name, t in tables.items()])
    order = [F.col("table_name").asc(), F.collate("nome", "UNICODE").asc(), F.col("id").asc()]
    return per_key_position(rows, "table_name", order).select("table_name", "position", "id", "nome")


def _apartments(locations: DataFrame, term: str | None, mode: str) -> DataFrame:
    rows = locations.where(F.col("tipo") == F.lit(APARTAMENTO))
    if term is not None and term != "":
        rows = rows.where(F.lower("nome").contains(F.lower(F.lit(term))))
    active = _is_true("ativo")
    if mode == "occupied":
        rows = rows.where(active & (F.col("status_ocupacao") == F.lit(OCUPADO)))
    elif mode == "vacant":
        rows = rows.where(active & (F.col("status_ocupacao") == F.lit(DISPONIVEL)))
    elif mode == "inactive":
        rows = rows.where(~F.coalesce(F.col("ativo"), F.lit(False)))
    elif mode != "all":
        raise ValueError(f"unknown mode {mode!r}")
    return rows


def filter_apartments(locations: DataFrame, term: str | None = None, mode: str = "all") -> DataFrame:
    """Apartments whose name contains ``term`` literally (case ignored) in one of the
    modes all, occupied, vacant, inactive."""
    return _apartments(locations, term, mode).select("id", "nome", "status_ocupacao", "ativo")


def status_label() -> F.Column:
    return F.when(F.coalesce(F.col("ativo"), F.lit(False)), F.col("status_ocupacao")).otherwise(F.lit(INATIVO))


def apartment_status(locations: DataFrame) -> DataFrame:
    """'INATIVO' for an inactive location, else its stored occupancy."""
    return locations.select("id", status_label().alias("status"))


def natural_sort_apartments(locations: DataFrame) -> DataFrame:
    """Apartments numbered in natural name order (numbers by value), ties by id."""
    rows = locations.where(F.col("tipo") == F.lit(APARTAMENTO)).withColumn("_key", natural_sort_key(F.col("nome")))
    return with_position(rows, [F.col("_key").asc(), F.col("id").asc()]).select("position", "id", "nome")


def eligible_locations(locations: DataFrame, source_id: int | None = None) -> DataFrame:
    """Active locations that may be an end of a new movement (the source excluded)."""
    rows = locations.where(_is_true("ativo"))
    if source_id is not None:
        rows = rows.where(F.col("id") != F.lit(source_id))
    return rows.select("id", "nome")


def apartments_screen(locations: DataFrame, term: str | None = None, mode: str = "all") -> DataFrame:
    """The apartments list: filtered, labelled, and numbered in natural name order."""
    rows = _apartments(locations, term, mode).withColumn("_key", natural_sort_key(F.col("nome")))
    ranked = with_position(rows, [F.col("_key").asc(), F.col("id").asc()])
    return ranked.select("position", "id", "nome", status_label().alias("status"))
