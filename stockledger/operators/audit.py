"""Lists for people who look after the ledger: stock left behind, requests and movements
that can't be right, and how apartments are doing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.dates import period_predicate
from stockledger.functions.ledger import is_place, leg_structs
from stockledger.operators.catalog import status_label
from stockledger.operators.ledger import LEG_COLUMNS, balances, distinct_movements
from stockledger.schema import APARTAMENTO, BALANCE, LABEL_UNKNOWN, PERDA


def _state(known: Column, active: Column) -> Column:
    return F.when(known.isNull(), "unknown").when(active == F.lit(True), "active").otherwise("inactive")


def stranded_stock(movements: DataFrame, items: DataFrame, locations: DataFrame) -> DataFrame:
    """Positive balances where the item or the location is inactive or unknown: stock to be
    fetched or written off."""
    held = balances(movements).where(F.col("balance") > 0)
    for side, table in (("item", items), ("location", locations)):
        own = table.select(F.col("id").alias(f"{side}_id"), F.col("id").alias("_known"), "nome", "ativo")
        held = held.join(own, f"{side}_id", "left").withColumns({
            f"{side}_state": _state(F.col("_known"), F.col("ativo")),
            f"{side}_name": F.when(F.col("_known").isNull(), F.lit(LABEL_UNKNOWN)).otherwise(F.col("nome")),
        }).drop("_known", "nome", "ativo")
    return held.where((F.col("item_state") != "active") | (F.col("location_state") != "active")).select(
        "item_id", "item_name", "item_state", "location_id", "location_name", "location_state", "balance")


def request_references(requests: DataFrame, items: DataFrame, locations: DataFrame) -> DataFrame:
    """Requests that name an unknown or inactive item or location, one row per column at fault.

    The ids at fault are found first, among the distinct ones, and only they are joined with
    the requests: the store and a common item, which most requests name, take no part."""
    columns = {"item_id": "item", "origem_id": "location", "destino_id": "location"}
    named = requests.select(F.inline(F.array(*[
        F.struct(F.col("request_id").alias("request_id"), F.lit(c).alias("column_name"), F.lit(table).alias("_table"),
                 F.col(c).alias("value")) for c, table in columns.items()]))).where(F.col("value").isNotNull())
    stored = _known_ids(items, locations)
    faults = (named.select("_table", "value").distinct().join(stored, ["_table", "value"], "left")
              .withColumn("problem", _state(F.col("_known"), F.col("ativo"))).where(F.col("problem") != "active"))
    return named.join(faults.select("_table", "value", "problem"), ["_table", "value"]).select(
        "request_id", "column_name", "value", "problem")


def _known_ids(items: DataFrame, locations: DataFrame) -> DataFrame:
    """The ids of both tables with their activity."""
    def ids(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.lit(name).alias("_table"), F.col("id").alias("value"), F.lit(True).alias("_known"), "ativo")

    return ids(items, "item").unionByName(ids(locations, "location"))


def unusual_quantities(movements: DataFrame, factor: int | Decimal = 10) -> DataFrame:
    """Movements of at least ``factor`` times the item's median quantity, the lower one of two.

    Movements are counted by item and quantity first. The median and the quantities that are
    too large follow from these counts, so an item with very many movements is no burden; a
    second look at the ledger lists the movements of those quantities."""
    m = distinct_movements(movements.where(F.col("quantidade") > 0), ["id", "item_id", "quantidade"])
    counts = m.groupBy("item_id", "quantidade").agg(F.count(F.lit(1)).alias("n"))
    item = Window.partitionBy("item_id")
    upto = item.orderBy("quantidade").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.when(2 * F.sum("n").over(upto) >= F.sum("n").over(item), F.col("quantidade"))
    usual = counts.withColumn("_middle", middle).withColumn("usual", F.min("_middle").over(item))
    large = usual.where(F.col("quantidade") >= F.lit(factor) * F.col("usual")).select("item_id", "quantidade", "usual")
    return m.join(large, ["item_id", "quantidade"]).select(F.col("id").alias("movement_id"), "item_id", "quantidade", "usual")


def apartment_overview(locations: DataFrame, movements: DataFrame, items: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Every apartment with its status, number of active items in stock and last movement, and
    for a period (default: always) how often it was an end of a movement, what was lost there,
    and its rank among apartments by movement ends, shared by equal ones.

    One pass over the ledger gives all figures by item and location, and these by location."""
    inside = period_predicate(F.col("created_at"), start_date, end_date)
    inside = F.lit(True) if inside is None else F.coalesce(inside, F.lit(False))
    m = distinct_movements(movements, LEG_COLUMNS + ["tipo", "created_at"])
    legs = m.select(F.inline(leg_structs(extra=["tipo", "created_at"]))).where(is_place(F.col("location_id")))
    lost = inside & F.col("is_source") & (F.col("tipo") == F.lit(PERDA))
    pairs = legs.groupBy("item_id", "location_id").agg(
        F.sum("delta").alias("balance"), F.max("created_at").alias("last"), F.count_if(inside).alias("touches"),
        F.sum(F.when(lost, -F.col("delta"))).alias("lost"))
    active = items.where(F.col("ativo") == F.lit(True)).select(F.col("id").alias("item_id"), F.lit(True).alias("_active"))
    by_location = pairs.join(active, "item_id", "left").groupBy("location_id").agg(
        F.count_if(F.col("_active") & (F.col("balance") > 0)).alias("items_in_stock"), F.max("last").alias("last_movement_at"),
        F.sum("touches").alias("touches"), F.sum("lost").alias("quantity_lost"))
    apartments = locations.where(F.col("tipo") == F.lit(APARTAMENTO)).select(
        F.col("id").alias("location_id"), "nome", status_label().alias("status"))
    rows = apartments.join(by_location, "location_id", "left").withColumns({
        "items_in_stock": F.coalesce("items_in_stock", F.lit(0)).cast("bigint"),
        "touches": F.coalesce("touches", F.lit(0)).cast("bigint"),
        "quantity_lost": F.coalesce("quantity_lost", F.lit(0)).cast(BALANCE)})
    # n different numbers of ends need about n * n / 2 ends, so this window stays short.
    busier = Window.orderBy(F.col("touches").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = rows.groupBy("touches").agg(F.count(F.lit(1)).alias("_n")).select(
        "touches", (1 + F.coalesce(F.sum("_n").over(busier), F.lit(0))).cast("bigint").alias("busy_rank"))
    return rows.join(ranks, "touches").select("location_id", "nome", "status", "items_in_stock", "last_movement_at", "touches",
                                              "quantity_lost", "busy_rank")
