"""Balances derived from the ledger.

A balance is never stored: for an item at a location it is the quantity moved to
the location minus the quantity moved from it, over the whole ledger; the kind of
movement plays no part. A null or 0 end means outside. The ledger may carry
redelivered copies of a movement (identical rows with the same id); every
operator here counts a movement id once.

Plan shape: project the few columns a balance needs, filter on the movement ends
while they are still columns (so the filter reaches the Parquet scan), drop copies
by id (one shuffle on the narrow projection), expand each movement into signed
legs, and sum with partial aggregation before the shuffle on the balance key, so
a hot item or the store costs one partial row per task, not one row per movement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions.dates import period_predicate
from stockledger.functions.ledger import is_place, leg_structs
from stockledger.operators.names import item_name, location_name
from stockledger.operators.positions import per_key_position, running_total, with_position
from stockledger.schema import APARTAMENTO, BALANCE, QTY, STORE_ID

LEG_COLUMNS = ["id", "item_id", "origem_id", "destino_id", "quantidade"]


def distinct_movements(movements: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per movement id. Copies are identical, so any projection or row filter
    may be applied before this step without changing the result. On a projection
    the rows are deduplicated whole (a keys-only aggregate, cheaper than carrying
    first values); the full row is deduplicated by id."""
    if columns is None:
        return movements.dropDuplicates(["id"])
    return movements.select(*columns).distinct()


def touches(location_ids: list[int]) -> Column:
    return F.col("origem_id").isin(location_ids) | F.col("destino_id").isin(location_ids)


def movement_legs(movements: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Signed legs (item_id, location_id, delta, is_source) of distinct movements; ends
    outside are dropped. A self-move yields +q and -q at the same place."""
    return movements.select(F.inline(leg_structs(extra=extra))).where(is_place(F.col("location_id")))


def balances(movements: DataFrame, location_ids: list[int] | None = None) -> DataFrame:
    """(item_id, location_id, balance) for every pair the ledger ever touched.

    With ``location_ids`` only those locations are computed, and the filter on either
    end is applied before the legs are made so that it reaches the scan."""
    m = movements
    if location_ids is not None:
        m = m.where(touches(list(location_ids)))
    legs = movement_legs(distinct_movements(m, LEG_COLUMNS))
    if location_ids is not None:
        legs = legs.where(F.col("location_id").isin(list(location_ids)))
    return legs.groupBy("item_id", "location_id").agg(F.sum("delta").cast(BALANCE).alias("balance"))


def balances_at_date(movements: DataFrame, as_of) -> DataFrame:
    """(item_id, location_id, balance) as it stood at the end of calendar day
    ``as_of``: only movements created before the next midnight count. Movements
    without a time cannot be placed in the history and are left out."""
    return balances(movements.where(period_predicate(F.col("created_at"), None, as_of)))


def stale_stock(movements: DataFrame, locations: DataFrame, min_days: int = 180, as_of=None) -> DataFrame:
    """Positive balances held at apartments whose last movement at that place is at
    least ``min_days`` days old on ``as_of`` (default: the newest movement time in
    the ledger, so the result depends on the data alone). Pairs whose movements all
    lack a time are listed with a null age. For checks before a new tenancy.

    One pass over the legs gives balance and last movement time per pair (partial
    aggregates); apartments are kept by a semi-join."""
    legs = movement_legs(distinct_movements(movements, LEG_COLUMNS + ["created_at"]), extra=["created_at"])
    per_pair = legs.groupBy("item_id", "location_id").agg(
        F.sum("delta").cast(BALANCE).alias("balance"), F.max("created_at").alias("last_moved_at"))
    apartments = locations.where(F.col("tipo") == F.lit(APARTAMENTO)).select(F.col("id").alias("location_id"))
    held = per_pair.where(F.col("balance") > 0).join(apartments, "location_id", "left_semi")
    if as_of is None:
        as_of = movements.agg(F.max("created_at")).first()[0]
    age = F.datediff(F.lit(as_of).cast("date"), F.col("last_moved_at").cast("date"))
    return held.withColumn("days_idle", age).where(F.col("days_idle").isNull() | (F.col("days_idle") >= min_days)) \
        .select("location_id", "item_id", "balance", "last_moved_at", "days_idle")


def location_balance(movements: DataFrame, location_id: int = STORE_ID) -> DataFrame:
    """(item_id, balance) at one location, e.g. the central store. Conditional sums
    over the movements that touch it; no legs are materialised."""
    loc = F.lit(location_id)
    m = distinct_movements(movements.where(touches([location_id])), LEG_COLUMNS)
    into = F.coalesce(F.col("destino_id") == loc, F.lit(False))
    out = F.coalesce(F.col("origem_id") == loc, F.lit(False))
    delta = (
        F.when(into & out, F.lit(0).cast(QTY))
        .when(into, F.col("quantidade"))
        .otherwise(-F.col("quantidade"))
    )
    return m.groupBy("item_id").agg(F.sum(delta).cast(BALANCE).alias("balance"))


def item_totals(movements: DataFrame) -> DataFrame:
    """(item_id, total): quantity entering any location minus quantity leaving any
    location. Transfers cancel; purchases add; losses subtract."""
    m = distinct_movements(movements, LEG_COLUMNS)
    d, o = is_place(F.col("destino_id")), is_place(F.col("origem_id"))
    delta = (
        F.when(d & o, F.lit(0).cast(QTY))
        .when(d, F.col("quantidade"))
        .when(o, -F.col("quantidade"))
        .otherwise(F.lit(0).cast(QTY))
    )
    return m.groupBy("item_id").agg(F.sum(delta).cast(BALANCE).alias("total"))


def total_balances(items: DataFrame, movements: DataFrame) -> DataFrame:
    """Overall stock of every catalog item, inactive included; 0 if never moved."""
    totals = item_totals(movements)
    return (
        items.select(F.col("id").alias("item_id"))
        .join(totals, "item_id", "left")
        .select("item_id", F.coalesce("total", F.lit(0).cast(BALANCE)).alias("total"))
    )


def movement_deltas(movements: DataFrame) -> DataFrame:
    """One row per distinct movement and distinct place end: the net quantity the
    movement brings there (a self-move gives a single row with delta 0)."""
    m = distinct_movements(movements, LEG_COLUMNS + ["created_at"])
    o, d, q = F.col("origem_id"), F.col("destino_id"), F.col("quantidade")

    def leg(loc: Column, delta: Column) -> Column:
        return F.struct(
            F.col("id").alias("movement_id"), F.col("item_id").alias("item_id"), loc.alias("location_id"),
            delta.cast(QTY).alias("delta"), F.col("created_at").alias("created_at"),
        )

    self_move = is_place(o) & is_place(d) & (o == d)
    arr = F.when(self_move, F.array(leg(d, F.lit(0)))).otherwise(F.array(leg(d, q), leg(o, -q)))
    return m.select(F.inline(arr)).where(is_place(F.col("location_id")))


def running_balance(movements: DataFrame) -> DataFrame:
    """Balance after each movement at each place it touches, in (created_at nulls
    first, id) order, and whether a movement left its source below zero. The store
    and a hot item make a few (item, location) pairs very long, so the running sum
    is the skew-safe ``running_total``, not a window per pair."""
    deltas = movement_deltas(movements)
    order = [F.col("created_at").asc_nulls_first(), F.col("movement_id").asc()]
    out = running_total(deltas, ["item_id", "location_id"], order, "delta", "balance_after")
    return out.select(
        "movement_id", "item_id", "location_id", "delta", F.col("balance_after").cast(BALANCE).alias("balance_after"),
        ((F.col("delta") < 0) & (F.col("balance_after") < 0)).alias("overdraft"),
    )


def current_category(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Items with ``category_name``: the name of the category their id points to
    (null when the id is null or unmatched); the stored text is not used. The
    categories table is a short pick list, so the join is planned as a broadcast
    when Spark's size estimate allows it and as a shuffle join otherwise."""
    cats = categories.select(F.col("id").alias("_cid"), F.col("nome").alias("category_name"))
    return items.join(cats, items["category_id"] == cats["_cid"], "left").drop("_cid")


def location_stock(movements: DataFrame, items: DataFrame, categories: DataFrame,
                   location_ids: list[int] | None = None) -> DataFrame:
    """Active items with a positive balance per location, with their current category
    name, numbered per location by category (nulls last), name and id.

    The store holds most items, so the per-location numbering is done without a
    window per location: rows are numbered in one global (location, category,
    name, id) order through range partitions, and each location's first number is
    subtracted."""
    bal = balances(movements, location_ids).where(F.col("balance") > 0)
    active = current_category(items.where(F.col("ativo") == F.lit(True)), categories).select(
        F.col("id").alias("item_id"), "nome", F.col("category_name").alias("categoria")
    )
    rows = bal.join(active, "item_id")
    order = [F.col("location_id").asc(), F.col("categoria").asc_nulls_last(), F.col("nome").asc(), F.col("item_id").asc()]
    return per_key_position(rows, "location_id", order).select(
        "location_id", "position", "item_id", "nome", "categoria", "balance"
    )


def stock_sections(stock: DataFrame) -> DataFrame:
    """Mark where a new upper-cased category section starts in each location's list.
    The previous row is found by an equi-join on (location, position - 1), which a
    hot location cannot skew the way a window per location would."""
    s = stock.select("location_id", "position", "item_id",
                     F.coalesce(F.upper("categoria"), F.lit("GERAL")).alias("section"))
    prev = s.select("location_id", (F.col("position") + 1).alias("position"), F.col("section").alias("_prev"))
    return s.join(prev, ["location_id", "position"], "left").select(
        "location_id", "position", "item_id", "section",
        (F.col("_prev").isNull() | (F.col("_prev") != F.col("section"))).alias("section_start"),
    )


def negative_balances(movements: DataFrame, items: DataFrame, locations: DataFrame) -> DataFrame:
    """Pairs whose balance is below zero, with names, largest shortfall first."""
    neg = balances(movements).where(F.col("balance") < 0)
    named = location_name(item_name(neg, items, "item_id", "item_name"), locations, "location_id", "location_name")
    ranked = with_position(named, [F.col("balance").asc(), F.col("item_id").asc(), F.col("location_id").asc()], "rank")
    return ranked.select("rank", "item_id", "item_name", "location_id", "location_name", "balance")
