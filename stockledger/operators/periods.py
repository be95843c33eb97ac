"""Stock accounts by calendar month, closing the books, and losses by tenancy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.ledger import is_place
from stockledger.operators.ledger import LEG_COLUMNS, balances, distinct_movements
from stockledger.operators.positions import per_key_position, running_total, with_position
from stockledger.operators.validation import toggle_occupancy
from stockledger.schema import AJUSTE, APARTAMENTO, BALANCE, INATIVO, MOVEMENTS, PERDA


def monthly_stock_report(movements: DataFrame) -> DataFrame:
    """Opening balance, what came in, went out and was lost, and closing balance of every
    item at every location, for each month in which it moved there.

    Single movements are summed by month first; only these sums, at most one per month,
    are put in order. Movements without a time count as before every month."""
    m = distinct_movements(movements, LEG_COLUMNS + ["tipo", "created_at"])
    q, none = F.col("quantidade"), F.lit(0).cast(MOVEMENTS["quantidade"].dataType)

    def leg(place: str, incoming, outgoing) -> F.Column:
        lost = F.when(F.col("tipo") == F.lit(PERDA), outgoing).otherwise(none)
        return F.struct("item_id", F.col(place).alias("location_id"), F.trunc("created_at", "month").alias("month"),
                        incoming.alias("incoming"), outgoing.alias("outgoing"), lost.alias("lost"))

    legs = m.select(F.inline(F.array(leg("destino_id", q, none), leg("origem_id", none, q)))).where(is_place(F.col("location_id")))
    months = legs.groupBy("item_id", "location_id", "month").agg(
        *[F.sum(c).cast(BALANCE).alias(c) for c in ("incoming", "outgoing", "lost")])
    before = Window.partitionBy("item_id", "location_id").orderBy(F.col("month").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("incoming") - F.col("outgoing")).over(before), F.lit(0)).cast(BALANCE)
    return months.withColumn("opening", opening).where(F.col("month").isNotNull()).select(
        "item_id", "location_id", "month", "opening", "incoming", "outgoing", "lost",
        (F.col("opening") + F.col("incoming") - F.col("outgoing")).cast(BALANCE).alias("closing"))


def last_year_end(movements: DataFrame) -> dt.date:
    """31 December of the year before that of the newest movement."""
    newest = movements.agg(F.max("created_at")).first()[0]
    return dt.date((newest or dt.datetime(1970, 1, 1)).year - 1, 12, 31)


def closed_on(day: dt.date) -> F.Column:
    """Whether a movement belongs to the books closed at the end of ``day``; those without a time do."""
    midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    return F.col("created_at").isNull() | (F.col("created_at") < F.lit(midnight).cast("timestamp_ntz"))


def opening_entries(movements: DataFrame, day: dt.date) -> DataFrame:
    """One movement per item and location that brings its balance at the end of ``day`` into
    new books. Ids follow the largest one of the ledger."""
    held = balances(movements.where(closed_on(day))).where(F.col("balance") != 0)
    largest = movements.agg(F.max("id")).first()[0] or 0
    at = F.lit(dt.datetime.combine(day, dt.time(23, 59, 59))).cast("timestamp_ntz")
    numbered = with_position(held, [F.col("item_id").asc(), F.col("location_id").asc()], "rank")
    there = F.col("balance") > 0
    return numbered.select(
        (F.lit(largest) + F.col("rank")).cast("bigint").alias("id"), "item_id",
        F.when(~there, F.col("location_id")).alias("origem_id"), F.when(there, F.col("location_id")).alias("destino_id"),
        F.abs("balance").cast(BALANCE).alias("quantidade"), F.lit(AJUSTE).alias("tipo"), F.lit("").alias("observacao"),
        at.alias("created_at"), at.alias("updated_at"))


def new_ledger(movements: DataFrame, day: dt.date) -> DataFrame:
    """The movements after ``day``, unchanged, and the opening entries."""
    later = distinct_movements(movements.where(~closed_on(day))).withColumn("quantidade", F.col("quantidade").cast(BALANCE))
    return later.unionByName(opening_entries(movements, day))


def differing_balances(old: DataFrame, new: DataFrame) -> DataFrame:
    """Items and locations whose balances over two ledgers aren't equal; none counts as 0."""
    both = balances(old).unionByName(balances(new).withColumn("balance", -F.col("balance")))
    return both.groupBy("item_id", "location_id").agg(F.sum("balance").alias("difference")).where(F.col("difference") != 0)


def apartment_periods(locations: DataFrame, changes: DataFrame) -> DataFrame:
    """(location_id, period_no, status, valid_from, valid_until): the times during which each
    apartment kept its occupancy, from its stored state and the toggles requested since.

    An activity toggle always applies, so whether an apartment is active follows from how
    many came before. An occupancy toggle applies only while it is active; after the first
    one the occupancy just alternates. Both counts are skew-safe running sums, as one
    apartment may be toggled any number of times."""
    apartments = locations.where(F.col("tipo") == F.lit(APARTAMENTO)).select(
        F.col("id").alias("location_id"), F.coalesce("ativo", F.lit(False)).alias("_active"), F.col("status_ocupacao").alias("_status"))
    toggles = changes.where((F.col("entity") == "location") & F.col("action").isin("toggle_active", "toggle_status")).select(
        "location_id", "requested_at", "change_id", (F.col("action") == "toggle_active").cast("int").alias("_switch"))
    order = [F.col("requested_at").asc(), F.col("change_id").asc()]
    toggles = running_total(toggles.join(apartments, "location_id"), ["location_id"], order, "_switch", "_switches")
    active = F.col("_active") != (F.col("_switches") % 2 == 1)
    applied = toggles.withColumn("_now", active).where((F.col("_switch") == 1) | F.col("_now")).withColumn("_turn", 1 - F.col("_switch"))
    applied = running_total(applied, ["location_id"], order, "_turn", "_turns")

    def status(active, turns) -> F.Column:
        once = toggle_occupancy(F.col("_status"))
        occupancy = F.when(turns == 0, F.col("_status")).when(turns % 2 == 1, once).otherwise(toggle_occupancy(once))
        return F.when(active, occupancy).otherwise(F.lit(INATIVO))

    # Of toggles at the same moment only the last begins a period that lasts.
    begun = applied.select("location_id", F.col("requested_at").alias("valid_from"), "change_id",
                           status(F.col("_now"), F.col("_turns")).alias("status"))
    begun = begun.groupBy("location_id", "valid_from").agg(F.max_by("status", "change_id").alias("status"))
    first = apartments.select("location_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                              status(F.col("_active"), F.lit(0)).alias("status"))
    periods = per_key_position(first.unionByName(begun), "location_id",
                               [F.col("location_id").asc(), F.col("valid_from").asc_nulls_first()], "period_no")
    following = periods.select("location_id", (F.col("period_no") - 1).alias("period_no"), F.col("valid_from").alias("valid_until"))
    return periods.join(following, ["location_id", "period_no"], "left").select(
        "location_id", F.col("period_no").cast("int").alias("period_no"), "status", "valid_from", "valid_until")


def tenancy_losses(locations: DataFrame, changes: DataFrame, movements: DataFrame) -> DataFrame:
    """Number and quantity of losses in each apartment during each of its periods.

    Losses and the starts of periods are put in one order by time; the number of starts so
    far is a loss's period, so no loss is compared with more than one period."""
    periods = apartment_periods(locations, changes)
    apartments = locations.where(F.col("tipo") == F.lit(APARTAMENTO)).select(F.col("id").alias("origem_id"))
    lost = movements.where((F.col("tipo") == F.lit(PERDA)) & F.col("created_at").isNotNull()).join(apartments, "origem_id", "left_semi")
    lost = distinct_movements(lost, ["id", "origem_id", "quantidade", "created_at"]).select(
        F.col("origem_id").alias("location_id"), F.col("created_at").alias("at"), F.lit(0).alias("start"), "id", "quantidade")
    starts = periods.select("location_id", F.col("valid_from").alias("at"), F.lit(1).alias("start"),
                            F.lit(0).cast("bigint").alias("id"), F.lit(None).cast(MOVEMENTS["quantidade"].dataType).alias("quantidade"))
    order = [F.col("at").asc_nulls_first(), F.col("start").desc(), F.col("id").asc()]
    placed = running_total(starts.unionByName(lost), ["location_id"], order, "start", "period_no")
    sums = placed.where(F.col("start") == 0).groupBy("location_id", F.col("period_no").cast("int").alias("period_no")).agg(
        F.count(F.lit(1)).alias("losses"), F.sum("quantidade").cast(BALANCE).alias("quantity_lost"))
    return periods.join(sums, ["location_id", "period_no"], "left").withColumns({
        "losses": F.coalesce("losses", F.lit(0)).cast("bigint"), "quantity_lost": F.coalesce("quantity_lost", F.lit(0)).cast(BALANCE)})
