"""Period reports over the filtered history: activity, losses, turnover, shares,
the one-row summary, alerts and the top-five charts' data.

Ties between keys go to the key met first when the history is read newest first
(created_at descending with missing times first, then id descending; a
movement's source before its destination). ``seen_key`` turns that into a value
whose maximum over a key's rows is comparable across keys, so every ranking
here is an aggregate plus an ordered top-k, never a scan in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.ledger import seen_key
from stockledger.operators.combine import side_by_side
from stockledger.operators.history import NO_FILTER, HistoryFilter, filter_movements
from stockledger.operators.ledger import item_totals, movement_legs
from stockledger.operators.names import item_name, location_name
from stockledger.operators.positions import take_ranked, with_position
from stockledger.schema import APARTAMENTO, BALANCE, LABEL_NONE, PERDA, QTY

_ROW = ["id", "item_id", "origem_id", "destino_id", "quantidade", "tipo", "created_at"]


def _filtered(movements: DataFrame, flt: HistoryFilter, ignore_kind: bool = False) -> DataFrame:
    return filter_movements(movements, flt, _ROW, ignore_kind)


def _losses(m: DataFrame) -> DataFrame:
    return m.where(F.col("tipo") == F.lit(PERDA))


def item_activity(movements: DataFrame, flt: HistoryFilter = NO_FILTER) -> DataFrame:
    """Movements per item in the filtered history (rows, not quantities)."""
    return _filtered(movements, flt).groupBy("item_id").agg(F.count(F.lit(1)).alias("movement_count"))


def _item_counts(m: DataFrame) -> DataFrame:
    return m.groupBy("item_id").agg(F.count(F.lit(1)).alias("movement_count"), F.max(seen_key()).alias("seen"))


def _item_losses(m: DataFrame) -> DataFrame:
    return _losses(m).groupBy("item_id").agg(
        F.sum("quantidade").cast(BALANCE).alias("quantity_lost"),
        F.count(F.lit(1)).alias("occurrences"),
        F.max(seen_key()).alias("seen"),
    )


def _location_touches(m: DataFrame, apartments: DataFrame | None = None) -> DataFrame:
    legs = movement_legs(m, extra=["id", "created_at"])
    if apartments is not None:
        legs = legs.join(apartments, "location_id", "left_semi")
    return legs.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("touches"),
        F.max(seen_key(is_source=F.col("is_source"))).alias("seen"),
    )


def loss_report(movements: DataFrame, items: DataFrame, flt: HistoryFilter = NO_FILTER) -> DataFrame:
    """Per item: quantity lost and loss count over the period, largest loss first.
    Any kind filter is replaced by exactly 'Perda'."""
    m = _filtered(movements, flt.with_kind(PERDA))
    per_item = item_name(_item_losses(m), items, "item_id", "nome")
    ranked = with_position(per_item, [F.col("quantity_lost").desc(), F.col("seen").desc()], "rank")
    return ranked.select("rank", "item_id", "nome", "quantity_lost", "occurrences")


def location_turnover(movements: DataFrame, flt: HistoryFilter = NO_FILTER,
                      locations: DataFrame | None = None) -> DataFrame:
    """How many movement ends touch each location (a self-move counts twice); the
    store included unless ``locations`` is given, which keeps apartments only."""
    legs = movement_legs(_filtered(movements, flt))
    if locations is not None:
        legs = legs.join(_apartment_ids(locations), "location_id", "left_semi")
    return legs.groupBy("location_id").agg(F.count(F.lit(1)).alias("touches"))


def type_share(movements: DataFrame, flt: HistoryFilter = NO_FILTER) -> DataFrame:
    """Count and percentage (one decimal, halves away from zero) per stored kind.

    The kinds are grouped first (one row per kind value); the total is a window
    over that small result."""
    per_kind = _filtered(movements, flt).groupBy("tipo").agg(F.count(F.lit(1)).alias("movement_count"))
    total = F.sum("movement_count").over(Window.partitionBy())
    tenths = F.call_function("div", F.col("movement_count") * 2000 + total, 2 * total)  # rounded once, in whole numbers
    return per_kind.select("tipo", "movement_count", (tenths / 10).alias("pct"))


def _leader(grouped: DataFrame, key: str, metric: str, out: str) -> DataFrame:
    """One row holding the key with the largest ``metric`` (ties: met first)."""
    return grouped.agg(F.max_by(F.col(key), F.struct(F.col(metric), F.col("seen"))).alias(out))


def _apartment_ids(locations: DataFrame) -> DataFrame:
    return locations.where(F.col("tipo") == F.lit(APARTAMENTO)).select(F.col("id").alias("location_id"))


def period_summary(movements: DataFrame, items: DataFrame, locations: DataFrame,
                   flt: HistoryFilter = NO_FILTER, apartments_only: bool = False) -> DataFrame:
    """One row: movement count, total lost, most-moved item, most-lost item and
    busiest location of the filtered history, with names ('-' when none). The
    busiest location may be the store; ``apartments_only`` restricts it to
    locations of kind 'APARTAMENTO'.

    One aggregate per item carries the movement count, the lost quantity and when
    each was first met; the counts, the loss total and both item leaders are then
    read from that grouped result, and the location leader from the legs."""
    m = _filtered(movements, flt)
    loss = F.col("tipo") == F.lit(PERDA)
    per_item = m.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("movement_count"),
        F.sum(F.when(loss, F.col("quantidade"))).cast(BALANCE).alias("quantity_lost"),
        F.max(seen_key()).alias("seen"),
        F.max(F.when(loss, seen_key())).alias("lost_seen"),
    )
    figures = per_item.agg(
        F.coalesce(F.sum("movement_count"), F.lit(0)).cast("bigint").alias("movement_count"),
        F.coalesce(F.sum("quantity_lost"), F.lit(0)).cast(BALANCE).alias("total_lost"),
        F.max_by(F.col("item_id"), F.struct("movement_count", "seen")).alias("top_item_id"),
        F.max_by(F.when(F.col("lost_seen").isNotNull(), F.col("item_id")),
                 F.when(F.col("lost_seen").isNotNull(), F.struct("quantity_lost", "lost_seen"))).alias("top_lost_item_id"),
    )
    apartments = _apartment_ids(locations) if apartments_only else None
    top_loc = _leader(_location_touches(m, apartments), "location_id", "touches", "top_location_id")
    row = side_by_side(figures, top_loc)
    row = item_name(row, items, "top_item_id", "top_item_name", none_label=LABEL_NONE)
    row = item_name(row, items, "top_lost_item_id", "top_lost_item_name", none_label=LABEL_NONE)
    row = location_name(row, locations, "top_location_id", "top_location_name")
    return row.select("movement_count", "total_lost", "top_item_id", "top_item_name", "top_lost_item_id",
                      "top_lost_item_name", "top_location_id", "top_location_name")


def report_alerts(movements: DataFrame, items: DataFrame, locations: DataFrame,
                  flt: HistoryFilter = NO_FILTER, apartments_only: bool = False) -> DataFrame:
    """Annotations: the period's losses, active items whose overall stock (whole
    ledger, unfiltered) is strictly below their minimum, and the busiest location
    (an apartment, with ``apartments_only``)."""
    m = _filtered(movements, flt)
    lost = _losses(m).agg(F.sum("quantidade").cast(BALANCE).alias("value")).where(F.col("value") > 0)
    loss_rows = lost.select(
        F.lit(1).alias("seq"), F.lit("loss").alias("kind"), F.lit(None).cast("bigint").alias("subject_id"),
        "value", F.lit(None).cast(QTY).alias("threshold"),
        F.format_string("Perdas no período: %s unidades", F.col("value").cast("string")).alias("message"),
    )
    totals = item_totals(movements)
    low = (
        items.where((F.col("ativo") == F.lit(True)) & F.col("quantidade_minima").isNotNull())
        .select(F.col("id").alias("item_id"), "nome", "quantidade_minima")
        .join(totals, "item_id", "left")
        .withColumn("value", F.coalesce("total", F.lit(0).cast(BALANCE)))
        .where(F.col("value") < F.col("quantidade_minima"))
    )
    low_rows = low.select(
        F.lit(2).alias("seq"), F.lit("low_stock").alias("kind"), F.col("item_id").alias("subject_id"),
        "value", F.col("quantidade_minima").alias("threshold"),
        F.format_string("Estoque baixo: %s (%s de mínimo %s)", F.col("nome"), F.col("value").cast("string"),
                        F.col("quantidade_minima").cast("string")).alias("message"),
    )
    busiest = (
        _location_touches(m, _apartment_ids(locations) if apartments_only else None)
        .agg(F.max_by(F.struct("location_id", "touches"), F.struct("touches", "seen")).alias("b"))
        .where(F.col("b").isNotNull())
        .select(F.col("b.location_id").alias("location_id"), F.col("b.touches").alias("touches"))
    )
    busiest = location_name(busiest, locations, "location_id", "location_name")
    busy_rows = busiest.select(
        F.lit(3).alias("seq"), F.lit("busiest_location").alias("kind"), F.col("location_id").alias("subject_id"),
        F.col("touches").cast(BALANCE).alias("value"), F.lit(None).cast(QTY).alias("threshold"),
        F.format_string("Local mais movimentado: %s (%s movimentos)", F.col("location_name"),
                        F.col("touches").cast("string")).alias("message"),
    )
    return loss_rows.unionByName(low_rows).unionByName(busy_rows).withColumn("seq", F.col("seq").cast("int"))


def top_moved_items(movements: DataFrame, items: DataFrame, flt: HistoryFilter = NO_FILTER, k: int = 5) -> DataFrame:
    """The ``k`` items with the most movements, ties to the item met first."""
    top = take_ranked(_item_counts(_filtered(movements, flt)), [F.col("movement_count").desc(), F.col("seen").desc()], k)
    return item_name(top, items, "item_id", "nome").select("rank", "item_id", "nome", "movement_count")


def top_lost_items(movements: DataFrame, items: DataFrame, flt: HistoryFilter = NO_FILTER, k: int = 5) -> DataFrame:
    """The ``k`` items with the largest lost quantity; a kind filter other than
    'Perda' leaves nothing."""
    losses = _item_losses(_filtered(movements, flt))
    top = take_ranked(losses, [F.col("quantity_lost").desc(), F.col("seen").desc()], k)
    return item_name(top, items, "item_id", "nome").select("rank", "item_id", "nome", "quantity_lost")


