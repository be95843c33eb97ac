"""Movement history: filters, names, pages and the printable datasets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions.dates import display_datetime, display_short_date, period_predicate
from stockledger.functions.ledger import newest_first
from stockledger.operators.ledger import distinct_movements
from stockledger.operators.names import item_name, location_name
from stockledger.operators.positions import checkpointed, distinct_in_order, parts_for, take_ranked, with_position
from stockledger.schema import LABEL_NONE


@dataclass(frozen=True)
class HistoryFilter:
    """Optional tests on the ledger, all combined: exact kind, item, a location at
    either end, and an inclusive calendar period on created_at."""

    kind: str | None = None
    item_id: int | None = None
    location_id: int | None = None
    start_date: object = None
    end_date: object = None

    def predicate(self, ignore_kind: bool = False) -> Column | None:
        conds = []
        if self.kind is not None and not ignore_kind:
            conds.append(F.col("tipo") == F.lit(self.kind))
        if self.item_id is not None:
            conds.append(F.col("item_id") == F.lit(self.item_id))
        if self.location_id is not None:
            loc = F.lit(self.location_id)
            conds.append(F.coalesce(F.col("origem_id") == loc, F.lit(False))
                         | F.coalesce(F.col("destino_id") == loc, F.lit(False)))
        period = period_predicate(F.col("created_at"), self.start_date, self.end_date)
        if period is not None:
            conds.append(period)
        if not conds:
            return None
        out = conds[0]
        for c in conds[1:]:
            out = out & c
        return out

    def with_kind(self, kind: str | None) -> "HistoryFilter":
        return HistoryFilter(kind, self.item_id, self.location_id, self.start_date, self.end_date)


NO_FILTER = HistoryFilter()
MOVEMENT_COLUMNS = ["id", "item_id", "origem_id", "destino_id", "quantidade", "tipo", "observacao",
                    "created_at", "updated_at"]
#: Pages that end within so many rows are ranked in one task; a broadcast page has at most as many rows.
SHALLOW = 10_000
#: So many location names are sent whole to every task of an export; more are joined by shuffles.
BROADCAST_NAMES = 1_000_000


def filter_movements(movements: DataFrame, flt: HistoryFilter = NO_FILTER, columns: list[str] | None = None,
                     ignore_kind: bool = False) -> DataFrame:
    """Distinct movements passing the filter. The tests run on the raw rows, where
    they reach the Parquet scan, and copies are dropped afterwards."""
    m = movements
    pred = flt.predicate(ignore_kind)
    if pred is not None:
        m = m.where(pred)
    return distinct_movements(m, columns or MOVEMENT_COLUMNS)


def enrich_movements(movements: DataFrame, items: DataFrame, locations: DataFrame) -> DataFrame:
    """Every distinct movement with its item, source and destination names."""
    m = movements.select("id", "item_id", "origem_id", "destino_id", "quantidade", "tipo", "created_at")
    m = m.repartition(parts_for(m), "id").distinct()
    m = item_name(m, items, "item_id", "item_name", none_label=LABEL_NONE)
    m = location_name(m, locations, "origem_id", "origem_name")
    m = location_name(m, locations, "destino_id", "destino_name")
    return m.select("id", "item_id", "item_name", "origem_id", "origem_name", "destino_id", "destino_name",
                    "quantidade", "tipo", "created_at")


def newest_movements(movements: DataFrame, flt: HistoryFilter, n: int, columns: list[str] | None = None) -> DataFrame:
    """The ``n`` newest distinct movements passing the filter, in one scan: every task
    offers its newest rows, whole, and the newest of those are saved. Copies crowd the
    top together; where they leave fewer than ``n`` distinct ids, more rows are taken."""
    pred = flt.predicate()
    m = (movements if pred is None else movements.where(pred)).select(*(columns or MOVEMENT_COLUMNS))
    k = max(n, 1)
    while True:
        top = checkpointed(m.orderBy(*newest_first()).limit(k))
        got = top.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids")).first()
        if got["ids"] >= n or got["rows"] < k:
            return take_ranked(top.distinct(), newest_first(), n, "_r").drop("_r")
        k *= 2


def _deep_page(movements: DataFrame, flt: HistoryFilter, offset: int, limit: int) -> DataFrame:
    """A page far down the history: (created_at, id) of all matching movements get their
    places in parallel, and only the rows of the page are then fetched."""
    placed = with_position(filter_movements(movements, flt, ["created_at", "id"]), newest_first())
    wanted = placed.where((F.col("position") > offset) & (F.col("position") <= offset + limit)).select("id", "position")
    if limit <= SHALLOW:
        wanted = F.broadcast(wanted)
    return distinct_movements(movements.join(wanted, "id"), [*MOVEMENT_COLUMNS, "position"])


def page_movements(movements: DataFrame, flt: HistoryFilter = NO_FILTER, offset: int = 0,
                   limit: int = 10) -> DataFrame:
    """One page of the filtered history, newest first, ties by id descending."""
    if offset + limit <= SHALLOW:
        m = newest_movements(movements, flt, offset + limit)
        page = take_ranked(m, newest_first(), limit, "position", offset, "bigint")
    else:
        page = _deep_page(movements, flt, offset, limit)
    return page.select("position", "id", "item_id", "origem_id", "destino_id", "quantidade", "tipo",
                       "observacao", "created_at")


def recent_movements(movements: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest movements with display time, three-letter kind and item name."""
    m = newest_movements(movements, NO_FILTER, k, ["id", "item_id", "quantidade", "tipo", "created_at"])
    top = take_ranked(m, newest_first(), k, "rank")
    top = item_name(top, items, "item_id", "item")
    return top.select(
        "rank", F.col("id").alias("movement_id"), display_datetime(F.col("created_at")).alias("quando"),
        F.upper(F.substring("tipo", 1, 3)).alias("kind3"), "item", "quantidade",
    )


def _named_history(movements: DataFrame, items: DataFrame, locations: DataFrame, flt: HistoryFilter,
                   columns: list[str]) -> DataFrame:
    """The filtered history in order of position, over range-partitioned tasks. The names of
    the locations are added after the rows are dealt, so that they don't travel with them."""
    wanted = flt.predicate()
    m = distinct_in_order((movements if wanted is None else movements.where(wanted)).select(*columns), newest_first())
    m = item_name(m, items, "item_id", "item", none_label=LABEL_NONE)
    parts, few = parts_for(movements), locations.count() <= BROADCAST_NAMES
    if few:
        m, locations = m.repartitionByRange(parts, "position"), F.broadcast(locations)
    m = location_name(m, locations, "origem_id", "origem")
    m = location_name(m, locations, "destino_id", "destino")
    if not few:
        m = m.repartitionByRange(parts, "position")
    return m.sortWithinPartitions("position")  # last, as Spark drops a sort below a join


def movement_export_rows(movements: DataFrame, items: DataFrame, locations: DataFrame,
                         flt: HistoryFilter = NO_FILTER) -> DataFrame:
    """The export dataset: every matching movement, newest first, names resolved."""
    m = _named_history(movements, items, locations, flt,
                       ["id", "item_id", "origem_id", "destino_id", "quantidade", "tipo", "observacao", "created_at"])
    return m.select(
        "position", F.col("id").alias("movement_id"),
        F.coalesce(display_datetime(F.col("created_at")), F.lit("")).alias("data"),
        "tipo", "item", "origem", "destino", "quantidade", "observacao",
    )


def movement_digest_rows(movements: DataFrame, items: DataFrame, locations: DataFrame,
                         flt: HistoryFilter = NO_FILTER) -> DataFrame:
    """The printable digest: short date, kind, 20-character item name, quantity, route."""
    m = _named_history(movements, items, locations, flt,
                       ["id", "item_id", "origem_id", "destino_id", "quantidade", "tipo", "created_at"])
    return m.select(
        "position", F.col("id").alias("movement_id"),
        F.coalesce(display_short_date(F.col("created_at")), F.lit("")).alias("data"),
        "tipo", F.substring("item", 1, 20).alias("item"), "quantidade",
        F.concat_ws(" > ", "origem", "destino").alias("rota"),
    )
