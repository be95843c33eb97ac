"""Expressions over ledger rows: ends, legs and newest-first ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_place(end: Column) -> Column:
    """A movement end names a location unless it is null or 0 (outside)."""
    return end.isNotNull() & (end != F.lit(0))


def leg_structs(item: str = "item_id", origem: str = "origem_id", destino: str = "destino_id",
                qty: str = "quantidade", extra: list[str] | None = None) -> Column:
    """Two signed legs per movement: +quantity at the destination, -quantity at the
    source. ``is_source`` orders a movement's source before its destination."""
    extra = extra or []

    def leg(loc: str, delta: Column, is_source: bool) -> Column:
        return F.struct(
            *[F.col(c).alias(c) for c in extra],
            F.col(item).alias("item_id"),
            F.col(loc).alias("location_id"),
            delta.alias("delta"),
            F.lit(is_source).alias("is_source"),
        )

    return F.array(leg(destino, F.col(qty), False), leg(origem, -F.col(qty), True))


def newest_first(created_at: str = "created_at", ident: str = "id") -> list[Column]:
    """History order: newest first, rows without a time first, ties by id descending."""
    return [F.col(created_at).desc_nulls_first(), F.col(ident).desc()]


def seen_key(created_at: str = "created_at", ident: str = "id", is_source: Column | None = None) -> Column:
    """A key whose maximum over a group is the row met first in newest-first order.

    Rows without a time come first, then later times, then larger ids; inside one
    movement the source end is met before the destination end.
    """
    parts = [F.col(created_at).isNull().alias("t_null"), F.col(created_at).alias("t"), F.col(ident).alias("i")]
    if is_source is not None:
        parts.append(is_source.alias("s"))
    return F.struct(*parts)
