"""Calendar-period bounds and display formats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def period_predicate(ts: Column, start_date=None, end_date=None) -> Column | None:
    """created_at from ``start_date`` 00:00 inclusive to the day after ``end_date``
    00:00 exclusive, so the whole end day counts. A null time fails any bound."""
    cond = None
    if start_date is not None:
        lo = dt.datetime.combine(_as_date(start_date), dt.time())
        cond = ts >= F.lit(lo).cast("timestamp_ntz")
    if end_date is not None:
        hi = dt.datetime.combine(_as_date(end_date) + dt.timedelta(days=1), dt.time())
        c = ts < F.lit(hi).cast("timestamp_ntz")
        cond = c if cond is None else cond & c
    return cond


def display_datetime(ts: Column) -> Column:
    """'dd/MM/yyyy HH:mm'."""
    return F.date_format(ts, "dd/MM/yyyy HH:mm")


def display_short_date(ts: Column) -> Column:
    """'dd/MM/yy'."""
    return F.date_format(ts, "dd/MM/yy")
