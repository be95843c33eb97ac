"""A small hand-checked ledger, made up for the tests: six items, four locations,
eleven movements.

Location 1 is the store; 'GERAL' stands in for its kind. Movement 10 overdraws
item 1 at location 3; movement 11 is a self-move; items 3 and 6 never move."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from stockledger.schema import CATEGORIES, LOCATIONS, MOVEMENT_REQUESTS, MOVEMENTS, STOCK_ITEMS

T0 = dt.datetime(2024, 1, 1)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def tables(spark):
    cats = spark.createDataFrame([(1, "Móveis", T0, T0), (2, "Cozinha", T0, T0), (3, "Eletro", T0, T0)], CATEGORIES)
    items = spark.createDataFrame([
        (1, "Cama", None, 1, D("2"), True, T0, T0),
        (2, "Copo", None, 2, D("10"), True, T0, T0),
        (3, "Abajur", None, None, D("0"), True, T0, T0),
        (4, "Sofá", None, 1, D("1"), False, T0, T0),
        (5, "Toalha", None, None, D("4"), True, T0, T0),
        (6, "Panela", None, 2, D("3"), True, T0, T0),
    ], STOCK_ITEMS)
    locs = spark.createDataFrame([
        (1, "Inventário Geral", "GERAL", "DISPONIVEL", True, T0, T0),
        (2, "Apto 10", "APARTAMENTO", "OCUPADO", True, T0, T0),
        (3, "Apto 2", "APARTAMENTO", "DISPONIVEL", True, T0, T0),
        (4, "apto 2B", "APARTAMENTO", "OCUPADO", False, T0, T0),
    ], LOCATIONS)
    rows = [
        (1, 1, None, 1, D("5"), "Compra", "2024-01-01 09:00:00"),
        (2, 2, None, 1, D("20"), "Compra", "2024-01-01 09:00:00"),
        (3, 1, 1, 2, D("3"), "Transferência", "2024-01-02 10:00:00"),
        (4, 2, 1, 2, D("12"), "Transferência", "2024-01-02 11:00:00"),
        (5, 2, 2, None, D("2.5"), "Perda", "2024-01-03 08:00:00"),
        (6, 1, 2, 1, D("1"), "Retorno", "2024-01-04 12:00:00"),
        (7, 4, None, 2, D("1"), "Compra", "2024-01-05 12:00:00"),
        (8, 5, None, 1, D("6"), "Compra", "2024-01-05 13:00:00"),
        (9, 5, 1, 2, D("2"), "Transferência", "2024-01-06 09:00:00"),
        (10, 1, 3, None, D("1"), "Perda", "2024-01-06 23:59:59.500000"),
        (11, 2, 2, 2, D("1"), "Ajuste", "2024-01-07 10:00:00"),
    ]
    moves = spark.createDataFrame(
        [(i, it, o, d, q, k, None, ts(c), ts(c)) for i, it, o, d, q, k, c in rows], MOVEMENTS)
    return cats, items, locs, moves


def requests(spark, rows):
    """rows: (request_id, formulario, edit_of, item_id, origem_id, destino_id, quantidade, tipo, minutes)."""
    return spark.createDataFrame(
        [(r, f, e, i, o, d, q, k, None, dt.datetime(2024, 2, 1) + dt.timedelta(minutes=m))
         for r, f, e, i, o, d, q, k, m in rows], MOVEMENT_REQUESTS)
