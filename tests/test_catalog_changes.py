"""Changed items, new apartments and upgraded items against rows worked out by hand.
All requests are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from stockledger.operators import maintenance
from stockledger.schema import CATALOG_CHANGES, LEGACY_ITEMS
from tests.fixture import T0, tables


def at(minute: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1, 12, minute)


def changes(spark):
    return spark.createDataFrame([
        (1, "item", "add", None, None, 1, "Mesa", D("2"), at(1)),
        (2, "item", "update", 2, None, 3, "Copo alto", D("12"), at(2)),
        (3, "item", "update", 2, None, 2, "Copo fino", D("8"), at(3)),
        (4, "item", "add", None, None, 1, "CAMA", D("1"), at(4)),  # an active item has this name
        (5, "item", "update", 99, None, 1, "Vaso", D("1"), at(5)),  # no such item
        (6, "location", "add", None, None, None, "Apto 7", None, at(6)),
        (7, "location", "add", None, None, None, "Apto 2", None, at(7)),  # taken
        (8, "location", "add", None, None, None, "Apto 7", None, at(8)),  # taken by the request before
    ], CATALOG_CHANGES)


def test_accepted_item_changes_are_applied_and_others_are_not(spark):
    cats, items, _, _ = tables(spark)
    found = {r.id: tuple(r) for r in maintenance.upsert_items(changes(spark), items, cats).collect()}
    wanted = {r.id: tuple(r[c] for c in ("id", "nome", "categoria", "category_id", "quantidade_minima", "ativo",
                                         "created_at", "updated_at")) for r in items.collect()}
    wanted[2] = (2, "Copo fino", "Cozinha", 2, D("8"), True, T0, at(3))
    wanted[7] = (7, "Mesa", "M\u00f3veis", 1, D("2"), True, at(1), at(1))
    assert found == wanted


def test_new_apartments_are_active_and_vacant(spark):
    cats, _, locations, _ = tables(spark)
    found = maintenance.add_apartments(changes(spark), locations, cats)
    assert found.count() == locations.count() + 1
    assert tuple(found.where("id > 4").select("id", "nome", "tipo", "status_ocupacao", "ativo", "created_at").first()) == (
        5, "Apto 7", "APARTAMENTO", "DISPONIVEL", True, at(6))


def test_upgraded_items_are_linked_to_categories(spark):
    cats = tables(spark)[0]
    old = spark.createDataFrame([
        (1, "Cama", "M\u00f3veis", D("2"), True), (2, "Rede", "Varanda", None, False),
        (3, "Fita", None, D("1"), True), (4, "Cola", "", D("0"), None), (5, "Banco", "Varanda", D("1"), True)], LEGACY_ITEMS)
    items, categories = maintenance.upgrade_legacy_items(old, cats, at(0))
    names = {r.id: r.nome for r in categories.collect()}
    assert {i: names[i] for i in (1, 2, 3)} == {1: "M\u00f3veis", 2: "Cozinha", 3: "Eletro"}
    assert sorted(names) == [1, 2, 3, 4, 5] and {names[4], names[5]} == {"", "Varanda"}
    rows = {r.id: r for r in items.collect()}
    assert {i: names.get(r.category_id) for i, r in rows.items()} == {
        1: "M\u00f3veis", 2: "Varanda", 3: None, 4: "", 5: "Varanda"}
    assert (rows[2].quantidade_minima, rows[2].ativo, rows[4].ativo, rows[1].created_at) == (None, False, None, at(0))
