"""Tenancies replayed one change at a time, closing the books, and screens with search patterns."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

import pytest

from stockledger.operators import audit, catalog, periods
from stockledger.plans import history, jobs
from stockledger.schema import CATALOG_CHANGES, CATEGORIES, LOCATIONS, MOVEMENTS, STOCK_ITEMS
from stockledger.sources.tables import Tables
from tests.compare import duck, rows_of_spark
from tests.fixture import T0, tables, ts


def _tenancies(con):
    """Plain Python: every toggle in order, then every loss looked up in its apartment's periods."""
    toggles = defaultdict(list)
    for row in con.execute("""SELECT location_id, requested_at, change_id, action FROM catalog_changes
                              WHERE entity = 'location' AND action LIKE 'toggle%' ORDER BY requested_at, change_id""").fetchall():
        toggles[row[0]].append(row[1:])
    losses = defaultdict(list)
    for place, at, quantity in con.execute("""SELECT origem_id, created_at, quantidade FROM (SELECT DISTINCT id, origem_id, created_at,
            quantidade FROM movements WHERE tipo = 'Perda' AND created_at IS NOT NULL)""").fetchall():
        losses[place].append((at, quantity))
    for place, active, status in con.execute("SELECT id, ativo, status_ocupacao FROM locations WHERE tipo = 'APARTAMENTO'").fetchall():
        starts = [(None, status if active else "INATIVO")]
        for at, _, action in toggles[place]:
            if action == "toggle_active":
                active = not active
            elif active:
                status = "OCUPADO" if status == "DISPONIVEL" else "DISPONIVEL"
            else:
                continue
            if starts[-1][0] == at:
                starts.pop()
            starts.append((at, status if active else "INATIVO"))
        for number, (begin, shown) in enumerate(starts):
            end = starts[number + 1][0] if number + 1 < len(starts) else None
            own = [q for at, q in losses[place] if (begin is None or at >= begin) and (end is None or at < end)]
            yield place, number + 1, shown, begin, end, len(own), sum(own, D(0))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tenancies_match_a_replay(spark, data_root, folder):
    got = sorted(map(tuple, history.tenancy_losses(spark, f"{data_root}/{folder}").collect()), key=lambda r: r[:2])
    assert got == sorted(_tenancies(duck(f"{data_root}/{folder}")), key=lambda r: r[:2])


def test_toggles_of_one_apartment(spark):
    places = spark.createDataFrame([(5, "Apto 5", "APARTAMENTO", "DISPONIVEL", True, T0, T0), (6, "Apto 6", "APARTAMENTO", None, None, T0, T0)],
                                   LOCATIONS)
    rows = [(1, 5, "toggle_status", 1), (2, 5, "toggle_active", 2), (3, 5, "toggle_status", 3), (4, 5, "toggle_active", 4),
            (5, 5, "toggle_status", 4), (6, 6, "toggle_active", 1)]
    changes = spark.createDataFrame([(c, "location", a, None, place, None, None, None, dt.datetime(2024, 1, day)) for c, place, a, day in rows],
                                    CATALOG_CHANGES)
    got = periods.apartment_periods(places, changes).orderBy("location_id", "period_no").collect()
    assert [(r["location_id"], r["status"], r["valid_from"] and r["valid_from"].day) for r in got] == [
        (5, "DISPONIVEL", None), (5, "OCUPADO", 1), (5, "INATIVO", 2), (5, "DISPONIVEL", 4), (6, "INATIVO", None), (6, None, 1)]


def test_closing_keeps_balances_and_archives_the_rest(spark, data_root, scratch):
    out, day = f"{scratch}/closed", dt.date(2021, 6, 30)
    new = jobs.close_ledger(spark, f"{data_root}/odd", day, out_dir=out)
    old = Tables(spark, f"{data_root}/odd").movements
    archived = spark.read.parquet(f"{out}/archive")
    assert periods.differing_balances(old, new).count() == 0
    assert archived.count() + new.where(~((new.tipo == "Ajuste") & (new.created_at == ts("2021-06-30 23:59:59")))).count() == (
        old.select("id").distinct().count())
    assert periods.differing_balances(old, new.where(new.id != new.agg({"id": "max"}).first()[0])).count() == 1


def test_closing_an_empty_ledger(spark):
    none = spark.createDataFrame([], MOVEMENTS)
    assert periods.new_ledger(none, periods.last_year_end(none)).collect() == []


@pytest.mark.parametrize(("term", "names"), [
    ("100%", {"100% Algodão", "Lençol 100 fios"}), ("100\\%", {"100% Algodão"}), ("a\\_b", {"a_b"}), ("a_b", {"a_b", "axb"}),
    ("\\c", {"Cama", "back\\cama"}), ("k\\\\c", {"back\\cama"}), ("k\\", {"back\\cama"}),
    ("MÓVEIS", {"Cama"}), (None, {"100% Algodão", "Lençol 100 fios", "a_b", "axb", "Cama", "back\\cama"})])
def test_items_screen_patterns(spark, term, names):
    stored = ["100% Algodão", "Lençol 100 fios", "a_b", "axb", "Cama", "back\\cama"]
    items = spark.createDataFrame([(i, n, None, 1 if n == "Cama" else None, D(i), True, T0, T0) for i, n in enumerate(stored)], STOCK_ITEMS)
    groups = spark.createDataFrame([(1, "Móveis", T0, T0)], CATEGORIES)
    found = catalog.items_screen(items, groups, spark.createDataFrame([], MOVEMENTS), term)
    assert {r["nome"] for r in found.collect()} == names


def test_items_screen_pages_partition_the_result(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    pages = [catalog.items_screen(t.stock_items, t.categories, t.movements, "a", status="below", offset=o, limit=40).collect()
             for o in (0, 40, 80)]
    rows = [r for page in pages for r in page]
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1)) and {r["status"] for r in rows} == {"REPOR"}
    whole = catalog.item_stock_status(t.stock_items, t.categories, t.movements, "a", status="below")
    assert {r["matches"] for r in rows} == {whole.count()} and [r["id"] for r in rows] == [
        r["id"] for r in whole.orderBy("position").limit(120).collect()]


def test_portuguese_order(spark):
    names = ["Zebra", "Água", "agua", "água", "água", "Agua", "a-b", "ab", "10", "2", " cama", "cama", "Éb", "é", "_"]
    table = spark.createDataFrame(list(enumerate(names)), "id bigint, nome string")
    got = catalog.portuguese_name_order(things=table, others=table.where("id < 2"))
    assert [r["nome"] for r in got.where("table_name = 'things'").orderBy("position").collect()] == [
        " cama", "_", "10", "2", "a-b", "ab", "agua", "Agua", "água", "água", "Água", "cama", "é", "Éb", "Zebra"]
    assert [tuple(r) for r in got.where("table_name = 'others'").orderBy("position").collect()] == [("others", 1, 1, "Água"), ("others", 2, 0, "Zebra")]


def test_usual_quantity_is_the_lower_middle_one(spark):
    rows = [(1, 1), (2, 3), (3, 29), (4, 30), (4, 30), (5, -50), (6, 0)]
    moves = spark.createDataFrame([(i, 9, None, 1, D(q), "Compra", None, T0, T0) for i, q in rows], MOVEMENTS)
    assert [tuple(r) for r in audit.unusual_quantities(moves).collect()] == [(4, 9, D("30.000"), D("3.000"))]
    assert rows_of_spark(audit.unusual_quantities(moves.where("id < 2"))) == {}
