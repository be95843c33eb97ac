"""Corrected movements: chains, circles and very frequent ids. All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal as D

from stockledger.operators.corrections import corrected_ledger, corrected_movement, movement_corrections
from stockledger.schema import LEDGER_CORRECTIONS, MOVEMENTS
from tests.fixture import ts

T1, T2 = ts("2024-03-01 10:00:00"), ts("2024-03-02 11:00:00")


def _movements(spark, *ids):
    return spark.createDataFrame([(i, 7, None, 1, D("5"), "Compra", "first", T1, T1) for i in ids], MOVEMENTS)


def _entries(spark, rows):
    return spark.createDataFrame([(i, c, item, o, d, D(q), k, "new", T2) for i, c, item, o, d, q, k in rows], LEDGER_CORRECTIONS)


def test_chains_lead_to_their_movement_and_circles_nowhere(spark):
    chain = [(100 + i, 1 if i == 0 else 99 + i) for i in range(23)]
    circle = [(200, 202), (201, 200), (202, 201), (203, 203), (204, 202)]
    entries = spark.createDataFrame(chain + circle + [(300, 999), (301, 300)], "id bigint, corrige_id bigint")
    found = corrected_movement(entries, _movements(spark, 1, 2))
    assert sorted(map(tuple, found.collect())) == [(i, 1) for i, _ in chain]


def test_latest_entry_decides(spark):
    entries = _entries(spark, [
        (10, 1, 7, 1, None, "5", " ESTORNO "), (11, 1, 8, 0, 2, "6", "Transferência"),  # corrected
        (12, 2, 8, None, 1, "6", "Compra"), (13, 12, 8, 1, None, "6", "Estorno"),  # cancelled through its replacement
        (13, 12, 8, 1, None, "6", "Estorno")])
    rows = {r["id"]: r for r in corrected_ledger(_movements(spark, 1, 2, 3, 3), entries).collect()}
    assert rows.keys() == {1, 3}
    one = rows[1]
    assert (one["item_id"], one["origem_id"], one["destino_id"], one["quantidade"], one["tipo"], one["observacao"]) == (
        8, 0, 2, D("6"), "Transferência", "new")
    assert (one["created_at"], one["updated_at"], one["entry_id"]) == (T1, T2, 11)
    assert rows[3]["entry_id"] is None and rows[3]["observacao"] == "first"


def test_pairs_of_a_frequent_movement(spark):
    rows = [(1000 + i, 1, 7, 1, 0, "5" if i % 4 else "6", "Estorno") for i in range(0, 300, 2)]
    rows += [(1001 + i, 1, 7, 0, 1, "5", "compra" if i % 4 else "Compra") for i in range(0, 240, 2)]
    rows += [(2000, 555, 7, None, 1, "1", "Compra"), (2001, 1000, 9, 1, 2, "6", "Estorno")]
    got = {(r["corrige_id"], r["pair_no"]): r for r in movement_corrections(_entries(spark, rows), _movements(spark, 1)).collect()}
    assert len(got) == 152
    for k in range(150):
        r = got[1, k + 1]
        assert r["reversal_id"] == 1000 + 2 * k and r["reversal_exact"] == (k % 2 == 1)
        assert r["replacement_id"] == (1001 + 2 * k if k < 120 else None)
        assert r["changed"] == (None if k >= 120 else [] if k % 2 == 0 else ["tipo"])
    assert got[555, 1]["reversal_id"] is None and got[555, 1]["changed"] is None
    assert got[1000, 1]["reversal_exact"] is False  # the corrected row is an entry itself
