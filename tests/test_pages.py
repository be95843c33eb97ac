"""Pages of the movement history near the top and far down."""

from __future__ import annotations

import pytest

from stockledger.operators import history
from stockledger.operators.history import HistoryFilter
from tests.compare import rows_of_spark
from tests.fixture import tables


@pytest.mark.parametrize("flt", [HistoryFilter(), HistoryFilter(kind="Compra"), HistoryFilter(kind="nada")])
@pytest.mark.parametrize("offset", [0, 3, 10, 50])
def test_deep_pages_equal_shallow_ones(spark, monkeypatch, flt, offset):
    moves = tables(spark)[3]
    moves = moves.union(moves).union(moves.where("id > 8"))  # copies crowd the top
    shallow = rows_of_spark(history.page_movements(moves, flt, offset, 4))
    for most in (3, 4):  # without and with a broadcast of the page
        monkeypatch.setattr(history, "SHALLOW", most)
        assert rows_of_spark(history.page_movements(moves, flt, offset, 4)) == shallow


def test_pages_follow_the_newest_first_order(spark):
    moves = tables(spark)[3]
    found = history.page_movements(moves.union(moves), offset=2, limit=3).orderBy("position").collect()
    assert [(r.position, r.id) for r in found] == [(3, 9), (4, 8), (5, 7)]
