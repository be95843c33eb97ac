"""Laws that tie the operators together, on random small ledgers (made up for the
test) with copies, self-moves, null and 0 ends, ties in time and odd kinds."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockledger.operators import history, ledger
from stockledger.schema import MOVEMENTS

T0 = dt.datetime(2024, 1, 1)
ENDS = st.one_of(st.none(), st.just(0), st.integers(1, 4))
KINDS = st.sampled_from(["Compra", "Transferência", "Perda", "Retorno", "Ajuste", "compra", "Doação"])
MOVE = st.tuples(st.integers(1, 5), ENDS, ENDS, st.integers(-3, 40).map(lambda q: D(q) / 4), KINDS,
                 st.one_of(st.none(), st.integers(0, 5)))
LEDGER = st.lists(MOVE, min_size=1, max_size=30).flatmap(
    lambda ms: st.tuples(st.just(ms), st.lists(st.integers(0, len(ms) - 1), max_size=5)))


def _frame(spark, spec):
    moves, copies = spec
    rows = []
    for i, (item, o, d, q, kind, day) in enumerate(moves, 1):
        when = None if day is None else T0 + dt.timedelta(days=day)
        rows.append((i, item, o, d, q, kind, None, when, when))
    rows += [rows[c] for c in copies]
    return spark.createDataFrame(rows, MOVEMENTS), rows


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(spec=LEDGER)
def test_pair_balances_add_up_to_item_totals(spark, spec):
    m, rows = _frame(spark, spec)
    per_item = defaultdict(D)
    for r in ledger.balances(m).collect():
        per_item[r.item_id] += r.balance
    totals = {r.item_id: r.total for r in ledger.item_totals(m).collect()}
    assert {k: v for k, v in per_item.items()} == {k: v for k, v in totals.items() if k in per_item}
    assert all(v == 0 for k, v in totals.items() if k not in per_item)


@SETTINGS
@given(spec=LEDGER)
def test_last_running_balance_is_the_balance(spark, spec):
    m, _ = _frame(spark, spec)
    bal = {(r.item_id, r.location_id): r.balance for r in ledger.balances(m).collect()}
    last = {}
    for r in ledger.running_balance(m).join(ledger.movement_deltas(m).select("movement_id", "location_id",
                                                                           "created_at"),
                                            ["movement_id", "location_id"]).collect():
        key = (r.item_id, r.location_id)
        order = (r.created_at is not None, r.created_at or T0, r.movement_id)
        if key not in last or order > last[key][0]:
            last[key] = (order, r.balance_after)
    assert {k: v[1] for k, v in last.items()} == bal


@SETTINGS
@given(spec=LEDGER, size=st.integers(1, 7))
def test_pages_partition_the_history(spark, spec, size):
    m, rows = _frame(spark, spec)
    n = len({r[0] for r in rows})
    seen = []
    for page in range(0, n // size + 1):
        seen += [r.id for r in history.page_movements(m, offset=page * size, limit=size).orderBy("position").collect()]
    assert sorted(seen) == sorted({r[0] for r in rows}) and len(seen) == n
