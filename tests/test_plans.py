"""Plan shape: filters and projections reach the Parquet scan, hot keys are not
funnelled through one window task, and Python runs on executors only where a
rule needs it."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from stockledger.operators import history, ledger, positions, validation
from stockledger.operators.history import HistoryFilter
from stockledger.sources.tables import Tables


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_history_filter_reaches_scan(spark, sf0001):
    t = Tables(spark, sf0001)
    plan = _plan(history.filter_movements(t.movements, HistoryFilter(kind="Perda", item_id=7)))
    assert "EqualTo(tipo,Perda)" in plan and "EqualTo(item_id,7)" in plan


def test_balances_combine_before_shuffle(spark, sf0001):
    t = Tables(spark, sf0001)
    plan = _plan(ledger.balances(t.movements))
    assert "partial_sum" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_running_balance_has_no_window_per_pair(spark, sf0001):
    t = Tables(spark, sf0001)
    plan = _plan(ledger.running_balance(t.movements)).replace(" ", "")
    # The row-level window is split by range partition; the window per pair only
    # sees one slice total per partition.
    row_windows = re.findall(r"sum\(delta#\d+\)windowspecdefinition\((\w+)#", plan)
    assert row_windows and set(row_windows) == {"_pid"}


def test_bucketed_ledger_drops_copies_without_shuffle(spark, sf0001, scratch):
    from stockledger.plans import jobs

    jobs.load_ledger(spark, sf0001, out_dir=f"{scratch}/bucketed_ledger", table_name="ledger_bucketed_test", buckets=4)
    t = Tables(spark, sf0001, ledger_table="ledger_bucketed_test")
    plan = _plan(ledger.balances(t.movements))
    exchanges = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert exchanges and all("item_id" in e and "location_id" in e for e in exchanges)
    raw = ledger.balances(Tables(spark, sf0001).movements)
    assert sorted(ledger.balances(t.movements).collect()) == sorted(raw.collect())


def test_requested_balances_deal_the_ledger_by_id(spark, monkeypatch):
    # Made-up ledger with copies; item 1 has most movements.
    monkeypatch.setattr(positions, "ROWS_PER_TASK", 50)
    rows = [(i, 1 if i % 3 else i % 40, None if i % 2 else 1, i % 5, i % 7) for i in range(1, 700)]
    m = spark.createDataFrame(rows + rows[::4], "id bigint, item_id bigint, origem_id bigint, destino_id bigint, quantidade int")
    m = m.withColumn("quantidade", m["quantidade"].cast("decimal(18,3)"))
    pairs = spark.createDataFrame([(1, 1), (1, 3), (6, 1), (99, 1)], "item_id bigint, location_id bigint")
    expected = {(i, p): sum(q * ((d == p) - (o == p)) for _, item, o, d, q in rows if item == i) for i, p in [(1, 1), (1, 3), (6, 1)]}
    for few in (0, 100):
        monkeypatch.setattr(validation, "FEW_ITEMS", few)
        found = validation.balances_for_pairs(m, pairs)
        assert {(r["item_id"], r["location_id"]): int(r["balance"]) for r in found.collect()} == expected
        exchanges = re.findall(r"hashpartitioning\(([^)]*)\)", _plan(found))
        ledger = sorted({e for e in exchanges if "_slice" in e})
        assert len(ledger) == 1 and ledger[0].endswith(f", {positions.parts_for(m)}")
