"""Order-dependent operators against plain-Python replays of the same rules."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal as D

import pytest
from hypothesis import strategies as st
from stockledger.operators import admission, ledger, maintenance, validation
from stockledger.schema import OUTGOING_KINDS
from stockledger.sources.tables import Tables
from tests import fixture


def test_admission_counter_example(spark):
    # Three Cama at the store; transfers of 2, 2 and 1 in that order: the second is
    # rejected and the third still fits, which a plain running sum would miss.
    _, _, _, m = fixture.tables(spark)
    req = fixture.requests(spark, [
        (1, "MOVIMENTACAO", None, 1, 1, 2, "2", "Transferência", 0),
        (2, "MOVIMENTACAO", None, 1, 1, 2, "2", "Transferência", 1),
        (3, "MOVIMENTACAO", None, 1, 1, 2, "1", "Transferência", 2),
    ])
    got = {r.request_id: (r.accepted, r.source_balance_after) for r in admission.admit_movements(req, m).collect()}
    assert got == {1: (True, D("1")), 2: (False, D("1")), 3: (True, D("0"))}


def _replay(requests, opening):
    bal = defaultdict(D, opening)
    out = {}
    for r in sorted(requests, key=lambda r: (r["requested_at"], r["request_id"])):
        item, s, d, q = r["item_id"], r["src"], r["dst"], r["qty"]
        if r["tipo"] in OUTGOING_KINDS and q > bal[(item, s)]:
            out[r["request_id"]] = (False, bal[(item, s)] if s is not None else None)
            continue
        if s is not None:
            bal[(item, s)] -= q
        if d is not None:
            bal[(item, d)] += q
        out[r["request_id"]] = (True, bal[(item, s)] if s is not None else None)
    return out


def _toggle_replay(changes, items, locations):
    state = {("item", r.id): [r.ativo, None, r.updated_at] for r in items}
    state.update({("location", r.id): [r.ativo, r.status_ocupacao, r.updated_at] for r in locations})
    for c in sorted(changes, key=lambda c: (c.requested_at, c.change_id)):
        if c.action not in ("toggle_active", "toggle_status") or c.entity not in ("item", "location"):
            continue
        key = (c.entity, c.item_id if c.entity == "item" else c.location_id)
        if key not in state:
            continue
        s = state[key]
        if c.action == "toggle_active":
            s[0] = not bool(s[0])
            s[2] = c.requested_at
        elif c.entity == "location" and s[0] is True:
            s[1] = "OCUPADO" if s[1] == "DISPONIVEL" else "DISPONIVEL"
            s[2] = c.requested_at
    return {k: tuple(v) for k, v in state.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_toggles_match_replay(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    got = {(r.entity, r.id): (r.ativo, r.status_ocupacao, r.updated_at)
           for r in maintenance.toggle_flags(t.catalog_changes, t.stock_items, t.locations).collect()}
    want = _toggle_replay(t.catalog_changes.collect(), t.stock_items.collect(), t.locations.collect())
    assert got == want


def _items_replay(changes, items):
    known = {r.id for r in items}
    active = defaultdict(set)
    for r in items:
        if r.ativo is True:
            active[r.nome.lower()].add(r.id)
    passed = set()
    out = {}
    for c in sorted(changes, key=lambda c: (c.requested_at, c.change_id)):
        if c.entity != "item" or c.action not in ("add", "update"):
            continue
        err = None
        if c.nome is None or c.nome == "":
            err = "name_required"
        elif c.category_id is None:
            err = "category_required"
        elif c.quantidade_minima is None:
            err = "minimum_required"
        elif c.action == "update" and c.item_id not in known:
            err = "unknown_item"
        else:
            holders = active.get(c.nome.lower(), set())
            other = holders if c.action == "add" else holders - {c.item_id}
            if other or c.nome.lower() in passed:
                err = "name_taken"
        if err is None:
            passed.add(c.nome.lower())
        out[c.change_id] = [err] if err else []
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_item_validation_matches_replay(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    got = {r.change_id: list(r.errors) for r in validation.validate_items(t.catalog_changes, t.stock_items).collect()}
    assert got == _items_replay(t.catalog_changes.collect(), t.stock_items.collect())


def _names_replay(changes, categories, locations):
    taken = {"category": {r.nome for r in categories}, "location": {r.nome for r in locations}}
    out = {}
    for c in sorted(changes, key=lambda c: (c.requested_at, c.change_id)):
        if c.action != "add" or c.entity not in taken:
            continue
        if c.nome is None or c.nome == "":
            out[c.change_id] = ["name_required"]
        elif c.nome in taken[c.entity]:
            out[c.change_id] = ["name_taken"]
        else:
            out[c.change_id] = []
        if c.nome:
            taken[c.entity].add(c.nome)
    return out


def test_name_validation_matches_replay(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    got = {r.change_id: list(r.errors) for r in
           validation.validate_names(t.catalog_changes, t.categories, t.locations).collect()}
    assert got == _names_replay(t.catalog_changes.collect(), t.categories.collect(), t.locations.collect())


def test_appended_ids_follow_the_ledger(spark, data_root):
    from pyspark.sql import functions as F

    t = Tables(spark, f"{data_root}/odd")
    rows = maintenance.append_movements(t.movement_requests, t.movements).collect()
    top = t.movements.agg(F.max("id")).first()[0]
    ordered = sorted(rows, key=lambda r: (r.created_at, r.request_id))
    assert [r.id for r in ordered] == list(range(top + 1, top + 1 + len(rows)))
    assert all(r.observacao is not None and r.created_at == r.updated_at for r in rows)
    accepted = {r.request_id for r in admission.admit_movements(t.movement_requests, t.movements).collect()
                if r.accepted}
    accepted |= {r.request_id for r in validation.validate_form_requests(t.movement_requests).collect() if r.accepted}
    assert {r.request_id for r in rows} == accepted


REQUESTS = st.lists(st.tuples(st.integers(1, 2), st.sampled_from([None, 1, 2, 3]), st.sampled_from([None, 1, 2, 3]),
                              st.integers(1, 8), st.sampled_from(["Transferência", "Perda", "Retorno", "Ajuste",
                                                                  "Compra", "Doação"]),
                              st.integers(0, 3)),
                    min_size=1, max_size=40)


def test_recording_requests_is_consistent(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from stockledger.plans import jobs

    tables = f"{data_root}/odd"
    out = f"{scratch}/record_requests_odd"
    got = jobs.record_movement_requests(spark, tables, out_dir=out)
    t = Tables(spark, tables)
    req = t.movement_requests
    assert got.count() == got.select("request_id").distinct().count() == req.count()
    accepted_new = got.where(F.col("accepted") & F.col("request_id").isin(
        [r.request_id for r in req.where(F.col("edit_of").isNull()).select("request_id").collect()])).count()
    appended = spark.read.parquet(f"{out}/appended")
    assert appended.count() == accepted_new == got.where("accepted AND movement_id IS NOT NULL").join(
        appended.select("request_id"), "request_id").count()
    ledger_rows = spark.read.parquet(f"{out}/ledger")
    assert ledger_rows.count() == t.movements.select("id").distinct().count() + appended.count()
    assert ledger_rows.select("id").distinct().count() == ledger_rows.count()
    assert spark.read.parquet(f"{out}/quarantine").count() == got.where(~F.col("accepted")).count()
