"""Results on the hand-checked ledger of tests/fixture.py."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from stockledger.operators import catalog, history, ledger, reports, validation
from stockledger.operators.history import HistoryFilter
from tests import fixture


@pytest.fixture(scope="module")
def t(spark):
    return fixture.tables(spark)


def test_balances_per_pair(t):
    _, _, _, m = t
    got = {(r.item_id, r.location_id): r.balance for r in ledger.balances(m).collect()}
    assert got == {(1, 1): D("3"), (1, 2): D("2"), (1, 3): D("-1"), (2, 1): D("8"), (2, 2): D("9.5"),
                   (4, 2): D("1"), (5, 1): D("4"), (5, 2): D("2")}


def test_location_stock_orders_by_category_nulls_last(t):
    cats, items, _, m = t
    rows = ledger.location_stock(m, items, cats, [2, 3]).orderBy("location_id", "position").collect()
    assert [(r.location_id, r.position, r.nome, r.balance) for r in rows] == [
        (2, 1, "Copo", D("9.5")), (2, 2, "Cama", D("2")), (2, 3, "Toalha", D("2"))]


def test_total_balances(t):
    _, items, _, m = t
    got = {r.item_id: r.total for r in ledger.total_balances(items, m).collect()}
    assert got == {1: D("4"), 2: D("17.5"), 3: D("0"), 4: D("1"), 5: D("6"), 6: D("0")}


def test_activity_losses_turnover_shares(t):
    _, items, _, m = t
    act = {r.item_id: r.movement_count for r in reports.item_activity(m).collect()}
    assert act == {1: 4, 2: 4, 5: 2, 4: 1}
    loss = [(r.nome, r.quantity_lost, r.occurrences) for r in reports.loss_report(m, items).orderBy("rank").collect()]
    assert loss == [("Copo", D("2.5"), 1), ("Cama", D("1"), 1)]
    turn = {r.location_id: r.touches for r in reports.location_turnover(m).collect()}
    assert turn == {2: 8, 1: 7, 3: 1}
    share = {r.tipo: r.pct for r in reports.type_share(m).collect()}
    assert share == {"Compra": 36.4, "Transferência": 27.3, "Perda": 18.2, "Ajuste": 9.1, "Retorno": 9.1}


def test_period_summary_ties_go_to_newest(t):
    _, items, locs, m = t
    s = reports.period_summary(m, items, locs).first()
    assert (s.movement_count, s.total_lost) == (11, D("3.5"))
    assert (s.top_item_name, s.top_lost_item_name, s.top_location_name) == ("Copo", "Copo", "Apto 10")


def test_period_summary_of_nothing(t):
    _, items, locs, m = t
    s = reports.period_summary(m, items, locs, HistoryFilter(kind="nada")).first()
    assert tuple(s) == (0, D("0"), None, "-", None, "-", None, "-")


def test_alerts(t):
    _, items, locs, m = t
    rows = sorted((r.seq, r.kind, r.subject_id) for r in reports.report_alerts(m, items, locs).collect())
    assert rows == [(1, "loss", None), (2, "low_stock", 6), (3, "busiest_location", 2)]


def test_search_is_literal_and_reaches_category(t):
    cats, items, _, _ = t
    assert sorted(r.nome for r in catalog.search_items(items, cats, "CO").collect()) == ["Copo", "Panela"]
    assert catalog.search_items(items, cats, "c%").count() == 0


def test_period_includes_whole_end_day(t):
    _, _, _, m = t
    assert history.filter_movements(m, HistoryFilter(end_date="2024-01-06")).count() == 10
    assert history.filter_movements(m, HistoryFilter(start_date="2024-01-07")).count() == 1


def test_natural_order_of_apartments(t):
    _, _, locs, _ = t
    rows = catalog.natural_sort_apartments(locs).orderBy("position").collect()
    assert [r.nome for r in rows] == ["Apto 2", "apto 2B", "Apto 10"]


def test_recent_movements_and_overdraft(t):
    _, items, _, m = t
    assert [r.movement_id for r in history.recent_movements(m, items).orderBy("rank").collect()] == [11, 10, 9, 8, 7]
    over = [r.movement_id for r in ledger.running_balance(m).where("overdraft").collect()]
    assert over == [10]


def test_unused_items(t):
    _, items, _, m = t
    assert sorted(r.id for r in catalog.item_usage(items, m).where(~F.col("used")).collect()) == [3, 6]


def test_validation_cases(spark, t):
    _, _, _, m = t
    req = fixture.requests(spark, [
        (1, "MOVIMENTACAO", None, 1, 1, 2, "3", "Transferência", 0),
        (2, "MOVIMENTACAO", None, 1, 1, 2, "4", "Transferência", 1),
        (3, "MOVIMENTACAO", None, 1, 1, 1, "1", "Transferência", 2),
        (4, "MOVIMENTACAO", None, 1, 1, 1, "1", "Retorno", 3),
        (5, "MOVIMENTACAO", None, 2, None, None, "1", "Perda", 4),
        (6, "MOVIMENTACAO", None, 1, 2, None, "1", "Retorno", 5),
        (7, "MOVIMENTACAO", None, 1, None, None, "0", "Compra", 6),
        (8, "MOVIMENTACAO", None, 1, None, None, "-1", "Compra", 7),
        (9, "MOVIMENTACAO", None, 1, None, None, "abc", "Compra", 8),
        (10, "MOVIMENTACAO", None, 1, None, None, "1,5", "Compra", 9),
        (11, "MOVIMENTACAO", None, 1, None, None, "nan", "Compra", 10),
        (12, "MOVIMENTACAO", None, 1, None, None, "2.5", "Compra", 11),
        (13, "MOVIMENTACAO", 3, 1, 1, 2, "6", "Transferência", 12),
        (14, "MOVIMENTACAO", 3, 1, 1, 2, "7", "Transferência", 13),
        (15, "MOVIMENTACAO", None, None, None, None, "", None, 14),
    ])
    got = {r.request_id: list(r.errors) for r in validation.validate_movements(req, m).collect()}
    assert got == {1: [], 2: ["insufficient_stock"], 3: ["same_ends"], 4: [], 5: ["source_required"],
                   6: ["destination_required"], 7: ["not_positive"], 8: ["not_positive"], 9: ["not_a_number"],
                   10: ["not_a_number"], 11: ["not_a_number"], 12: [], 13: [], 14: ["insufficient_stock"],
                   15: ["kind_required", "item_required", "quantity_required"]}


def test_form_profiles(spark):
    req = fixture.requests(spark, [
        (1, "CARTAO_ITEM", None, 1, 1, 2, "4", "Transferência", 0),
        (2, "CARTAO_ITEM", None, 1, None, None, "2.5", "Compra", 1),
        (3, "CARTAO_ITEM", None, 1, None, None, "0", "Compra", 2),
        (4, "CARTAO_ITEM", None, 1, None, 0, "1", "Transferência", 3),
        (5, "APARTAMENTO", None, 1, 2, None, "1", "Transferência", 4),
        (6, "APARTAMENTO", None, 1, 2, 1, "-1", "Transferência", 5),
        (7, "PAINEL", None, 1, None, None, " 3 ", "Compra", 6),
        (8, "PAINEL", None, 1, None, None, None, "Compra", 7),
    ])
    got = {r.request_id: list(r.errors) for r in validation.validate_form_requests(req).collect()}
    assert got == {1: [], 2: ["not_a_number"], 3: ["not_positive"], 4: ["end_required"],
                   5: ["destination_required"], 6: [], 7: [], 8: ["quantity_required"]}


def test_stock_at_date(t):
    _, _, _, m = t
    got = {(r.item_id, r.location_id): r.balance for r in ledger.balances_at_date(m, "2024-01-02").collect()}
    assert got == {(1, 1): D("2"), (1, 2): D("3"), (2, 1): D("8"), (2, 2): D("12")}


def test_search_with_wildcards(t):
    cats, items, _, _ = t
    assert sorted(r.nome for r in catalog.search_items(items, cats, "c_p", wildcards=True).collect()) == ["Copo"]
    assert catalog.search_items(items, cats, "c_p").count() == 0


def test_busiest_apartment_skips_the_store(t):
    _, items, locs, m = t
    assert reports.period_summary(m, items, locs, apartments_only=True).first().top_location_name == "Apto 10"
    few = HistoryFilter(item_id=5)
    assert reports.period_summary(m, items, locs, few).first().top_location_name == "Inventário Geral"
    assert reports.period_summary(m, items, locs, few, apartments_only=True).first().top_location_name == "Apto 10"


def test_status_page_is_filtered_first(t):
    cats, items, _, m = t
    page = catalog.item_stock_status(items, cats, m, status="below", offset=2, limit=2).orderBy("position").collect()
    assert [(r.position, r.nome) for r in page] == [(3, "Panela"), (4, "Toalha")]


def test_differing_copies_are_duplicate_ids(spark, t):
    from stockledger.operators.integrity import integrity_violations

    cats, items, locs, m = t
    # A made-up second row for movement 3 that differs only by a null note vs an
    # empty one, and an exact copy of movement 4 that must not be reported.
    extra = m.where("id = 3").withColumn("observacao", F.lit("")).unionByName(m.where("id = 4"))
    rows = integrity_violations(cats, items, locs, m.unionByName(extra)).where("rule = 'duplicate_id'").collect()
    assert [(r.table_name, r.row_id) for r in rows] == [("movements", 3)]


def test_movement_faults_with_and_without_broadcast(spark, t):
    from stockledger.operators.integrity import movement_faults

    _, items, locs, m = t
    # Made-up faults: an unknown item, an unknown source next to end 0, and a missing kind; one is delivered twice.
    row = m.where("id = 3")
    bad = [row.withColumns({"id": F.lit(901).cast("bigint"), "item_id": F.lit(77777).cast("bigint")}),
           row.withColumns({"id": F.lit(902).cast("bigint"), "origem_id": F.lit(88888).cast("bigint"),
                            "destino_id": F.lit(0).cast("bigint")}),
           row.withColumns({"id": F.lit(903).cast("bigint"), "tipo": F.lit(None).cast("string")})]
    for b in [*bad, bad[0]]:
        m = m.unionByName(b)
    want = {("orphan_item", 901, "item_id", "77777"), ("orphan_source", 902, "origem_id", "88888"),
            ("null_required", 903, "tipo", None)}
    for keys in (0, 10):
        rows = [r for r in movement_faults(m, items, locs, keys).collect() if r.row_id > 900]
        assert len(rows) == 3 and {(r.rule, r.row_id, r.column_name, r.value) for r in rows} == want


def test_natural_order_edge_cases(spark):
    from stockledger.schema import LOCATIONS

    # Made-up apartment names: leading zeros tie by id, a 40-digit unit number
    # compares by value, and a name that is a prefix of another sorts first.
    names = ["Apto 10", "apto 007", "Apto 7", "Apto " + "9" * 40, "Apto " + "1" + "0" * 40, "Apto", "Apto 7B",
             "apto 7b", "10 Apto", "Apto 2"]
    t0 = fixture.T0
    locs = spark.createDataFrame([(i + 1, n, "APARTAMENTO", "DISPONIVEL", True, t0, t0) for i, n in enumerate(names)],
                                 LOCATIONS)
    got = [r.nome for r in catalog.natural_sort_apartments(locs).orderBy("position").collect()]
    assert got == ["10 Apto", "Apto", "Apto 2", "apto 007", "Apto 7", "Apto 7B", "apto 7b", "Apto 10",
                   "Apto " + "9" * 40, "Apto " + "1" + "0" * 40]


def test_stale_stock(t):
    _, _, locs, m = t
    got = {(r.item_id, r.location_id): r.days_idle for r in ledger.stale_stock(m, locs, min_days=2).collect()}
    assert got == {(1, 2): 3, (4, 2): 2}
