"""Single rules on hand-written rows, with their expected results."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from stockledger.operators.admission import admit_movements
from stockledger.operators.maintenance import amend_movements, normalize_categories
from stockledger.operators.reports import type_share
from stockledger.operators.validation import validate_form_requests
from stockledger.plans import requests as request_jobs
from stockledger.schema import MOVEMENT_REQUESTS, MOVEMENTS
from stockledger.sources.tables import Tables


def rows(spark, schema, *given):
    return spark.createDataFrame([tuple(g.get(f.name) for f in schema.fields) for g in given], schema)


def test_outgoing_requests_from_place_0_lack_stock(spark):
    request = {"request_id": 1, "formulario": "MOVIMENTACAO", "item_id": 5, "origem_id": 0, "quantidade": "2",
               "tipo": "Perda", "requested_at": dt.datetime(2025, 1, 1)}
    got = admit_movements(rows(spark, MOVEMENT_REQUESTS, request), rows(spark, MOVEMENTS)).first()
    assert not got["accepted"]
    assert "insufficient_stock" in got["errors"]


def test_shares_are_rounded_once(spark):
    kinds = spark.range(10_000).selectExpr("id", "if(id < 1235, 'Compra', 'Perda') as tipo", "1L as item_id",
                                           "1L as origem_id", "2L as destino_id", "cast(1 as decimal(18,3)) as quantidade",
                                           "'' as observacao", "timestamp_ntz'2025-01-01' as created_at",
                                           "timestamp_ntz'2025-01-01' as updated_at")
    assert {r["tipo"]: r["pct"] for r in type_share(kinds).collect()} == {"Compra": 12.4, "Perda": 87.7}


def test_existing_categories_stay_whole_and_link_once(spark):
    categories = spark.sql("select * from values (1L, 'Cama', timestamp_ntz'2020-01-01', timestamp_ntz'2020-01-02'), "
                           "(2L, 'Cama', null, null) as t(id, nome, created_at, updated_at)")
    items = spark.createDataFrame([(7, "Cama", None), (8, "Mesa", None)], "id bigint, categoria string, category_id bigint")
    linked, after = normalize_categories(items, categories)
    assert {(r["id"], r["category_id"]) for r in linked.collect()} == {(7, 1), (8, 3)}
    assert after.columns == categories.columns
    assert categories.exceptAll(after).count() == 0


def test_item_card_shows_the_fraction_it_refuses(spark):
    request = {"request_id": 1, "formulario": "CARTAO_ITEM", "quantidade": "2.5", "tipo": "Perda", "origem_id": 1}
    got = validate_form_requests(rows(spark, MOVEMENT_REQUESTS, request)).first()
    assert (got["quantity"], got["errors"], got["accepted"]) == (Decimal("2.500"), ["not_a_number"], False)


def test_last_amendment_replaces_all_fields(spark):
    day = dt.datetime(2025, 1, 1)
    old = {"item_id": 5, "destino_id": 1, "quantidade": Decimal(9), "tipo": "Compra", "observacao": "first",
           "created_at": day, "updated_at": day}
    edit = {"formulario": "MOVIMENTACAO", "edit_of": 10, "item_id": 6, "tipo": "Perda", "origem_id": 1}
    first = edit | {"request_id": 2, "quantidade": "3", "observacao": "x", "requested_at": day.replace(day=2)}
    last = edit | {"request_id": 1, "quantidade": "4", "requested_at": day.replace(day=3)}
    accepted = spark.createDataFrame([(1, Decimal(4)), (2, Decimal(3))], "request_id bigint, quantity decimal(18,3)")
    got = amend_movements(rows(spark, MOVEMENT_REQUESTS, first, last),
                          rows(spark, MOVEMENTS, old | {"id": 10}, old | {"id": 11}), accepted=accepted)
    found = {r["id"]: r.asDict() for r in got.collect()}
    assert found[11] == old | {"id": 11, "origem_id": None}
    assert found[10] == {"id": 10, "item_id": 6, "origem_id": 1, "destino_id": None, "quantidade": Decimal(4),
                         "tipo": "Perda", "observacao": "", "created_at": day, "updated_at": day.replace(day=3)}


def test_appending_writes_only_new_rows(spark, data_root, scratch):
    tables, out = f"{data_root}/odd", f"{scratch}/append_odd"
    added = request_jobs.append_movements(spark, tables, out_dir=out)
    assert sorted(os.listdir(out)) == ["appended", "decisions", "quarantine"]
    before = Tables(spark, tables).movements
    after = Tables(spark, tables, added_movements=(f"{out}/appended",)).movements
    assert after.count() == before.count() + added.count() > before.count()
    assert after.agg({"id": "max"}).first()[0] == added.agg({"id": "max"}).first()[0]
