"""Catalog maintenance, legacy upgrades and name consolidation."""

from __future__ import annotations

import datetime as dt
import random
import itertools
import re
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockledger.functions.text import fold_text
from stockledger.operators import consolidate, maintenance
from stockledger.schema import LEGACY_MOVEMENTS, STOCK_ITEMS
from stockledger.sources.tables import Tables

NOW = dt.datetime(2026, 12, 31)


def test_legacy_dates(spark):
    texts = ["2017-05-10 10:39:54.980120", "2017-05-10 10:39:54", " 2015-07-11 ", "31/12/2016", "2015-02-30",
             "31/31/2016", "ontem", "", None, "2016-06-23 25:00:00", "2016-02-29"]
    rows = [(i, 1, None, 1, None, "Compra", None, s) for i, s in enumerate(texts)]
    df = spark.createDataFrame(rows, LEGACY_MOVEMENTS)
    got = {r.id: (r.created_at, r.date_status) for r in maintenance.upgrade_legacy_movements(df, NOW).collect()}
    assert got[0] == (dt.datetime(2017, 5, 10, 10, 39, 54, 980120), "parsed")
    assert got[1] == (dt.datetime(2017, 5, 10, 10, 39, 54), "parsed")
    assert got[2] == (dt.datetime(2015, 7, 11), "parsed")
    assert got[3] == (dt.datetime(2016, 12, 31), "parsed")
    assert got[10] == (dt.datetime(2016, 2, 29), "parsed")
    for i in (4, 5, 6, 9):
        assert got[i] == (NOW, "invalid"), texts[i]
    assert got[7] == (NOW, "missing") and got[8] == (NOW, "missing")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalize_categories_is_idempotent(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    items, cats = maintenance.normalize_categories(t.stock_items, t.categories)
    again, cats2 = maintenance.normalize_categories(items.select(*STOCK_ITEMS.fieldNames()),
                                                    cats.withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
                                                    .withColumn("updated_at", F.lit(None).cast("timestamp_ntz")))
    a = {(r.id, r.categoria, r.category_id) for r in items.collect()}
    b = {(r.id, r.categoria, r.category_id) for r in again.collect()}
    assert a == b
    assert cats.count() == cats2.count()
    # Every non-null category text is now a category name, and every such item is linked.
    names = {r.nome: r.id for r in cats.collect()}
    for _, text, cid in a:
        if text is not None:
            assert text in names and cid is not None


def _category_replay(changes, categories, locations):
    live = {r.id: r.nome for r in categories}
    taken = {r.nome for r in categories}
    next_id = max(live) + 1
    for c in sorted(changes, key=lambda c: (c.requested_at, c.change_id)):
        if c.entity != "category":
            continue
        if c.action == "add":
            if c.nome and c.nome not in taken:
                live[next_id] = c.nome
                next_id += 1
            if c.nome:
                taken.add(c.nome)
        elif c.action == "rename":
            if c.category_id in live and c.nome is not None and not any(
                    k != c.category_id and v == c.nome for k, v in live.items()):
                live[c.category_id] = c.nome
        elif c.action == "delete":
            live.pop(c.category_id, None)
    return live


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_changes_match_replay(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    got = {r.id: r.nome for r in maintenance.change_categories(t.catalog_changes, t.categories, t.locations).collect()}
    assert got == _category_replay(t.catalog_changes.collect(), t.categories.collect(), t.locations.collect())


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _brute_canonical(items):
    folded = {i: fold_text(n) for i, n in items}
    parent = {i: i for i in folded}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for i, f in folded.items():
        groups[tuple(re.findall("[0-9]+", f))].append(i)
    for g in groups.values():
        for a, b in itertools.combinations(sorted(g), 2):
            if abs(len(folded[a]) - len(folded[b])) <= 2 and _lev(folded[a], folded[b]) <= 2:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for i in folded:
        comp[find(i)].append(i)
    return {i: min(comp[find(i)]) for i in folded}


def test_consolidation_on_made_up_variants(spark):
    # Names made up for the test: accents, case, blank runs, one- and two-letter
    # edits, a chain, digits that must match, and a far-off name.
    names = ["Cadeira Madeira", "cadeira  madeira ", "Cadéira Madeira", "Cadeira Madeir", "Cadeira Madei",
             "Cadeira Mad", "Copo 200ml", "Copo 300ml", "copo 200 ml", "Sofá", "sofa", "Mesa"]
    t0 = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(i + 1, n, None, None, None, True, t0, t0) for i, n in enumerate(names)], STOCK_ITEMS)
    got = {r.id: r.canonical_id for r in consolidate.consolidate_item_names(df).collect()}
    assert got == _brute_canonical([(i + 1, n) for i, n in enumerate(names)])
    assert got[6] == 1 and got[8] == 8 and got[11] == 10


def test_consolidation_matches_brute_force(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    got = {r.id: r.canonical_id for r in consolidate.consolidate_item_names(t.stock_items).collect()}
    assert got == _brute_canonical([(r.id, r.nome) for r in t.stock_items.collect()])


def test_common_words_form_no_pairs(spark):
    # Made-up names of one length that all begin and end alike; each has a twin with one other letter.
    r = random.Random(3)
    stems = ["".join(r.choice("bcdfghjklmnpqrstvwxz") for _ in range(12)) for _ in range(300)]
    names = [f"cadeira {x} madeira" for s in stems for x in (s, s[:5] + "y" + s[6:])]
    df = spark.createDataFrame([(i, n, "") for i, n in enumerate(names)], "rep bigint, folded string, digits string")
    assert consolidate.candidate_pairs(df).count() < 2 * len(names)
    assert {(p.a, p.b) for p in consolidate.similar_pairs(df).collect()} == {(i, i + 1) for i in range(0, 600, 2)}


def test_many_keys_of_a_small_catalog_are_not_broadcast(spark, sf0001):
    # A catalog whose files are small still has 65 keys a name.
    names = Tables(spark, sf0001).stock_items.select(F.col("id").alias("rep"), F.lower("nome").alias("folded"), F.lit("").alias("digits"))
    plan = consolidate.candidate_pairs(names)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


EVENTS = st.lists(st.tuples(st.sampled_from(["add", "rename", "rename", "rename", "delete"]), st.integers(1, 6),
                            st.sampled_from(["A", "B", "C", "D", None, ""])), min_size=1, max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=EVENTS)
def test_category_changes_match_replay_on_crowded_names(spark, events):
    # Made-up change requests over four names, so renames often collide, swap
    # names, reuse freed names or target deleted categories.
    from stockledger.schema import CATALOG_CHANGES, CATEGORIES, LOCATIONS

    t0 = dt.datetime(2024, 1, 1)
    cats = spark.createDataFrame([(1, "A", t0, t0), (2, "B", t0, t0), (3, "C", t0, t0)], CATEGORIES)
    locs = spark.createDataFrame([], LOCATIONS)
    rows = [(i, "category", action, None, None, cid, name, None, t0 + dt.timedelta(minutes=i // 2))
            for i, (action, cid, name) in enumerate(events, 1)]
    changes = spark.createDataFrame(rows, CATALOG_CHANGES)
    got = {r.id: r.nome for r in maintenance.change_categories(changes, cats, locs).collect()}
    assert got == _category_replay(changes.collect(), cats.collect(), [])
