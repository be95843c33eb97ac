"""Connected components against a union-find on graphs built here."""

from __future__ import annotations

import random

import pytest

from stockledger.operators.components import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        x, y = root(a), root(b)
        parent[max(x, y)] = min(x, y)
    return {v: root(v) for v in parent}


def chain(n, seed):
    ids = list(range(1, n + 1))
    random.Random(seed).shuffle(ids)
    return list(zip(ids, ids[1:]))


@pytest.mark.parametrize("edges", [
    [],
    [(5, 5)],
    [(2, 1), (1, 2), (7, 9), (9, 8)],
    chain(400, 1),
    [(0, i) for i in range(1, 300)] + [(1000, i) for i in range(1001, 1300)],
    [(random.Random(i).randrange(500), random.Random(-i).randrange(500)) for i in range(1, 400)],
])
def test_smallest_id_labels_each_component(spark, edges):
    table = spark.createDataFrame(edges, "a bigint, b bigint")
    for few in (30, 1000):  # contracted first, or solved at once
        got = connected_components(table, few)
        assert {r["v"]: r["label"] for r in got.collect()} == union_find(edges)
