"""Exports of large ledgers: places, partitions and what is computed again."""

from __future__ import annotations

import csv
import glob
import gzip
import random

import pytest
from pyspark.sql import functions as F

from stockledger.operators import history, positions
from stockledger.plans import jobs
from stockledger.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_places_over_several_ranges_without_copies(spark, monkeypatch):
    # Made-up rows with ties, missing times and copies.
    monkeypatch.setattr(positions, "ROWS_PER_TASK", 50)
    r = random.Random(4)
    rows = [(i, r.choice([None, *range(9)]), f"n{i}") for i in range(400)]
    df = spark.createDataFrame(rows + rows[::3], "id int, at int, name string").repartition(7)
    got = positions.distinct_in_order(df, [F.col("at").desc_nulls_first(), F.col("id").desc()]).collect()
    expected = sorted(rows, key=lambda x: (x[1] is None, x[1] or 0, x[0]), reverse=True)
    assert sorted((g["position"], g["id"], g["at"], g["name"]) for g in got) == [(n, *x) for n, x in enumerate(expected, 1)]


def test_tasks_that_drop_copies_have_a_bounded_share(spark, sf0001, monkeypatch):
    monkeypatch.setattr(positions, "ROWS_PER_TASK", 100)
    t = Tables(spark, sf0001)
    parts = -(-t.movements.count() // 100)
    assert parts > 8 and f", {parts})" in _plan(history.enrich_movements(t.movements, t.stock_items, t.locations))


def test_location_files_are_made_from_the_saved_rows(spark, sf0001, monkeypatch):
    written = []
    write = jobs.write_csv
    monkeypatch.setattr(jobs, "write_csv", lambda df, *a, **k: written.append(_plan(df)) or write(df, *a, **k))
    jobs.apartment_stock_export(spark, sf0001)
    assert len(written) == 1 and "Join" not in written[0] and "Aggregate" not in written[0]


def test_digest_is_written_compressed_and_in_order(spark, sf0001, scratch):
    out = f"{scratch}/digest_files"
    data = jobs.movement_digest(spark, sf0001, out_dir=out)
    files = spark.read.option("header", True).csv(f"{out}/csv").select("position", F.col("_metadata.file_name").alias("f"))
    ranges = sorted((r["f"], r["a"], r["b"]) for r in files.groupBy("f").agg(
        F.min(F.col("position").cast("int")).alias("a"), F.max(F.col("position").cast("int")).alias("b")).collect())
    assert ranges[0][1] == 1 and ranges[-1][2] == data.count() and all(f.endswith(".csv.gz") for f, _, _ in ranges)
    assert all(x[2] < y[1] for x, y in zip(ranges, ranges[1:]))


@pytest.mark.parametrize("broadcast_names", [history.BROADCAST_NAMES, 0])
def test_history_is_sorted_and_named_once(spark, sf0001, scratch, monkeypatch, broadcast_names):
    monkeypatch.setattr(positions, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(history, "BROADCAST_NAMES", broadcast_names)
    written = []
    write = jobs.write_csv
    monkeypatch.setattr(jobs, "write_csv", lambda df, *a, **k: written.append(_plan(df)) or write(df, *a, **k))
    out = f"{scratch}/history_{broadcast_names}"
    n = jobs.movement_digest(spark, sf0001, out_dir=out).count()
    assert len(written) == 1 and "InMemoryTableScan" in written[0].split("+-")[1]
    places = []
    for file in sorted(glob.glob(f"{out}/csv/part-*")):
        with gzip.open(file, "rt", encoding="utf-8", newline="") as lines:
            places += [int(row["position"]) for row in csv.DictReader(lines)]
    assert places == list(range(1, n + 1))
