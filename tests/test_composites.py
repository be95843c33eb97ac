"""Composite jobs publish the same rows as the jobs they combine."""

from __future__ import annotations

from stockledger.operators.history import HistoryFilter
from stockledger.plans import history, jobs, stock
from tests.compare import rows_of_spark


def test_dashboard_outputs(spark, data_root, scratch):
    tables, out = f"{data_root}/odd", f"{scratch}/dashboard_odd"
    jobs.dashboard_refresh(spark, tables, out_dir=out)
    assert rows_of_spark(spark.read.parquet(f"{out}/critical_items")) == rows_of_spark(
        stock.critical_items(spark, tables, k=5))
    assert rows_of_spark(spark.read.parquet(f"{out}/recent_movements")) == rows_of_spark(
        history.recent_movements(spark, tables))


def test_period_report_outputs(spark, data_root, scratch):
    tables, out = f"{data_root}/odd", f"{scratch}/period_odd"
    flt = HistoryFilter(start_date="2020-01-01", end_date="2023-12-31", location_id=1)
    summary = jobs.period_report(spark, tables, flt, out_dir=out)
    assert rows_of_spark(summary) == rows_of_spark(history.period_summary(spark, tables, flt))
    assert rows_of_spark(spark.read.parquet(f"{out}/loss_report")) == rows_of_spark(
        history.loss_report(spark, tables, flt))
    assert rows_of_spark(spark.read.parquet(f"{out}/alerts")) == rows_of_spark(
        history.report_alerts(spark, tables, flt))
    assert rows_of_spark(spark.read.parquet(f"{out}/first_page")) == rows_of_spark(
        history.page_movements(spark, tables, flt, 0, 10))


def test_catalog_changes_keep_every_row(spark, data_root, scratch):
    tables, out = f"{data_root}/odd", f"{scratch}/catalog_odd"
    summary = {r.table_name: r for r in jobs.apply_catalog_changes(spark, tables, out_dir=out).collect()}
    from stockledger.operators import maintenance
    from stockledger.sources.tables import Tables

    t = Tables(spark, tables)
    upserted = maintenance.upsert_items(t.catalog_changes, t.stock_items, t.categories).count()
    located = maintenance.add_apartments(t.catalog_changes, t.locations, t.categories).count()
    assert summary["stock_items"].rows == upserted
    assert summary["locations"].rows == located
    assert summary["categories"].rows == maintenance.change_categories(t.catalog_changes, t.categories,
                                                                       t.locations).count()
    items = spark.read.parquet(f"{out}/stock_items")
    assert items.select("id").distinct().count() == items.count()


def test_no_changes_change_nothing(spark, data_root, scratch):
    import os
    import tempfile

    import pyarrow.parquet as pq

    # The given tables with an empty list of catalog changes (test input derived from them).
    folder = tempfile.mkdtemp(prefix="run-nochange-", dir="/tmp")
    for name in ("stock_items", "locations", "categories", "catalog_changes"):
        t = pq.read_table(f"{data_root}/odd/{name}.parquet")
        pq.write_table(t.slice(0, 0) if name == "catalog_changes" else t, os.path.join(folder, f"{name}.parquet"))
    summary = {r.table_name: r for r in jobs.apply_catalog_changes(spark, folder, out_dir=f"{scratch}/nochange").collect()}
    assert all(r.changed == 0 for r in summary.values()), summary
