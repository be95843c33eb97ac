"""Each job with a reference statement returns the same rows as DuckDB running
that statement over the same tables."""

from __future__ import annotations

import pytest

from stockledger.plans import history, requests
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
# Reads a relational database that the tests do not build; checked through the entry module.
NOT_HERE = {"import_database_tables"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alert_figures(spark, data_root, folder):
    from stockledger.plans.oracle import figure_queries

    tables = f"{data_root}/{folder}"
    got = rows_of_spark(history.report_alerts(spark, tables).drop("message"))
    want = rows_of_duck(duck(tables), figure_queries()["report_alerts"])
    assert got == want, diff(got, want)
