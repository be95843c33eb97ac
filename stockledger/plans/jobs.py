"""Jobs that write tables or published files.

Each takes the SparkSession, the folder of input tables and an optional output
folder; without one it writes under a fresh folder of the shared root (see
``stockledger.sources.output``). Every job returns a DataFrame read back from
what it wrote, so the returned result is exactly what was published.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators import (admission, catalog, corrections, history, integrity, ledger, maintenance, periods,
                                   reorder, reports, validation)
from stockledger.operators.history import NO_FILTER, HistoryFilter
from stockledger.operators.maintenance import DEFAULT_MIGRATION_TIME
from stockledger.operators.positions import per_key_position
from stockledger.schema import BALANCE, LABEL_NO_ITEMS, MOVEMENTS, STORE_ID
from stockledger.sources.output import new_run_dir, publish, write_csv, write_table
from stockledger.sources.tables import Tables


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


# -- ledger -------------------------------------------------------------------------------------------------

def load_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None, table_name: str | None = None,
                buckets: int | None = None) -> DataFrame:
    """Read the movement files with the declared schema, drop redelivered copies
    (one row per id, columns unchanged) and write the typed ledger table.

    By default the output is Parquet range-partitioned and sorted by id, so a rerun
    on the same input writes the same rows and later jobs can prune files by id.
    With ``table_name`` it is registered as a catalog table bucketed (and sorted)
    by id in ``buckets`` buckets (default: the shuffle partition count); jobs that
    read it through ``Tables(..., ledger_table=table_name)`` drop copies without a
    shuffle."""
    out = _out(spark, "ledger", out_dir)
    rows = Tables(spark, tables_dir).movements.dropDuplicates(["id"])
    if table_name:
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows.write.bucketBy(n, "id").sortBy("id").option("path", out).saveAsTable(table_name)
        return spark.table(table_name).select(*MOVEMENTS.fieldNames())
    # dealt by ranges of id first, copies meet and are dropped without a second shuffle
    ranges = Tables(spark, tables_dir).movements.repartitionByRange("id")
    write_table(ranges.dropDuplicates(["id"]).sortWithinPartitions("id"), out)
    return spark.read.schema(MOVEMENTS).parquet(out)


def integrity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken keys, names, required values and references in the stored tables."""
    t = Tables(spark, tables_dir)
    return integrity.integrity_violations(t.categories, t.stock_items, t.locations, t.movements)


# -- dashboard and reports ----------------------------------------------------------------------------------

def dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      store_id: int = STORE_ID) -> DataFrame:
    """Recompute the dashboard: headline counts, the five most critical items at the
    store and the five newest movements, written side by side; returns the counts."""
    t = Tables(spark, tables_dir)
    out = _out(spark, "dashboard", out_dir)
    kpis = reorder.dashboard_kpis(t.stock_items, t.locations, t.movements, store_id).select(
        "active_items", "active_apartments", F.col("critical").alias("critical_count"),
        F.col("movements").alias("movement_count"))
    write_table(reorder.critical_items(t.stock_items, t.movements, 5, store_id), f"{out}/critical_items")
    write_table(history.recent_movements(t.movements, t.stock_items, 5), f"{out}/recent_movements")
    write_table(kpis, f"{out}/kpis")
    return spark.read.parquet(f"{out}/kpis")


def period_report(spark: SparkSession, tables_dir: str, flt: HistoryFilter = NO_FILTER,
                  out_dir: str | None = None) -> DataFrame:
    """The report screen for a filter: the one-row period summary (returned), the
    loss report for the same filters but kind, the alert rows and the first page
    of ten history rows, all over every matching row."""
    t = Tables(spark, tables_dir)
    out = _out(spark, "period_report", out_dir)
    write_table(reports.loss_report(t.movements, t.stock_items, flt), f"{out}/loss_report")
    write_table(reports.report_alerts(t.movements, t.stock_items, t.locations, flt), f"{out}/alerts")
    write_table(history.page_movements(t.movements, flt, 0, 10), f"{out}/first_page")
    write_table(reports.period_summary(t.movements, t.stock_items, t.locations, flt), f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def _publish_history(rows: DataFrame, out: str) -> DataFrame:
    """Write the dataset (Parquet, typed) and the human export (CSV, gzipped: it repeats
    every name), both in the order of ``rows``, which are kept on disk in between, so that
    they are sorted and named once."""
    rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        write_table(rows, f"{out}/data")
        write_csv(rows, f"{out}/csv", compression="gzip")
    finally:
        rows.unpersist()
    return rows.sparkSession.read.parquet(f"{out}/data")


def movement_export(spark: SparkSession, tables_dir: str, flt: HistoryFilter = NO_FILTER,
                    out_dir: str | None = None) -> DataFrame:
    """Export the filtered history, newest first, names resolved. An empty result is
    an error and publishes nothing."""
    t = Tables(spark, tables_dir)
    wanted = flt.predicate()
    if (t.movements if wanted is None else t.movements.where(wanted)).isEmpty():
        raise ValueError("no movement matches the filter; nothing exported")
    rows = history.movement_export_rows(t.movements, t.stock_items, t.locations, flt)
    return _publish_history(rows, _out(spark, "movement_export", out_dir))


def movement_digest(spark: SparkSession, tables_dir: str, flt: HistoryFilter = NO_FILTER,
                    out_dir: str | None = None) -> DataFrame:
    """Publish the compact printable history (may be empty)."""
    t = Tables(spark, tables_dir)
    rows = history.movement_digest_rows(t.movements, t.stock_items, t.locations, flt)
    return _publish_history(rows, _out(spark, "movement_digest", out_dir))


def apartment_stock_rows(movements: DataFrame, items: DataFrame, categories: DataFrame, locations: DataFrame,
                         location_ids: list[int] | None = None) -> DataFrame:
    """Per requested location (default: every row of ``locations``) its active items
    with a positive balance, by item name then id, with a placeholder row when empty."""
    wanted = locations.select(F.col("id").alias("location_id"))
    if location_ids is not None:
        wanted = wanted.where(F.col("location_id").isin(list(location_ids)))
    bal = ledger.balances(movements, location_ids).where(F.col("balance") > 0).join(
        wanted, "location_id", "left_semi")
    active = catalog.items_with_category(items.where(F.col("ativo") == F.lit(True)), categories).select(
        F.col("id").alias("item_id"), F.col("nome").alias("item"), F.col("category_label").alias("categoria"))
    rows = bal.join(active, "item_id")
    ranked = per_key_position(
        rows, "location_id", [F.col("location_id").asc(), F.col("item").asc(), F.col("item_id").asc()])
    stocked = ranked.select("location_id", "position", "item_id", "item", "categoria",
                            F.col("balance").alias("quantidade"))
    empty = wanted.join(stocked.select("location_id").distinct(), "location_id", "left_anti").select(
        "location_id", F.lit(1).cast("bigint").alias("position"), F.lit(None).cast("bigint").alias("item_id"),
        F.lit(LABEL_NO_ITEMS).alias("item"), F.lit("-").alias("categoria"),
        F.lit(0).cast(BALANCE).alias("quantidade"))
    return stocked.unionByName(empty)


def apartment_stock_export(spark: SparkSession, tables_dir: str, location_ids: list[int] | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Write each requested location's stock as its own file set
    (``location_id=<id>/``), published together when the job commits."""
    t = Tables(spark, tables_dir)
    out = _out(spark, "apartment_stock", out_dir)
    rows = apartment_stock_rows(t.movements, t.stock_items, t.categories, t.locations, location_ids)
    data = spark.read.parquet(write_table(rows, f"{out}/data"))
    write_csv(data.repartition("location_id").sortWithinPartitions("location_id", "position"), f"{out}/csv",
              partition_by=["location_id"])
    return data


# -- requests -----------------------------------------------------------------------------------------------

def record_movement_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             store_id: int = STORE_ID) -> DataFrame:
    """Validate submitted requests per entry form, admit new movement-form requests
    in order against stock, apply accepted amendments, append accepted new rows to
    the next ledger version and quarantine every rejected request with its errors.
    Returns one decision row per request."""
    t = Tables(spark, tables_dir)
    out = _out(spark, "record_requests", out_dir)
    req, moves = t.movement_requests, t.movements
    new_move = admission.admit_movements(req, moves, store_id).select("request_id", "accepted", "errors")
    edits = validation.validate_movements(req.where(F.col("edit_of").isNotNull()), moves, store_id).select(
        "request_id", "quantity", "accepted", "errors")
    write_table(edits, f"{out}/amendment_checks")
    edits = spark.read.parquet(f"{out}/amendment_checks")
    forms = validation.validate_form_requests(req).select("request_id", "accepted", "errors")
    decisions = new_move.unionByName(edits.drop("quantity")).unionByName(forms)
    write_table(decisions, f"{out}/decisions")
    decided = spark.read.parquet(f"{out}/decisions")
    accepted_new = decided.where("accepted").join(req.where(F.col("edit_of").isNull()).select("request_id"),
                                                  "request_id").select("request_id")
    appended = maintenance.append_movements(req, moves, store_id, accepted=accepted_new)
    write_table(appended, f"{out}/appended")
    amended = maintenance.amend_movements(req, moves, store_id,
                                          accepted=edits.where("accepted").select("request_id", "quantity"))
    new_rows = spark.read.parquet(f"{out}/appended").select(*MOVEMENTS.fieldNames())
    write_table(amended.unionByName(new_rows), f"{out}/ledger")
    quarantine = decided.where(~F.col("accepted")).join(req, "request_id")
    write_table(quarantine, f"{out}/quarantine")
    ids = spark.read.parquet(f"{out}/appended").select("request_id", F.col("id").alias("movement_id"))
    return decided.join(req.select("request_id", "formulario", "edit_of"), "request_id").join(
        ids, "request_id", "left").select(
        "request_id", "formulario", "accepted", "errors",
        F.coalesce("movement_id", F.when(F.col("accepted"), F.col("edit_of"))).alias("movement_id"))


# -- catalog maintenance ------------------------------------------------------------------------------------

def apply_catalog_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the requested catalog changes and write the next items, locations and
    categories. Items: validated upserts, then activity toggles, then category
    renames and deletions carried through. Returns (table_name, rows, changed)."""
    t = Tables(spark, tables_dir)
    out = _out(spark, "catalog_changes", out_dir)
    ch = t.catalog_changes
    hist = maintenance.category_history(ch, t.categories, t.locations)
    write_table(hist, f"{out}/category_history")
    hist = spark.read.parquet(f"{out}/category_history")
    cats = hist.where(F.col("deleted_at").isNull()).select("id", "nome", "created_at", "updated_at")
    items = maintenance.upsert_items(ch, t.stock_items, t.categories)
    locs = maintenance.add_apartments(ch, t.locations, t.categories)
    toggles = maintenance.toggle_flags(ch, items, locs)
    flags = toggles.select("entity", "id", F.col("ativo").alias("_a"), F.col("status_ocupacao").alias("_s"),
                           F.col("updated_at").alias("_u"))
    # Each step stamps the rows it changes; a row changed by several keeps the latest time.
    items = items.join(flags.where("entity = 'item'").drop("entity", "_s"), "id", "left").select(
        "id", "nome", "categoria", "category_id", "quantidade_minima", F.col("_a").alias("ativo"), "created_at",
        F.greatest("_u", "updated_at").alias("updated_at"))
    items = maintenance.carry_categories_to_items(items, ch, hist, keep_later=True)
    locs = locs.join(flags.where("entity = 'location'").drop("entity"), "id", "left").select(
        "id", "nome", "tipo", F.col("_s").alias("status_ocupacao"), F.col("_a").alias("ativo"), "created_at",
        F.greatest("_u", "updated_at").alias("updated_at"))
    write_table(cats, f"{out}/categories")
    write_table(items, f"{out}/stock_items")
    write_table(locs, f"{out}/locations")
    parts = []
    for name, before in (("categories", t.categories), ("stock_items", t.stock_items), ("locations", t.locations)):
        after = spark.read.parquet(f"{out}/{name}")
        same = [after[c].eqNullSafe(before[c]) for c in after.columns]
        changed = after.join(before, same, "left_anti").count()
        parts.append((name, after.count(), changed))
    return spark.createDataFrame(parts, "table_name string, rows bigint, changed bigint")


def migrate_legacy_database(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Bring the legacy items and ledger to the current schema: category ids linked
    (missing categories created), audit times set, movement times taken from the
    text dates where they parse, and item names normalised (edge blanks trimmed,
    inner blank runs collapsed). Writes categories, items, movements and the rows
    whose date did not parse; returns (table_name, rows, flagged)."""
    t = Tables(spark, tables_dir)
    out = _out(spark, "legacy_migration", out_dir)
    now = now if now is not None else DEFAULT_MIGRATION_TIME
    items, cats = maintenance.upgrade_legacy_items(t.legacy_items, t.categories, now)
    items = items.withColumn("_raw", F.col("nome")).withColumn(
        "nome", F.regexp_replace(F.regexp_replace(F.col("nome"), r"\s+", " "), r"^ | $", ""))
    moves = maintenance.upgrade_legacy_movements(t.legacy_movements, now)
    write_table(cats, f"{out}/categories")
    write_table(items.drop("_raw"), f"{out}/stock_items")
    write_table(moves.drop("date_status"), f"{out}/movements")
    write_table(moves.where(F.col("date_status") != "parsed"), f"{out}/unparsed_dates")
    renamed = items.where(F.col("nome") != F.col("_raw")).count()
    parts = [
        ("categories", spark.read.parquet(f"{out}/categories").count(), 0),
        ("stock_items", spark.read.parquet(f"{out}/stock_items").count(), renamed),
        ("movements", spark.read.parquet(f"{out}/movements").count(),
         spark.read.parquet(f"{out}/unparsed_dates").count()),
    ]
    return spark.createDataFrame(parts, "table_name string, rows bigint, flagged bigint")


def import_database_tables(spark: SparkSession, url: str, out_dir: str | None = None, num_partitions: int = 8,
                           properties: dict | None = None) -> DataFrame:
    """Read categories, items, locations and movements from a relational database in
    parallel id ranges and write them as typed Parquet tables (``<out>/<table>``).
    Returns (table_name, rows)."""
    from stockledger.sources.jdbc import import_tables

    out = _out(spark, "database_import", out_dir)
    frames = import_tables(spark, url, num_partitions=num_partitions, properties=properties)
    parts = []
    for name, df in frames.items():
        write_table(df, f"{out}/{name}")
        parts.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(parts, "table_name string, rows bigint")



# -- corrected and closed ledgers ---------------------------------------------------------------------------

def corrected_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ledger as it stands after all corrections."""
    t = Tables(spark, tables_dir)
    out = _out(spark, "corrected_ledger", out_dir)
    return spark.read.parquet(write_table(corrections.corrected_ledger(t.movements, t.ledger_corrections), out))


def close_ledger(spark: SparkSession, tables_dir: str, day: dt.date | None = None, out_dir: str | None = None) -> DataFrame:
    """Close the books at the end of ``day`` (default: the last day of the year before the
    newest movement's). The closed movements go to ``archive``; the others and an opening
    entry for every balance become the new ``ledger``, which appears only once its balances
    are found to equal those of the old one. The old ledger stays as it is."""
    movements = Tables(spark, tables_dir).movements
    day = day or periods.last_year_end(movements)
    out = _out(spark, "close_ledger", out_dir)
    write_table(ledger.distinct_movements(movements.where(periods.closed_on(day))), f"{out}/archive")
    candidate = write_table(periods.new_ledger(movements, day), f"{out}/unchecked")
    wrong = periods.differing_balances(movements, spark.read.parquet(candidate)).first()
    if wrong is not None:
        raise ValueError(f"the new ledger changes a balance: {wrong}")
    return spark.read.parquet(publish(spark, candidate, f"{out}/ledger"))


def items_screen(spark: SparkSession, tables_dir: str, term: str | None = None, category: str | None = None,
                 status: str | None = None, offset: int = 0, limit: int | None = None, out_dir: str | None = None,
                 store_id: int = STORE_ID) -> DataFrame:
    """One page of the items screen (returned) and the counts above it, all and critical items."""
    t = Tables(spark, tables_dir)
    out = _out(spark, "items_screen", out_dir)
    write_table(reorder.catalog_kpis(t.stock_items, t.movements, store_id), f"{out}/kpis")
    page = catalog.items_screen(t.stock_items, t.categories, t.movements, term, category, status, offset, limit, store_id)
    return spark.read.parquet(write_table(page, f"{out}/page"))
