"""Validation and catalog-maintenance jobs over the tables in ``tables_dir``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators import admission, audit, maintenance, validation
from stockledger.operators.maintenance import DEFAULT_MIGRATION_TIME
from stockledger.schema import STORE_ID
from stockledger.sources.output import new_run_dir, write_table
from stockledger.sources.tables import Tables



def apply_movement_defaults(spark: SparkSession, tables_dir: str, store_id: int = STORE_ID) -> DataFrame:
    """Requests with the movement form's kind-dependent end defaults applied."""
    r = validation.apply_movement_defaults(Tables(spark, tables_dir).movement_requests, store_id)
    return r.select("request_id", "formulario", "item_id", "origem_id", "destino_id", "quantidade", "tipo")


def validate_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement-form requests under the full rules, each against the committed ledger."""
    t = Tables(spark, tables_dir)
    return validation.validate_movements(t.movement_requests, t.movements)


def validate_form_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-card, apartment and dashboard requests under their own rules."""
    return validation.validate_form_requests(Tables(spark, tables_dir).movement_requests)


def check_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outgoing requests against their source's current balance."""
    t = Tables(spark, tables_dir)
    return validation.check_stock(t.movement_requests, t.movements)


def admit_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New movement-form requests admitted in submission order."""
    t = Tables(spark, tables_dir)
    return admission.admit_movements(t.movement_requests, t.movements)


def validate_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item add and update requests."""
    t = Tables(spark, tables_dir)
    return validation.validate_items(t.catalog_changes, t.stock_items)


def validate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New category and apartment names."""
    t = Tables(spark, tables_dir)
    return validation.validate_names(t.catalog_changes, t.categories, t.locations)


def restock_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases into the store from dashboard restock requests."""
    return maintenance.restock_store(Tables(spark, tables_dir).movement_requests)


def transfer_out_of_apartment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers out of apartments from apartment-screen requests."""
    return maintenance.transfer_out_of_apartment(Tables(spark, tables_dir).movement_requests)


def append_movements(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """New ledger rows for accepted new requests, written to the folder ``appended``;
    no existing row is written again. ``Tables(..., added_movements=(folder,))`` reads
    the ledger with them. Also writes the quarantined requests with their errors;
    returns the appended rows."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "append_movements")
    req = t.movement_requests
    adm = admission.admit_movements(req, t.movements)
    forms = validation.validate_form_requests(req.where(F.col("edit_of").isNull()))
    decisions = adm.select("request_id", "accepted", "errors").unionByName(
        forms.select("request_id", "accepted", "errors"))
    write_table(decisions, f"{out}/decisions")
    decided = spark.read.parquet(f"{out}/decisions")
    rows = maintenance.append_movements(req, t.movements, accepted=decided.where("accepted").select("request_id"))
    write_table(rows, f"{out}/appended")
    write_table(decided.where(~F.col("accepted")).join(req, "request_id"), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/appended")


def amend_movements(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The next ledger after accepted amendments, written to a new folder."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "amend_movements")
    write_table(maintenance.amend_movements(t.movement_requests, t.movements), out)
    return spark.read.parquet(out)


def upsert_items(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The next items table after accepted adds and updates, written to a new folder."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "upsert_items")
    write_table(maintenance.upsert_items(t.catalog_changes, t.stock_items, t.categories), out)
    return spark.read.parquet(out)


def add_apartments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next locations table with accepted new apartments."""
    t = Tables(spark, tables_dir)
    return maintenance.add_apartments(t.catalog_changes, t.locations, t.categories)


def toggle_flags(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Activity and occupancy toggles applied in order; writes the next items and
    locations and returns (entity, id, ativo, status_ocupacao, updated_at)."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "toggle_flags")
    flags = maintenance.toggle_flags(t.catalog_changes, t.stock_items, t.locations)
    write_table(flags, f"{out}/flags")
    flags = spark.read.parquet(f"{out}/flags")
    f_items = flags.where("entity = 'item'").select("id", F.col("ativo").alias("_a"), F.col("updated_at").alias("_u"))
    items = t.stock_items.join(f_items, "id").withColumn("ativo", F.col("_a")).withColumn(
        "updated_at", F.col("_u")).drop("_a", "_u")
    f_locs = flags.where("entity = 'location'").select("id", F.col("ativo").alias("_a"),
                                                      F.col("status_ocupacao").alias("_s"), F.col("updated_at").alias("_u"))
    locs = t.locations.join(f_locs, "id").withColumn("ativo", F.col("_a")).withColumn(
        "status_ocupacao", F.col("_s")).withColumn("updated_at", F.col("_u")).drop("_a", "_s", "_u")
    write_table(items, f"{out}/stock_items")
    write_table(locs, f"{out}/locations")
    return flags


def change_categories(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The next categories after adds, renames and deletes; also writes the items
    with renames and deletions carried through."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "change_categories")
    hist = maintenance.category_history(t.catalog_changes, t.categories, t.locations)
    write_table(hist, f"{out}/history")
    hist = spark.read.parquet(f"{out}/history")
    write_table(maintenance.carry_categories_to_items(t.stock_items, t.catalog_changes, hist), f"{out}/stock_items")
    write_table(hist.where(F.col("deleted_at").isNull()).drop("deleted_at", "renamed_at"), f"{out}/categories")
    return spark.read.parquet(f"{out}/categories")


def normalize_categories(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reconcile category text and ids; writes the extended categories and the next
    items; returns (id, categoria, category_id) per item."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "normalize_categories")
    items, cats = maintenance.normalize_categories(t.stock_items, t.categories)
    write_table(cats, f"{out}/categories")
    write_table(items, f"{out}/stock_items")
    return spark.read.parquet(f"{out}/stock_items").select("id", "categoria", "category_id")


def upgrade_legacy_items(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_MIGRATION_TIME,
                         out_dir: str | None = None) -> DataFrame:
    """Legacy items in the current schema; writes the categories with added names."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "upgrade_legacy_items")
    items, cats = maintenance.upgrade_legacy_items(t.legacy_items, t.categories, now)
    write_table(cats, f"{out}/categories")
    write_table(items, f"{out}/stock_items")
    return spark.read.parquet(f"{out}/stock_items")


def upgrade_legacy_movements(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_MIGRATION_TIME,
                             out_dir: str | None = None) -> DataFrame:
    """Legacy ledger in the current schema; writes the movements and the rows whose
    date did not parse."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "upgrade_legacy_movements")
    moves = maintenance.upgrade_legacy_movements(t.legacy_movements, now)
    write_table(moves, f"{out}/movements")
    moved = spark.read.parquet(f"{out}/movements")
    write_table(moved.where(F.col("date_status") != "parsed"), f"{out}/unparsed_dates")
    return moved


def request_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that name unknown or inactive items or locations."""
    t = Tables(spark, tables_dir)
    return audit.request_references(t.movement_requests, t.stock_items, t.locations)
