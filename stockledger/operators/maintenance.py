"""Table maintenance: each operator takes a table and a DataFrame of requested
changes and returns the next version of the table (or the new rows). Parquet
files are never updated in place; callers write the result to a new folder.

New ids follow the table's largest id in the order the requests were made; the
order is numbered with the distributed ``with_position``. Changes naming an
unknown id do nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions.quantity import parse_quantity
from stockledger.operators.admission import admit_movements
from stockledger.operators.ledger import distinct_movements
from stockledger.operators.positions import with_position
from stockledger.operators.validation import (apply_movement_defaults, toggle_occupancy,
                                              validate_form_requests, validate_items, validate_movements,
                                              validate_names)
from stockledger.schema import (APARTAMENTO, COMPRA, DISPONIVEL, FORM_APARTMENT, FORM_DASHBOARD, MOVEMENTS, STORE_ID,
                                TRANSFERENCIA)



# Migration time used when the caller gives none, so that reruns agree.
DEFAULT_MIGRATION_TIME = dt.datetime(2026, 12, 31, 0, 0, 0)


def _request_order() -> list[Column]:
    return [F.col("requested_at").asc(), F.col("request_id").asc()]


def _change_order() -> list[Column]:
    return [F.col("requested_at").asc(), F.col("change_id").asc()]


def _max_id(table: DataFrame) -> int:
    """The table's largest id (0 when empty): one aggregate, one value read back."""
    return table.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).first()[0]


def _new_ids(rows: DataFrame, table: DataFrame, order: list[Column]) -> DataFrame:
    """Number ``rows`` after the table's largest id, in ``order``."""
    ranked = with_position(rows, order, "_rank")
    return ranked.withColumn("id", F.lit(_max_id(table)).cast("bigint") + F.col("_rank")).drop("_rank")


def restock_store(requests: DataFrame, store_id: int = STORE_ID) -> DataFrame:
    """Purchases into the store from dashboard restock requests whose quantity parses
    (zero and negative allowed; no quantity is suggested)."""
    r = requests.where(F.col("formulario") == F.lit(FORM_DASHBOARD)).withColumn(
        "q", parse_quantity(F.col("quantidade"))).where(F.col("q").isNotNull())
    return r.select(
        "request_id", "item_id", F.lit(None).cast("bigint").alias("origem_id"),
        F.lit(store_id).cast("bigint").alias("destino_id"), F.col("q").alias("quantidade"),
        F.lit(COMPRA).alias("tipo"), F.coalesce("observacao", F.lit("")).alias("observacao"),
        F.col("requested_at").alias("created_at"),
    )


def transfer_out_of_apartment(requests: DataFrame) -> DataFrame:
    """Transfers out of an apartment from apartment-screen requests with a parsed
    quantity and a destination; no stock check."""
    r = requests.where((F.col("formulario") == F.lit(FORM_APARTMENT)) & F.col("destino_id").isNotNull()).withColumn(
        "q", parse_quantity(F.col("quantidade"))).where(F.col("q").isNotNull())
    return r.select(
        "request_id", "item_id", "origem_id", "destino_id", F.col("q").alias("quantidade"),
        F.lit(TRANSFERENCIA).alias("tipo"), F.coalesce("observacao", F.lit("")).alias("observacao"),
        F.col("requested_at").alias("created_at"),
    )


def accepted_new_requests(requests: DataFrame, movements: DataFrame, store_id: int = STORE_ID) -> DataFrame:
    """request_id of new (not amending) requests accepted by admission (movement
    form) or by the looser form rules."""
    adm = admit_movements(requests, movements, store_id).where("accepted").select("request_id")
    forms = validate_form_requests(requests).where("accepted").select("request_id")
    return adm.unionByName(forms)


def append_movements(requests: DataFrame, movements: DataFrame, store_id: int = STORE_ID,
                     accepted: DataFrame | None = None) -> DataFrame:
    """New ledger rows for accepted new requests: ids after the ledger's largest, in
    (requested_at, request_id) order; ends and kind after the form defaults;
    restock requests become purchases into the store; empty default note."""
    if accepted is None:
        accepted = accepted_new_requests(requests, movements, store_id)
    r = apply_movement_defaults(requests.where(F.col("edit_of").isNull()), store_id).join(accepted, "request_id")
    dash = F.col("formulario") == F.lit(FORM_DASHBOARD)
    r = r.select(
        "request_id", "item_id", "requested_at",
        F.when(dash, F.lit(None).cast("bigint")).otherwise(F.col("origem_id")).alias("origem_id"),
        F.when(dash, F.lit(store_id).cast("bigint")).otherwise(F.col("destino_id")).alias("destino_id"),
        parse_quantity(F.col("quantidade")).alias("quantidade"),
        F.when(dash, F.lit(COMPRA)).otherwise(F.col("tipo")).alias("tipo"),
        F.coalesce("observacao", F.lit("")).alias("observacao"),
    )
    rows = _new_ids(r, movements.select("id"), _request_order())
    return rows.select("request_id", "id", "item_id", "origem_id", "destino_id", "quantidade", "tipo", "observacao",
                       F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"))


def amend_movements(requests: DataFrame, movements: DataFrame, store_id: int = STORE_ID,
                    accepted: DataFrame | None = None) -> DataFrame:
    """The next ledger: for each id named by an accepted amendment, the last one (in
    request order) replaces the six business fields, nulls included; created_at is
    kept and updated_at becomes the request time. ``accepted`` (request_id,
    quantity) may pass amendments already validated, to avoid checking them twice."""
    ok = accepted if accepted is not None else (
        validate_movements(requests, movements, store_id).where("accepted").select("request_id", "quantity"))
    edits = apply_movement_defaults(requests.where(F.col("edit_of").isNotNull()), store_id).join(ok, "request_id")
    last = edits.groupBy(F.col("edit_of").alias("_eid")).agg(F.max_by(
        F.struct("item_id", "origem_id", "destino_id", "quantity", "tipo", "observacao", "requested_at"),
        F.struct("requested_at", "request_id"),
    ).alias("_n"))
    ledger = distinct_movements(movements)
    j = ledger.join(last, ledger["id"] == last["_eid"], "left")
    hit = F.col("_eid").isNotNull()

    def pick(new: Column, old: str) -> Column:
        return F.when(hit, new).otherwise(F.col(old)).alias(old)

    return j.select(
        "id", pick(F.col("_n.item_id"), "item_id"), pick(F.col("_n.origem_id"), "origem_id"),
        pick(F.col("_n.destino_id"), "destino_id"), pick(F.col("_n.quantity"), "quantidade"),
        pick(F.col("_n.tipo"), "tipo"), pick(F.coalesce(F.col("_n.observacao"), F.lit("")), "observacao"),
        "created_at", pick(F.col("_n.requested_at"), "updated_at"),
    )


def _category_names(categories: DataFrame) -> DataFrame:
    return categories.select(F.col("id").alias("_cid"), F.col("nome").alias("_cname"))


def upsert_items(changes: DataFrame, items: DataFrame, categories: DataFrame) -> DataFrame:
    """Next items table: accepted updates set name, category and minimum (the latest
    wins); accepted adds become new active items; the stored category text follows
    the category id."""
    ok = validate_items(changes, items).where("accepted").select("change_id")
    acc = changes.join(ok, "change_id")
    upd = acc.where(F.col("action") == "update").groupBy(F.col("item_id").alias("_uid")).agg(F.max_by(
        F.struct("nome", "category_id", "quantidade_minima", "requested_at"), F.struct("requested_at", "change_id")
    ).alias("_u"))
    cats = _category_names(categories)
    j = items.join(upd, items["id"] == upd["_uid"], "left")
    hit = F.col("_uid").isNotNull()
    updated = j.select(
        "id", F.when(hit, F.col("_u.nome")).otherwise(F.col("nome")).alias("nome"),
        "categoria", F.when(hit, F.col("_u.category_id")).otherwise(F.col("category_id")).alias("category_id"),
        F.when(hit, F.col("_u.quantidade_minima")).otherwise(F.col("quantidade_minima")).alias("quantidade_minima"),
        "ativo", "created_at", F.when(hit, F.col("_u.requested_at")).otherwise(F.col("updated_at")).alias("updated_at"),
        hit.alias("_touched"),
    )
    adds = _new_ids(acc.where(F.col("action") == "add"), items.select("id"), _change_order()).select(
        "id", "nome", F.lit(None).cast("string").alias("categoria"), "category_id", "quantidade_minima",
        F.lit(True).alias("ativo"), F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"),
        F.lit(True).alias("_touched"),
    )
    rows = updated.unionByName(adds).join(cats, F.col("category_id") == F.col("_cid"), "left")
    return rows.select(
        "id", "nome", F.when(F.col("_touched"), F.col("_cname")).otherwise(F.col("categoria")).alias("categoria"),
        "category_id", "quantidade_minima", "ativo", "created_at", "updated_at",
    )


def add_apartments(changes: DataFrame, locations: DataFrame, categories: DataFrame) -> DataFrame:
    """Next locations table: accepted location adds become active, vacant apartments."""
    ok = validate_names(changes, categories, locations).where("accepted AND entity = 'location'").select("change_id")
    adds = _new_ids(changes.join(ok, "change_id"), locations.select("id"), _change_order()).select(
        "id", "nome", F.lit(APARTAMENTO).alias("tipo"), F.lit(DISPONIVEL).alias("status_ocupacao"),
        F.lit(True).alias("ativo"), F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"),
    )
    return locations.select(*adds.columns).unionByName(adds)


def _flip(ativo: Column, n: Column) -> Column:
    """``ativo`` after ``n`` negations, a null becoming true on the first."""
    return F.when(n == 0, ativo).otherwise(F.coalesce(ativo, F.lit(False)) != ((n % 2) == 1))


def toggle_flags(changes: DataFrame, items: DataFrame, locations: DataFrame) -> DataFrame:
    """Activity and occupancy toggles applied in request order.

    Activity toggles commute, so only their count and last time matter. An
    occupancy toggle applies only while the location is active at that moment,
    which depends on the activity toggles before it; that count is a per-location
    running total (the skew-safe ``running_total``), after which the applied
    occupancy toggles are again just a count and a last time."""
    from stockledger.operators.positions import running_total

    t = changes.where(F.col("action").isin(["toggle_active", "toggle_status"]) &
                      F.col("entity").isin(["item", "location"]))
    t = t.select("entity", F.when(F.col("entity") == "item", F.col("item_id")).otherwise(F.col("location_id")).alias("id"),
                 "action", "requested_at", "change_id",
                 (F.col("action") == "toggle_active").cast("int").alias("_act"))
    t = t.where(~((F.col("entity") == "item") & (F.col("action") == "toggle_status")))
    base = (items.select(F.lit("item").alias("entity"), "id", "ativo", F.lit(None).cast("string").alias("status_ocupacao"),
                         "updated_at")
            .unionByName(locations.select(F.lit("location").alias("entity"), "id", "ativo", "status_ocupacao",
                                          "updated_at")))
    t = t.join(base.select("entity", "id", F.col("ativo").alias("_a0")), ["entity", "id"])
    t = running_total(t, ["entity", "id"], _change_order(), "_act", "_acts_through")
    before = F.col("_acts_through") - F.col("_act")
    applied = (F.col("_act") == 1) | F.coalesce(_flip(F.col("_a0"), before), F.lit(False))
    t = t.where(applied)
    summary = t.groupBy("entity", "id").agg(
        F.sum("_act").alias("_n_act"), F.sum(1 - F.col("_act")).alias("_n_status"),
        F.max("requested_at").alias("_last"),
    )
    j = base.join(summary, ["entity", "id"], "left")
    n_act = F.coalesce(F.col("_n_act"), F.lit(0))
    n_status = F.coalesce(F.col("_n_status"), F.lit(0))
    s0 = F.col("status_ocupacao")
    once = toggle_occupancy(s0)
    status = (F.when(n_status == 0, s0)
              .when(n_status % 2 == 1, once)
              .otherwise(toggle_occupancy(once)))
    return j.select("entity", "id", _flip(F.col("ativo"), n_act).alias("ativo"),
                    F.when(F.col("entity") == "item", F.lit(None).cast("string")).otherwise(status).alias("status_ocupacao"),
                    F.coalesce("_last", "updated_at").alias("updated_at"))


def category_history(changes: DataFrame, categories: DataFrame, locations: DataFrame) -> DataFrame:
    """Every category that exists or existed after the requested changes:
    (id, nome, created_at, updated_at, deleted_at, renamed_at of the last effective
    rename). Adds are validated by ``validate_names`` and numbered after the
    largest id; renames and deletes follow ``operators.categories``."""
    from stockledger.operators import categories as category_ops

    cc = changes.where(F.col("entity") == "category")
    ok = validate_names(changes, categories, locations).where("accepted AND entity = 'category'").select("change_id")
    adds = _new_ids(cc.join(ok, "change_id"), categories.select("id"), _change_order()).select(
        "change_id", "id", "nome", "requested_at")
    return category_ops.category_history(changes, categories, adds)


def change_categories(changes: DataFrame, categories: DataFrame, locations: DataFrame) -> DataFrame:
    """Next categories table after adds, renames and deletes in request order."""
    h = category_history(changes, categories, locations)
    return h.where(F.col("deleted_at").isNull()).select("id", "nome", "created_at", "updated_at")


def carry_categories_to_items(items: DataFrame, changes: DataFrame, history: DataFrame,
                              keep_later: bool = False) -> DataFrame:
    """Items after category changes: a deleted category's items lose id and text; a
    renamed category's items take its final name. updated_at becomes the time of
    the deletion or of the last effective rename (or stays, with ``keep_later``,
    when the item itself changed later)."""
    h = history.select(F.col("id").alias("_hid"), F.col("nome").alias("_hname"), "deleted_at", "renamed_at")
    j = items.join(h, items["category_id"] == h["_hid"], "left")
    deleted = F.col("deleted_at").isNotNull()
    renamed = ~deleted & F.col("renamed_at").isNotNull()
    return j.select(
        "id", "nome",
        F.when(deleted, F.lit(None).cast("string")).when(renamed, F.col("_hname")).otherwise(F.col("categoria")).alias("categoria"),
        F.when(deleted, F.lit(None).cast("bigint")).otherwise(F.col("category_id")).alias("category_id"),
        "quantidade_minima", "ativo", "created_at",
        _stamp(F.when(deleted, F.col("deleted_at")).when(renamed, F.col("renamed_at")), keep_later),
    )


def _stamp(change_time: Column, keep_later: bool) -> Column:
    stamped = F.coalesce(change_time, F.col("updated_at"))
    if keep_later:
        stamped = F.greatest(stamped, F.col("updated_at"))
    return stamped.alias("updated_at")


def _extend_categories(categories: DataFrame, names: DataFrame) -> DataFrame:
    """Categories plus one new row per distinct name in ``names.nome`` not already a
    category, numbered after the largest id in binary order of the name."""
    new = names.where(F.col("nome").isNotNull()).select("nome").distinct().join(
        categories.select("nome"), "nome", "left_anti")
    added = _new_ids(new, categories.select("id"), [F.col("nome").asc()])
    return categories.unionByName(added.select("id", "nome"), allowMissingColumns=True)


def _smallest_id_by_name(categories: DataFrame, id_name: str) -> DataFrame:
    """One id per category name, so that a repeated name links each item once."""
    return categories.groupBy(F.col("nome").alias("_nname")).agg(F.min("id").alias(id_name))


def normalize_categories(items: DataFrame, categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reconcile items' category text with ids: (1) fill empty text from the id, (2)
    create a category for every other distinct text, (3) link items without an id
    by exact name. Returns (items with id, categoria, category_id; categories)."""
    cats = _category_names(categories)
    step1 = items.join(cats, items["category_id"] == cats["_cid"], "left").withColumn(
        "categoria",
        F.when((F.col("categoria").isNull() | (F.col("categoria") == "")) & F.col("_cid").isNotNull(), F.col("_cname"))
        .otherwise(F.col("categoria")),
    ).drop("_cid", "_cname")
    extended = _extend_categories(categories, step1.select(F.col("categoria").alias("nome")))
    by_name = _smallest_id_by_name(extended, "_nid")
    step3 = step1.join(by_name, step1["categoria"] == by_name["_nname"], "left").withColumn(
        "category_id", F.coalesce("category_id", "_nid")).drop("_nid", "_nname")
    return step3, extended


def upgrade_legacy_items(legacy_items: DataFrame, categories: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """Legacy items in the current schema, their category text linked to ids (new
    categories created for unknown texts, empty text included)."""
    extended = _extend_categories(categories, legacy_items.select(F.col("categoria").alias("nome")))
    by_name = _smallest_id_by_name(extended, "category_id")
    ts = F.lit(now).cast("timestamp_ntz")
    out = legacy_items.join(by_name, legacy_items["categoria"] == by_name["_nname"], "left").select(
        "id", "nome", "categoria", "category_id", "quantidade_minima", "ativo",
        ts.alias("created_at"), ts.alias("updated_at"))
    return out, extended


def parse_legacy_date(text: Column) -> Column:
    """Legacy text dates: 'yyyy-MM-dd HH:mm:ss[.ffffff]', 'yyyy-MM-dd' or
    'dd/MM/yyyy', surrounding blanks ignored; impossible dates give null."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    full = t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
    iso_day = t.rlike(r"^\d{4}-\d{2}-\d{2}$")
    br_day = t.rlike(r"^\d{2}/\d{2}/\d{4}$")
    br_iso = F.concat_ws("-", F.substring(t, 7, 4), F.substring(t, 4, 2), F.substring(t, 1, 2))
    return (F.when(full, t.try_cast("timestamp_ntz"))
            .when(iso_day, t.try_cast("date").cast("timestamp_ntz"))
            .when(br_day, br_iso.try_cast("date").cast("timestamp_ntz")))


def upgrade_legacy_movements(legacy_movements: DataFrame, now) -> DataFrame:
    """Legacy ledger rows in the current schema; created_at from the text date where
    it parses, else the migration time; date_status says which."""
    parsed = parse_legacy_date(F.col("data"))
    ts = F.lit(now).cast("timestamp_ntz")
    missing = F.col("data").isNull() | (F.regexp_replace(F.col("data"), r"\s", "") == "")
    return legacy_movements.select(
        *[c for c in MOVEMENTS.fieldNames() if c not in ("created_at", "updated_at")],
        F.coalesce(parsed, ts).alias("created_at"), ts.alias("updated_at"),
        F.when(parsed.isNotNull(), F.lit("parsed")).when(missing, F.lit("missing")).otherwise(F.lit("invalid"))
        .alias("date_status"),
    )

