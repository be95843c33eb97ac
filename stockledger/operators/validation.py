"""Business rules for movement requests and catalog changes.

Each check works on a whole batch and returns it with ``errors array<string>``
(empty when the row is valid) and ``accepted``; accepted and rejected rows are
then selected with a filter, never collected. Error codes keep the order in which
the entry forms test them, because the forms stop at the first failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions.ledger import is_place, leg_structs
from stockledger.functions.quantity import is_blank_quantity, is_integer_text, parse_quantity
from stockledger.operators.ledger import LEG_COLUMNS, distinct_movements
from stockledger.operators.positions import parts_for
from stockledger.schema import (BALANCE, COMPRA, DISPONIVEL, FORM_APARTMENT, FORM_DASHBOARD, FORM_ITEM_CARD,
                                FORM_MOVEMENT, OCUPADO, OUTGOING_KINDS, PERDA, RETORNO, STORE_ID,
                                TRANSFERENCIA)

#: So many requested items are sent to every task that reads the ledger.
FEW_ITEMS = 100_000


def no_errors() -> Column:
    return F.array().cast("array<string>")


def apply_movement_defaults(requests: DataFrame, store_id: int = STORE_ID) -> DataFrame:
    """Kind-dependent end defaults of the movement form: a purchase has no source
    and goes to the store unless a destination is given; a loss has no destination.
    Other kinds and spellings keep both ends."""
    tipo = F.col("tipo")
    return requests.withColumns({
        "origem_id": F.when(tipo == F.lit(COMPRA), F.lit(None).cast("bigint")).otherwise(F.col("origem_id")),
        "destino_id": F.when(tipo == F.lit(COMPRA), F.coalesce(F.col("destino_id"), F.lit(store_id).cast("bigint")))
        .when(tipo == F.lit(PERDA), F.lit(None).cast("bigint"))
        .otherwise(F.col("destino_id")),
    })


def _first(*checks: tuple[Column, str]) -> Column:
    """The code of the first failing check, or null when all pass."""
    out = F.lit(None).cast("string")
    for cond, code in reversed(checks):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(code)).otherwise(out)
    return out


def _errors_from(missing: Column, first_failure: Column) -> Column:
    return F.when(F.size(missing) > 0, missing).otherwise(
        F.when(first_failure.isNull(), no_errors()).otherwise(F.array(first_failure))
    )


def _missing_fields() -> Column:
    tipo = F.col("tipo")
    return F.array_compact(F.array(
        F.when(tipo.isNull() | (tipo == F.lit("")), F.lit("kind_required")),
        F.when(F.col("item_id").isNull(), F.lit("item_required")),
        F.when(is_blank_quantity(F.col("quantidade")), F.lit("quantity_required")),
    ))


def _movement_form_checks(q: Column, available: Column | None) -> list[tuple[Column, str]]:
    tipo, o, d = F.col("tipo"), F.col("origem_id"), F.col("destino_id")
    outgoing = tipo.isin(OUTGOING_KINDS)
    checks = [
        (q.isNull(), "not_a_number"),
        (q <= 0, "not_positive"),
        (outgoing & o.isNull(), "source_required"),
    ]
    if available is not None:
        checks.append((outgoing & (q > available), "insufficient_stock"))
    checks += [
        (tipo.isin([TRANSFERENCIA, RETORNO]) & d.isNull(), "destination_required"),
        ((tipo == F.lit(TRANSFERENCIA)) & (o == d), "same_ends"),
    ]
    return checks


def balances_for_pairs(movements: DataFrame, pairs: DataFrame) -> DataFrame:
    """Balances of the requested (item_id, location_id) pairs only. If few items are
    requested, the ledger is first cut to them, so that the deduplicating shuffle carries
    only their movements. With more items that would take a shuffle by item, in which one
    task sorts all movements of a hot item; so copies are dropped from the whole ledger.

    Copies are dropped, and quantities first summed, in slices of the ids; a hot pair then
    has one row per slice. The number of tasks grows with the ledger, not their share."""
    wanted = pairs.select("item_id", "location_id").distinct()
    items = wanted.select("item_id").distinct()
    m = movements.select(*LEG_COLUMNS)
    parts = parts_for(m)
    if items.limit(FEW_ITEMS + 1).count() <= FEW_ITEMS:
        m = m.join(F.broadcast(items), "item_id", "left_semi")
    m = m.withColumn("_slice", F.pmod(F.xxhash64("id"), F.lit(16 * parts))).repartition(parts, "_slice").distinct()
    legs = m.select("_slice", F.inline(leg_structs())).where(is_place(F.col("location_id")))
    sums = legs.groupBy("_slice", "item_id", "location_id").agg(F.sum("delta").alias("delta"))
    held = sums.repartition(parts, "item_id", "location_id").groupBy("item_id", "location_id").agg(
        F.sum("delta").cast(BALANCE).alias("balance"))
    return held.join(wanted, ["item_id", "location_id"], "left_semi")


def source_availability(requests: DataFrame, movements: DataFrame) -> DataFrame:
    """(request_id, available): the item's balance at the request's source over the
    distinct ledger, leaving out the movement the request amends (``edit_of``).

    The balance table is aggregated once and joined on (item, location); the
    amended movement is looked up by id and its own contribution at that pair is
    taken back out."""
    pairs = requests.where(F.col("item_id").isNotNull() & F.col("origem_id").isNotNull()).select(
        "request_id", "item_id", "origem_id", "edit_of"
    )
    bal = balances_for_pairs(movements, pairs.select("item_id", F.col("origem_id").alias("location_id"))) \
        .withColumnRenamed("location_id", "origem_id")
    with_bal = pairs.join(bal, ["item_id", "origem_id"], "left")
    named = pairs.select(F.col("edit_of").alias("id")).distinct()
    ledger = movements.select(*LEG_COLUMNS).repartition(parts_for(movements), "id")
    edited = distinct_movements(ledger.join(named, "id", "left_semi"), LEG_COLUMNS).select(
        F.col("id").alias("_eid"), F.col("item_id").alias("_eitem"), F.col("origem_id").alias("_eo"),
        F.col("destino_id").alias("_ed"), F.col("quantidade").alias("_eq"),
    )
    j = with_bal.join(edited, with_bal["edit_of"] == edited["_eid"], "left")
    same_item = F.coalesce((F.col("_eitem") == F.col("item_id")) & (F.col("origem_id") != 0), F.lit(False))
    came = F.when(same_item & F.coalesce(F.col("_ed") == F.col("origem_id"), F.lit(False)), F.col("_eq")).otherwise(0)
    went = F.when(same_item & F.coalesce(F.col("_eo") == F.col("origem_id"), F.lit(False)), F.col("_eq")).otherwise(0)
    available = (F.coalesce(F.col("balance"), F.lit(0).cast(BALANCE)) - came + went).cast(BALANCE)
    return j.select("request_id", available.alias("available"))


def validate_movements(requests: DataFrame, movements: DataFrame, store_id: int = STORE_ID) -> DataFrame:
    """Movement-form requests under the full rule list, each judged alone against
    the committed ledger. Output: request_id, quantity, errors, accepted."""
    r = apply_movement_defaults(requests.where(F.col("formulario") == F.lit(FORM_MOVEMENT)), store_id)
    avail = source_availability(r, movements)
    r = r.join(avail, "request_id", "left").withColumn("quantity", parse_quantity(F.col("quantidade")))
    checks = _movement_form_checks(F.col("quantity"), F.coalesce(F.col("available"), F.lit(0).cast(BALANCE)))
    errors = _errors_from(_missing_fields(), _first(*checks))
    return r.select("request_id", "quantity", errors.alias("errors")).withColumn(
        "accepted", F.size("errors") == 0
    )


def movement_row_errors(requests: DataFrame) -> Column:
    """Errors of the movement form that need no stock (for admission and streams)."""
    return _errors_from(_missing_fields(), _first(*_movement_form_checks(parse_quantity(F.col("quantidade")), None)))


def form_request_errors() -> Column:
    """Rules of the three looser forms (item card, apartment transfer, dashboard
    restock); the first failure only."""
    form, text = F.col("formulario"), F.col("quantidade")
    q = parse_quantity(text)
    blank = is_blank_quantity(text)
    card = _first(
        (blank, "quantity_required"),
        (~is_integer_text(text) | q.isNull(), "not_a_number"),
        (q <= 0, "not_positive"),
        ((F.col("tipo") == F.lit(TRANSFERENCIA)) & ~is_place(F.col("origem_id")) & ~is_place(F.col("destino_id")),
         "end_required"),
    )
    apartment = _first((blank, "quantity_required"), (q.isNull(), "not_a_number"),
                       (F.col("destino_id").isNull(), "destination_required"))
    dashboard = _first((blank, "quantity_required"), (q.isNull(), "not_a_number"))
    first = (F.when(form == F.lit(FORM_ITEM_CARD), card)
             .when(form == F.lit(FORM_APARTMENT), apartment)
             .otherwise(dashboard))
    return F.when(first.isNull(), no_errors()).otherwise(F.array(first))


def validate_form_requests(requests: DataFrame) -> DataFrame:
    """Item-card, apartment and dashboard requests under their own rules (no stock
    check). The item card takes whole numbers only, but its quantity is shown as typed.
    Output: request_id, quantity, errors, accepted."""
    r = requests.where(F.col("formulario").isin([FORM_ITEM_CARD, FORM_APARTMENT, FORM_DASHBOARD]))
    return r.select("request_id", parse_quantity(F.col("quantidade")).alias("quantity"),
                    form_request_errors().alias("errors")).withColumn("accepted", F.size("errors") == 0)


def check_stock(requests: DataFrame, movements: DataFrame) -> DataFrame:
    """Outgoing requests against their source's balance (an amended movement's own
    effect left out); equality passes."""
    r = requests.where(
        F.col("tipo").isin(OUTGOING_KINDS) & F.col("item_id").isNotNull() & F.col("origem_id").isNotNull()
    ).withColumn("quantity", parse_quantity(F.col("quantidade"))).where(F.col("quantity").isNotNull())
    avail = source_availability(r, movements)
    return r.join(avail, "request_id", "left").select(
        "request_id", "quantity", F.coalesce("available", F.lit(0).cast(BALANCE)).alias("available"),
    ).withColumn("sufficient", F.col("quantity") <= F.col("available"))


def _earliest_per_key(rows: DataFrame, key: list[str], eligible: Column) -> DataFrame:
    """(key..., _first) = the earliest (requested_at, change_id) of eligible rows per
    key. An aggregate with partial combine, so a name requested very often costs
    one partial row per task; joined back, AQE splits a skewed side."""
    return rows.where(eligible).groupBy(*key).agg(
        F.min(F.struct("requested_at", "change_id")).alias("_first")
    )


def validate_names(changes: DataFrame, categories: DataFrame, locations: DataFrame) -> DataFrame:
    """New category and apartment names: present and not used exactly by an existing
    row of that table or an earlier add of the same entity."""
    adds = changes.where((F.col("action") == F.lit("add")) & F.col("entity").isin(["category", "location"]))
    existing = (
        categories.select(F.lit("category").alias("entity"), F.col("nome").alias("_taken"))
        .unionByName(locations.select(F.lit("location").alias("entity"), F.col("nome").alias("_taken")))
        .distinct()
    )
    named = F.col("nome").isNotNull() & (F.col("nome") != F.lit(""))
    first = _earliest_per_key(adds, ["entity", "nome"], named)
    j = (adds.join(existing, (adds["entity"] == existing["entity"]) & (adds["nome"] == existing["_taken"]), "left")
         .drop(existing["entity"])
         .join(first, ["entity", "nome"], "left"))
    earlier = F.struct("requested_at", "change_id") > F.col("_first")
    err = _first((~named, "name_required"), (F.col("_taken").isNotNull() | earlier, "name_taken"))
    return j.select("change_id", "entity", F.when(err.isNull(), no_errors()).otherwise(F.array(err)).alias("errors")) \
        .withColumn("accepted", F.size("errors") == 0)


def validate_items(changes: DataFrame, items: DataFrame) -> DataFrame:
    """Item add and update requests: required fields, a known item for updates, and
    a name unique (case ignored) among other active items and earlier passing
    requests."""
    req = changes.where((F.col("entity") == F.lit("item")) & F.col("action").isin(["add", "update"]))
    known = items.select(F.col("id").alias("_known"))
    req = req.join(known, req["item_id"] == known["_known"], "left").withColumn("_lname", F.lower("nome"))
    active = items.where(F.col("ativo") == F.lit(True)).select(
        F.lower("nome").alias("_lname"), F.col("id").alias("_holder")
    )
    # Active holders of each lower-cased name: the smallest and largest id suffice to
    # decide whether some holder differs from the request's own item.
    holders = active.groupBy("_lname").agg(F.min("_holder").alias("_hmin"), F.max("_holder").alias("_hmax"))
    req = req.join(holders, "_lname", "left")
    is_add = F.col("action") == F.lit("add")
    other_holder = F.col("_hmin").isNotNull() & (
        is_add | (F.col("_hmin") != F.col("item_id")) | (F.col("_hmax") != F.col("item_id"))
    )
    pre = _first(
        (F.col("nome").isNull() | (F.col("nome") == F.lit("")), "name_required"),
        (F.col("category_id").isNull(), "category_required"),
        (F.col("quantidade_minima").isNull(), "minimum_required"),
        (~is_add & F.col("_known").isNull(), "unknown_item"),
        (other_holder, "name_taken"),
    )
    req = req.withColumn("_pre", pre)
    first = _earliest_per_key(req, ["_lname"], F.col("_pre").isNull())
    req = req.join(first, "_lname", "left")
    earlier = F.struct("requested_at", "change_id") > F.col("_first")
    err = F.coalesce(F.col("_pre"), F.when(earlier, F.lit("name_taken")))
    return req.select("change_id", F.when(err.isNull(), no_errors()).otherwise(F.array(err)).alias("errors")) \
        .withColumn("accepted", F.size("errors") == 0)


def toggle_occupancy(status: Column) -> Column:
    """'DISPONIVEL' becomes 'OCUPADO'; anything else (null included) 'DISPONIVEL'."""
    return F.when(status == F.lit(DISPONIVEL), F.lit(OCUPADO)).otherwise(F.lit(DISPONIVEL))

