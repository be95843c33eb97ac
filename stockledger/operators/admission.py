"""Admitting movement requests in submission order against stock.

Whether an outgoing request (transfer, loss, adjustment, return) is accepted
depends on which earlier requests of the same item were, so a plain running sum
is wrong: a rejected outflow must not reduce what later requests see. Items are
independent, and most requests are decided without knowing the others:

1. Bounds (parallel). Non-outgoing requests are always accepted, so their effect
   is known. For an outgoing request at source s, the lowest balance s can have
   just before it assumes every earlier outgoing request from s was accepted and
   every earlier outgoing request into s was rejected; the highest assumes the
   opposite. A quantity at or below the lowest is accepted whatever happened
   before, and one above the highest is rejected. Both bounds are per-(item,
   location) running sums, computed with the skew-safe ``running_total``, so
   neither a hot item nor the store funnels rows into one task.
2. The rest (sequential, small). Only undecided requests are walked in order per
   item (``mapInPandas`` over a sorted stream). Each starts from the exactly known
   part of its source balance (opening balance plus the effects of every earlier
   decided or non-outgoing request, again a running sum) and carries only the
   corrections made by earlier undecided requests of the same item.
3. Balances after each decision (parallel): one more running sum of the final
   effects gives every request's source balance after its decision.

On the given data the bounds decide over 99% of outgoing requests.
"""

from __future__ import annotations

import sys
from decimal import Decimal
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from stockledger.functions.ledger import is_place
from stockledger.functions.quantity import parse_quantity
from stockledger.operators.positions import checkpointed, running_total
from stockledger.operators.validation import apply_movement_defaults, balances_for_pairs, movement_row_errors
from stockledger.schema import BALANCE, ERRORS, FORM_MOVEMENT, OUTGOING_KINDS, STORE_ID

# The fold runs in Python workers; shipping this module's code with the task means
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ADMISSION_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("accepted", BooleanType()),
    StructField("errors", ERRORS),
    StructField("source_balance_after", BALANCE),
])

_FOLD_SCHEMA = StructType([StructField("request_id", LongType()), StructField("accepted", BooleanType())])


def _zero() -> Column:
    return F.lit(0).cast(BALANCE)


def _fold_undecided(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk undecided requests sorted by (item, requested_at, request_id). ``known``
    is the source balance from everything decided so far; ``corr`` adds what earlier
    undecided requests of the item changed."""
    current_item = None
    corr: dict[int, Decimal] = {}
    for pdf in batches:
        ids, oks = [], []
        for item, rid, src, dst, qty, known in zip(pdf["item_id"], pdf["request_id"], pdf["src"], pdf["dst"],
                                                   pdf["qty"], pdf["known"]):
            if item != current_item:
                current_item, corr = item, {}
            s = int(src)
            ok = qty <= known + corr.get(s, Decimal(0))
            if ok:
                corr[s] = corr.get(s, Decimal(0)) - qty
                if not pd.isna(dst):
                    corr[int(dst)] = corr.get(int(dst), Decimal(0)) + qty
            ids.append(rid)
            oks.append(ok)
        yield pd.DataFrame({"request_id": ids, "accepted": oks})


def _order() -> list[Column]:
    return [F.col("requested_at").asc(), F.col("request_id").asc(), F.col("_type").asc()]


def _legs(rows: DataFrame, values: dict[str, tuple[Column, Column]], leg_type: int) -> DataFrame:
    """Source and destination legs of each request with the given value columns
    (value at the source, value at the destination)."""
    def side(loc: str, pick: int) -> DataFrame:
        return rows.where(F.col(loc).isNotNull()).select(
            "item_id", F.col(loc).alias("location_id"), "requested_at", "request_id",
            F.lit(leg_type).alias("_type"),
            *[v[pick].cast(BALANCE).alias(k) for k, v in values.items()])
    return side("src", 0).unionByName(side("dst", 1))


def _at_source(rows: DataFrame, names: list[str], query_type: int) -> DataFrame:
    """Query rows at each request's source, carrying zeros for the summed columns."""
    return rows.select("item_id", F.col("src").alias("location_id"), "requested_at", "request_id",
                       F.lit(query_type).alias("_type"), *[_zero().alias(n) for n in names])


def admit_movements(requests: DataFrame, movements: DataFrame, store_id: int = STORE_ID) -> DataFrame:
    """New movement-form requests (edit_of null) admitted in (requested_at,
    request_id) order. Rows failing a stock-free rule are rejected with those
    errors and change nothing; outgoing kinds are then rejected with
    'insufficient_stock' when the quantity exceeds the current source balance."""
    r = apply_movement_defaults(
        requests.where((F.col("formulario") == F.lit(FORM_MOVEMENT)) & F.col("edit_of").isNull()), store_id
    ).withColumn("_row_errors", movement_row_errors(requests))
    rejected = r.where(F.size("_row_errors") > 0).select(
        "request_id", F.lit(False).alias("accepted"), F.col("_row_errors").alias("errors"),
        F.lit(None).cast(BALANCE).alias("source_balance_after"),
    )
    ok = checkpointed(r.where(F.size("_row_errors") == 0).select(
        "item_id", "requested_at", "request_id",
        # an outgoing request from place 0 is tested too: nothing is ever in stock there
        F.when(is_place(F.col("origem_id")) | F.col("tipo").isin(OUTGOING_KINDS), F.col("origem_id")).alias("src"),
        F.when(is_place(F.col("destino_id")), F.col("destino_id")).alias("dst"),
        parse_quantity(F.col("quantidade")).cast(BALANCE).alias("qty"),
        F.col("tipo").isin(OUTGOING_KINDS).alias("outgoing"),
    ))
    outgoing = ok.where("outgoing")
    # Opening balance of every (item, source) pair the requests name: one pass over the ledger.
    opening = checkpointed(balances_for_pairs(
        movements, ok.where(F.col("src").isNotNull()).select("item_id", F.col("src").alias("location_id")))
        .withColumnRenamed("location_id", "src").withColumnRenamed("balance", "opening"))

    # 1. Bounds: guaranteed effects, and possible outflows / inflows of outgoing requests.
    q = F.col("qty")
    known_rows = ok.where(~F.col("outgoing"))
    legs = _legs(known_rows, {"g": (-q, q), "po": (_zero(), _zero()), "pi": (_zero(), _zero())}, 1).unionByName(
        _legs(outgoing, {"g": (_zero(), _zero()), "po": (q, _zero()), "pi": (_zero(), q)}, 1))
    sums = running_total(legs.unionByName(_at_source(outgoing, ["g", "po", "pi"], 0)), ["item_id", "location_id"],
                         _order(), ["g", "po", "pi"], ["G", "PO", "PI"]).where(F.col("_type") == 0)
    bounded = outgoing.join(sums.select("request_id", "G", "PO", "PI"), "request_id").join(
        opening, ["item_id", "src"], "left").withColumn("opening", F.coalesce("opening", _zero()))
    low = F.col("opening") + F.col("G") - F.col("PO")
    high = F.col("opening") + F.col("G") + F.col("PI")
    decided = checkpointed(bounded.select(
        "item_id", "requested_at", "request_id", "src", "dst", "qty", "opening",
        F.when(q <= low, F.lit(True)).when(q > high, F.lit(False)).alias("accepted")))

    # 2. Undecided requests, walked in order from the exactly known part of their balance.
    open_q = decided.where(F.col("accepted").isNull())
    outcome = decided.where(F.col("accepted").isNotNull()).select("request_id", "accepted")
    if not open_q.isEmpty():
        outcome = checkpointed(outcome.unionByName(_walk_undecided(open_q, known_rows, decided)))

    # 3. Source balance after each decision: a running sum of the final effects.
    final = ok.join(outcome, "request_id", "left").withColumn(
        "accepted", F.coalesce(F.col("accepted"), F.lit(True)))
    effect = F.when(F.col("accepted"), q).otherwise(_zero())
    f_legs = _legs(final, {"e": (-effect, effect)}, 1)
    with_src = final.where(F.col("src").isNotNull())
    after = running_total(f_legs.unionByName(_at_source(with_src, ["e"], 2)), ["item_id", "location_id"],
                          _order(), "e", "E").where(F.col("_type") == 2).select("request_id", "E")
    result = final.join(after, "request_id", "left").join(opening, ["item_id", "src"], "left").select(
        "request_id", "accepted",
        F.when(F.col("accepted"), F.array().cast(ERRORS)).otherwise(F.array(F.lit("insufficient_stock")))
        .alias("errors"),
        F.when(F.col("src").isNotNull(), (F.coalesce("opening", _zero()) + F.col("E")).cast(BALANCE))
        .alias("source_balance_after"),
    )
    return result.unionByName(rejected)


def _walk_undecided(open_q: DataFrame, known_rows: DataFrame, decided: DataFrame) -> DataFrame:
    """(request_id, accepted) of the requests the bounds left open: each starts from
    the opening balance plus every earlier known effect at its source (a running
    sum over the items concerned only), then the fold adds the undecided ones."""
    q = F.col("qty")
    known_effects = known_rows.select("item_id", "requested_at", "request_id", "src", "dst", "qty").unionByName(
        decided.where("accepted").select("item_id", "requested_at", "request_id", "src", "dst", "qty"))
    hot = open_q.select("item_id").distinct()
    k_legs = _legs(known_effects.join(hot, "item_id", "left_semi"), {"k": (-q, q)}, 1)
    known_before = running_total(k_legs.unionByName(_at_source(open_q, ["k"], 0)), ["item_id", "location_id"],
                                 _order(), "k", "K").where(F.col("_type") == 0).select("request_id", "K")
    stream = (open_q.join(known_before, "request_id")
              .select("item_id", "requested_at", "request_id", "src", "dst", "qty",
                      (F.col("opening") + F.col("K")).cast(BALANCE).alias("known"))
              .repartition("item_id").sortWithinPartitions("item_id", "requested_at", "request_id"))
    return stream.mapInPandas(_fold_undecided, _FOLD_SCHEMA)
