"""Category adds, renames and deletes applied in request order, in parallel.

Adds are validated and numbered independently of the other changes. A delete
removes a category that exists at that moment. A rename succeeds when its
category exists, the new name is not null and no *other* category holds that
name at that moment; so one rename's outcome can depend on earlier renames of
any category. Rather than replaying every event in one task, the outcomes are
found as a fixed point: starting from "every eligible rename succeeds", each
round recomputes every rename from the previous round's outcomes. A rename
depends only on earlier events, so after round k the first k renames are final
and a round that changes nothing has reached the one consistent answer, which
is the sequential one. Each round is a few parallel jobs:

* name intervals: for each category, the spans during which it holds each of
  its names (from creation or a successful rename to the next one or to its
  deletion), found by numbering each category's name changes and joining each
  change to the next;
* a sweep per name: interval starts add (1, holder id) and ends subtract it in
  event order, and each rename reads how many categories, and which one when
  there is exactly one, hold its target name just before it. The sweep is the
  skew-safe ``running_total``, so a name used by many events is spread over
  many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.operators.positions import checkpointed, per_key_position, running_total, with_position


def _events(changes: DataFrame, categories: DataFrame, accepted_adds: DataFrame) -> DataFrame:
    """(pos, requested_at, kind, id, nome): category events numbered in request
    order; existing categories are 'init' events at position 0 and accepted adds
    'init' events at their own position."""
    cc = changes.where(F.col("entity") == "category")
    numbered = with_position(cc, [F.col("requested_at").asc(), F.col("change_id").asc()], "pos").select(
        "pos", "change_id", "requested_at", "action", F.col("category_id").alias("id"), "nome")
    numbered = checkpointed(numbered)
    adds = numbered.join(accepted_adds.select("change_id", F.col("id").alias("_new")), "change_id").select(
        "pos", "requested_at", F.lit("init").alias("kind"), F.col("_new").alias("id"), "nome")
    other = numbered.where(F.col("action").isin("rename", "delete") & F.col("id").isNotNull()).select(
        "pos", "requested_at", F.col("action").alias("kind"), "id", "nome")
    existing = categories.select(F.lit(0).cast("bigint").alias("pos"),
                                 F.lit(None).cast("timestamp_ntz").alias("requested_at"),
                                 F.lit("init").alias("kind"), "id", "nome")
    return existing.unionByName(adds).unionByName(other)


def _lifetimes(events: DataFrame) -> DataFrame:
    """(id, created, deleted, deleted_at): creation position and the first delete
    after it (null when never deleted)."""
    created = events.where(F.col("kind") == "init").groupBy("id").agg(F.min("pos").alias("created"))
    deletes = events.where(F.col("kind") == "delete").join(created, "id").where(F.col("pos") > F.col("created"))
    first_delete = deletes.groupBy("id").agg(F.min(F.struct("pos", "requested_at")).alias("_d"))
    return created.join(first_delete, "id", "left").select(
        "id", "created", F.col("_d.pos").alias("deleted"), F.col("_d.requested_at").alias("deleted_at"))


def _intervals(inits: DataFrame, renames: DataFrame, life: DataFrame) -> DataFrame:
    """(id, nome, start, end): name spans of each category given the successful
    renames; ``end`` is the next name change or the deletion (null: never)."""
    points = inits.select("id", "nome", F.col("pos").alias("start")).unionByName(
        renames.where("ok").select("id", "nome", F.col("pos").alias("start")))
    ranked = per_key_position(points, "id", [F.col("id").asc(), F.col("start").asc()], "_k")
    nxt = ranked.select("id", (F.col("_k") - 1).alias("_k"), F.col("start").alias("_next"))
    return ranked.join(nxt, ["id", "_k"], "left").join(life.select("id", "deleted"), "id").select(
        "id", "nome", "start", F.coalesce("_next", "deleted").alias("end"))


def _conflicts(intervals: DataFrame, renames: DataFrame) -> DataFrame:
    """(pos, conflict) for every eligible rename: another category holds its target
    name just before it."""
    starts = intervals.select("nome", F.col("start").alias("pos"), F.lit(1).alias("type"),
                              F.lit(1).cast("bigint").alias("n"), F.col("id").alias("ids"),
                              F.lit(None).cast("bigint").alias("who"))
    ends = intervals.where(F.col("end").isNotNull()).select(
        "nome", F.col("end").alias("pos"), F.lit(2).alias("type"), F.lit(-1).cast("bigint").alias("n"),
        (-F.col("id")).alias("ids"), F.lit(None).cast("bigint").alias("who"))
    asks = renames.select("nome", "pos", F.lit(0).alias("type"), F.lit(0).cast("bigint").alias("n"),
                          F.lit(0).cast("bigint").alias("ids"), F.col("id").alias("who"))
    sweep = running_total(starts.unionByName(ends).unionByName(asks), ["nome"],
                          [F.col("pos").asc(), F.col("type").asc()], ["n", "ids"], ["holders", "holder_ids"])
    asked = sweep.where(F.col("type") == 0)
    conflict = (F.col("holders") >= 2) | ((F.col("holders") == 1) & (F.col("holder_ids") != F.col("who")))
    return asked.select("pos", conflict.alias("conflict"))


def category_history(changes: DataFrame, categories: DataFrame, accepted_adds: DataFrame) -> DataFrame:
    """Every category that exists or existed after the changes: (id, nome,
    created_at, updated_at, deleted_at, renamed_at of the last successful rename).

    ``accepted_adds`` holds (change_id, id, nome, requested_at) of the validated
    adds with their new ids."""
    events = checkpointed(_events(changes, categories, accepted_adds))
    life = checkpointed(_lifetimes(events))
    inits = events.where(F.col("kind") == "init")
    renames = events.where(F.col("kind") == "rename").join(life, "id").where(
        F.col("nome").isNotNull() & (F.col("created") < F.col("pos"))
        & (F.col("deleted").isNull() | (F.col("deleted") > F.col("pos")))
    ).select("pos", "requested_at", "id", "nome")
    renames = checkpointed(renames.withColumn("ok", F.lit(True)))
    while True:
        conflicts = _conflicts(_intervals(inits, renames, life), renames)
        nxt = checkpointed(renames.drop("ok").join(conflicts, "pos").select(
            "pos", "requested_at", "id", "nome", (~F.col("conflict")).alias("ok")))
        changed = nxt.join(renames.select("pos", F.col("ok").alias("_was")), "pos").where(
            F.col("ok") != F.col("_was")).limit(1).count()
        renames = nxt
        if changed == 0:
            break
    last = renames.where("ok").groupBy("id").agg(F.max(F.struct("pos", "nome", "requested_at")).alias("_r"))
    first = inits.groupBy("id").agg(F.min(F.struct("pos", "nome")).alias("_i"))
    stamps = categories.select("id", "created_at", "updated_at").unionByName(
        accepted_adds.select("id", F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at")))
    return (first.join(last, "id", "left").join(life.select("id", "deleted_at"), "id").join(stamps, "id")
            .select("id", F.coalesce(F.col("_r.nome"), F.col("_i.nome")).alias("nome"), "created_at", "updated_at",
                    "deleted_at", F.col("_r.requested_at").alias("renamed_at")))
