"""Movements that were corrected by later entries instead of being changed in place.

A correction is normally two entries: a reversal of kind 'Estorno', which repeats the
movement with its ends swapped, and a replacement with the right values. Both name what
they correct: a movement, or an earlier entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.operators.ledger import distinct_movements
from stockledger.operators.positions import checkpointed, per_key_position
from stockledger.schema import ESTORNO

_COMPARED = ["item_id", "origem_id", "destino_id", "quantidade", "tipo"]


def is_reversal(kind: Column) -> Column:
    """Reversals are typed in any case, at times with spaces around."""
    return F.coalesce(F.lower(F.trim(kind)) == F.lit(ESTORNO), F.lit(False))


def _same_end(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) == F.coalesce(b, F.lit(0))


def movement_corrections(corrections: DataFrame, movements: DataFrame) -> DataFrame:
    """Each reversal of a movement next to the entry that replaces it: the first with the
    first, the second with the second, in order of id. A missing half leaves a null id.

    A movement may be corrected very often, so entries are numbered through global
    positions instead of a window per movement."""
    entries = distinct_movements(corrections, ["id", "corrige_id", *_COMPARED]).withColumn("_reversal", is_reversal(F.col("tipo")))
    keyed = entries.withColumn("_key", F.struct("corrige_id", "_reversal"))
    numbered = per_key_position(keyed, "_key", [F.col("_key").asc(), F.col("id").asc()], "pair_no")
    entry = F.struct("id", *_COMPARED)
    pairs = numbered.groupBy("corrige_id", "pair_no").agg(
        F.max(F.when(F.col("_reversal"), entry)).alias("r"), F.max(F.when(~F.col("_reversal"), entry)).alias("n"))

    wanted = entries.select(F.col("corrige_id").alias("id")).distinct()
    original = distinct_movements(movements.join(wanted, "id", "left_semi"), ["id", *_COMPARED])
    earlier = entries.select("id", *_COMPARED).join(wanted, "id", "left_semi").join(original.select("id"), "id", "left_anti")
    corrected = original.unionByName(earlier).select(F.col("id").alias("corrige_id"), F.struct("id", *_COMPARED).alias("m"))

    r, n, m = (lambda c, side=side: F.col(side)[c] for side in "rnm")
    exact = (r("item_id").eqNullSafe(m("item_id")) & r("quantidade").eqNullSafe(m("quantidade"))
             & _same_end(r("origem_id"), m("destino_id")) & _same_end(r("destino_id"), m("origem_id")))
    differs = {c: ~_same_end(n(c), m(c)) if c in ("origem_id", "destino_id") else ~n(c).eqNullSafe(m(c)) for c in _COMPARED}
    changed = F.array_compact(F.array(*[F.when(d, F.lit(c)) for c, d in differs.items()]))
    return pairs.join(corrected, "corrige_id", "left").select(
        "corrige_id", F.col("pair_no").cast("int").alias("pair_no"), r("id").alias("reversal_id"), n("id").alias("replacement_id"),
        F.when(F.col("r").isNotNull() & F.col("m").isNotNull(), exact).alias("reversal_exact"),
        F.when(F.col("n").isNotNull() & F.col("m").isNotNull(), changed).alias("changed"))


def corrected_movement(entries: DataFrame, movements: DataFrame) -> DataFrame:
    """(id, movement_id): the movement that each entry leads to, directly or through other
    entries. Entries that lead to none, or in a circle, are left out.

    Every round lets each open entry skip to where its target points, so the distance
    covered doubles and a chain of n entries takes about log2(n) rounds."""
    targets = movements.select(F.col("id").alias("at")).join(entries.select(F.col("corrige_id").alias("at")), "at", "left_semi")
    steps = checkpointed(entries.select("id", F.col("corrige_id").alias("at"))
                         .join(targets.distinct().withColumn("found", F.lit(True)), "at", "left")
                         .select("id", "at", F.coalesce("found", F.lit(False)).alias("found")))
    covered, left = 1, steps.where(~F.col("found")).count()
    entries_open = left
    while left and covered <= entries_open:  # a way longer than all open entries together is a circle
        onward = steps.select(F.col("id").alias("at"), F.col("at").alias("_at"), F.col("found").alias("_found"))
        moved = steps.where(~F.col("found")).join(onward, "at")  # a target that is no entry ends the chain
        steps = checkpointed(steps.where("found").unionByName(moved.select("id", F.col("_at").alias("at"), F.col("_found").alias("found"))))
        covered, left = 2 * covered, steps.where(~F.col("found")).count()
    return steps.where("found").select("id", F.col("at").alias("movement_id"))


def corrected_ledger(movements: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every movement as its latest correction left it: with the values of the replacement,
    or gone if the latest entry is a reversal. ``entry_id`` names the deciding entry."""
    values = ["item_id", "origem_id", "destino_id", "quantidade", "tipo", "observacao"]
    entries = corrections.dropDuplicates(["id"])
    latest = corrected_movement(entries.select("id", "corrige_id"), movements).groupBy("movement_id").agg(F.max("id").alias("id"))
    deciding = latest.join(entries, "id").select(
        F.col("movement_id").alias("id"), F.struct(F.col("id").alias("entry_id"), *values, "created_at").alias("e"))
    joined = distinct_movements(movements).join(deciding, "id", "left")
    stays = F.col("e").isNull() | ~is_reversal(F.col("e.tipo"))
    own = {c: F.when(F.col("e").isNull(), F.col(c)).otherwise(F.col("e")[c]).alias(c) for c in values}
    return joined.where(stays).select(
        "id", *own.values(), "created_at",
        F.when(F.col("e").isNull(), F.col("updated_at")).otherwise(F.col("e.created_at")).alias("updated_at"), "e.entry_id")
