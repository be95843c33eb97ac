"""Consolidating spelling variants of catalog names.

Two items are similar when their folded names have the same sequence of digit
runs and are within edit distance 2; groups are the connected components of
similarity and each item maps to the smallest id of its group.

Candidate pairs come from an exact similarity join, not from comparing every pair
in a block. Items whose folded names are equal are collapsed first (one
representative per name, grouped by an aggregate). Each remaining name is cut
into five segments by its length. Two edits change at most two of them, so of any
three segments at least one occurs unchanged in every name within distance 2,
shifted by at most two places. Every name is therefore indexed by its three rarest
segments only, and a word that many names share forms no pairs. Names probe with
their substrings at the matching lengths and shifts (65 keys per name); an
equi-join on (digit runs, length, segment number, segment hash) yields the
candidates, which Spark's thresholded ``levenshtein`` verifies. Components
of the verified edges are the groups, however long their chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions.text import fold_name
from stockledger.operators.components import connected_components
from stockledger.operators.positions import checkpointed

MAX_EDITS = 2
_SEGMENTS = 5
_INDEXED = MAX_EDITS + 1


def folded_names(items: DataFrame) -> DataFrame:
    """(id, folded, digits): folded name and its digit runs joined by commas."""
    f = items.select("id", fold_name(F.col("nome")).alias("folded"))
    return f.withColumn("digits", F.array_join(F.regexp_extract_all(F.col("folded"), F.lit("[0-9]+"), 0), ","))


def _segment(length: F.Column, i: F.Column) -> tuple[F.Column, F.Column]:
    """Start (0-based) and length of segment ``i`` of a string of ``length``: the
    last ``length % 5`` segments are one longer."""
    rem = length % _SEGMENTS
    base = ((length - rem) / _SEGMENTS).cast("int")
    longer = i + rem - _SEGMENTS
    return base * i + F.greatest(F.lit(0), longer), base + (longer >= 0).cast("int")


def _index(names: DataFrame) -> DataFrame:
    """(rep, digits, L, seg, h): the three rarest segments of each name."""
    n = F.length("folded")
    segs = []
    for i in range(_SEGMENTS):
        start, ln = _segment(n, F.lit(i))
        segs.append(F.struct(F.lit(i).alias("seg"), start.alias("start"), ln.alias("len")))
    idx = names.select("rep", "folded", "digits", n.alias("L"), F.explode(F.array(*segs)).alias("s"))
    idx = idx.select("rep", "digits", "L", F.col("s.seg").alias("seg"),
                     F.xxhash64(F.expr("substring(folded, s.start + 1, s.len)")).alias("h"))
    key = ["digits", "L", "seg", "h"]
    counted = idx.join(idx.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).hint("merge"), key)
    rarest = counted.groupBy("rep", "digits", "L").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("n", "seg", "h"))), 1, _INDEXED).alias("s"))
    return rarest.select("rep", "digits", "L", F.inline("s")).drop("n")


def _probes(names: DataFrame) -> DataFrame:
    """(rep, digits, L, seg, h): where each name may hold a segment of a name of length ``L``.

    The edits before a segment move it by at most their number, and those behind it make
    up the rest of the difference in length, which leaves 65 places."""
    combos = [F.struct(F.lit(dl).alias("dl"), F.lit(i).alias("seg"), F.lit(d).alias("shift"))
              for dl in range(-MAX_EDITS, MAX_EDITS + 1) for i in range(_SEGMENTS)
              for d in range(-MAX_EDITS, MAX_EDITS + 1) if abs(d) + abs(dl + d) <= MAX_EDITS]
    m = F.length("folded")
    p = names.select("rep", "folded", "digits", m.alias("m"), F.explode(F.array(*combos)).alias("c"))
    p = p.withColumn("L", F.col("m") + F.col("c.dl")).where(F.col("L") >= 0).withColumn("seg", F.col("c.seg"))
    start, ln = _segment(F.col("L"), F.col("seg"))
    p = p.withColumn("_start", start + F.col("c.shift")).withColumn("_len", ln).where(
        (F.col("_start") >= 0) & (F.col("_start") + F.col("_len") <= F.col("m")))
    return p.select("rep", "digits", "L", "seg",
                    F.xxhash64(F.expr("substring(folded, _start + 1, _len)")).alias("h")).distinct()


def candidate_pairs(names: DataFrame) -> DataFrame:
    """Distinct pairs (a, b), a < b, of names that share an indexed segment.

    Both sides have many times the rows of the catalog, which Spark's estimate of their
    size does not see, so the join is told to shuffle them and not to broadcast one."""
    idx = _index(names).withColumnRenamed("rep", "a")
    probe = _probes(names).withColumnRenamed("rep", "b")
    return idx.join(probe.hint("merge"), ["digits", "L", "seg", "h"]).where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def similar_pairs(names: DataFrame) -> DataFrame:
    """Verified edges (a, b), a < b, between representatives of distinct folded names."""
    text = names.select("rep", "folded")
    cand = candidate_pairs(names).join(text.withColumnRenamed("rep", "a").withColumnRenamed("folded", "fa"), "a").join(
        text.withColumnRenamed("rep", "b").withColumnRenamed("folded", "fb"), "b")
    return cand.where(F.levenshtein("fa", "fb", MAX_EDITS) >= 0).select("a", "b")


def consolidate_item_names(items: DataFrame) -> DataFrame:
    """(id, canonical_id) for every catalog item."""
    f = folded_names(items)
    reps = f.groupBy("folded", "digits").agg(F.min("id").alias("rep"))
    members = f.join(reps, ["folded", "digits"], "left").select(
        "id", F.coalesce("rep", "id").alias("rep"))
    names = checkpointed(reps.where(F.col("folded").isNotNull()))
    edges = checkpointed(similar_pairs(names))
    labels = connected_components(edges)
    return members.join(labels.withColumnRenamed("v", "rep"), "rep", "left").select(
        "id", F.coalesce("label", "rep").alias("canonical_id"))


def rekey_ledger(movements: DataFrame, canonical: DataFrame) -> DataFrame:
    """Movements with item ids replaced by their canonical id (unknown ids kept)."""
    m = canonical.select(F.col("id").alias("_iid"), "canonical_id")
    return movements.join(m, movements["item_id"] == m["_iid"], "left").withColumn(
        "item_id", F.coalesce("canonical_id", "item_id")).drop("_iid", "canonical_id")
