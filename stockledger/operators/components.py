"""Connected components of a graph given as an edge table.

Every round replaces each vertex by one of its neighbours (or keeps it) and drops
the edges that became loops, until none is left. Even rounds choose the smallest
id, which contracts stars at once; odd rounds choose the smallest salted hash of
the id, so that chains, whatever their length or numbering, lose a constant share
of their vertices. The number of rounds therefore grows with the logarithm of the
largest component, and there is no limit on it. What is left when few edges remain
is solved in one task by union-find.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.operators.positions import checkpointed

#: Edges that one task may hold; with more of them the graph is contracted in parallel.
FEW_EDGES = 200_000

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(old, new) for every end of the edges: the smallest id of its component."""
    parent: dict[int, int] = {}

    def root(v: int) -> int:
        while parent.setdefault(v, v) != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            x, y = root(a), root(b)
            parent[max(x, y)] = min(x, y)
    olds = list(parent)
    yield pa.RecordBatch.from_arrays([pa.array(olds, pa.int64()), pa.array([root(v) for v in olds], pa.int64())],
                                     names=["old", "new"])


def connected_components(edges: DataFrame, few_edges: int = FEW_EDGES) -> DataFrame:
    """(v, label) for every vertex of ``edges`` (a, b): the smallest id of its component.

    Loops and repeated edges are harmless; an edge with a null end is ignored.
    Neighbours are compared by a combinable minimum, so a hub costs one partial row
    per task; each round's smaller graph is checkpointed."""
    left = checkpointed(edges.select("a", "b").where(F.col("a") != F.col("b")))
    ends = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    vertices = ends.select(F.col("a").alias("v")).union(ends.select("b")).distinct()
    steps: list[DataFrame] = []
    while n := left.count():
        if n <= few_edges:
            ends_of = left.select(F.col("a").cast("bigint"), F.col("b").cast("bigint"))
            steps.append(checkpointed(ends_of.coalesce(1).mapInArrow(_union_find, "old bigint, new bigint")))
            break
        both = left.union(left.select("b", "a"))
        rank = (lambda c: F.lit(0)) if len(steps) % 2 == 0 else (
            lambda c, salt=len(steps): F.xxhash64(F.lit(salt), c))
        near = both.groupBy("a").agg(F.min(F.struct(rank(F.col("b")).alias("r"), F.col("b").alias("v"))).alias("n"))
        own = F.struct(rank(F.col("a")).alias("r"), F.col("a").alias("v"))
        step = checkpointed(near.select(F.col("a").alias("old"), F.least(F.col("n"), own)["v"].alias("new")))
        left = checkpointed(
            left.join(step.select(F.col("old").alias("a"), F.col("new").alias("x")), "a")
            .join(step.select(F.col("old").alias("b"), F.col("new").alias("y")), "b")
            .where(F.col("x") != F.col("y"))
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        steps.append(step)
    if not steps:
        return vertices.select("v", F.col("v").alias("label"))
    final = steps[-1]
    for step in reversed(steps[:-1]):
        later = final.select(F.col("old").alias("new"), F.col("new").alias("last"))
        final = step.join(later, "new", "left").select("old", F.coalesce("last", "new").alias("new"))
    smallest = final.groupBy("new").agg(F.min("old").alias("least"))
    labels = final.join(smallest, "new").select(F.col("old").alias("v"), F.least("least", "new").alias("label"))
    return vertices.join(labels, "v", "left").select("v", F.coalesce("label", "v").alias("label"))
