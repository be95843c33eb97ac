"""Centroid clustering in exact integers, with a progressive Walsh-Hadamard search.

Every vector of 64 components becomes integers, so sums, means and distances are exact and
do not depend on how Spark splits the rows. The Walsh-Hadamard transform keeps distances,
times 64, and gathers what vectors have in common in its first, coarse coefficients. The
search adds up squared coefficient differences from coarse to fine. What the rest can still
add lies between two bounds that follow from the lengths of what remains; a centroid whose
least possible distance exceeds the largest possible one of another is dropped. Those left
are compared over all 64 coefficients.

A round reads the vectors once and returns one row per task and cluster; Spark adds them up
and the driver gets a row for each of the few centroids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 64
SCALE = 1024
#: Components from here on are left out with their vectors, as a distance might not fit 64 bits.
LARGEST = 2.0 ** 17
_PLAIN = 2 ** 21  # below it, transformed distances fit 64 bits; larger integers are computed as Python's own
_STEPS = ((0, 4), (4, 16), (16, 64))


def _butterflies(values: np.ndarray) -> np.ndarray:
    out = values
    for width in (1, 2, 4, 8, 16, 32):
        pairs = out.reshape(len(values), -1, 2, width)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
    return out.reshape(len(values), SIZE)


#: Coefficients by the number of sign changes of their pattern: coarse ones first.
_COARSE_FIRST = np.argsort((np.diff(_butterflies(np.eye(SIZE, dtype=np.int64)).T) != 0).sum(axis=1), kind="stable")


def transform(values: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard coefficients of each row, from coarse to fine."""
    return _butterflies(values)[:, _COARSE_FIRST]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of integers the number of the nearest centroid, the smaller one of
    equally near ones, and its squared distance."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) >= _PLAIN:
        vectors, centroids = vectors.astype(object), centroids.astype(object)
    v, c = transform(vectors), transform(centroids)
    row, which = (x.ravel() for x in np.indices((len(v), len(c))))
    summed = np.zeros(len(row), v.dtype)
    v_rest, c_rest = (v * v).sum(axis=1), (c * c).sum(axis=1)
    for a, b in _STEPS:
        difference = v[row, a:b] - c[which, a:b]
        summed = summed + (difference * difference).sum(axis=1)
        if b < SIZE:
            v_rest, c_rest = v_rest - (v[:, a:b] ** 2).sum(axis=1), c_rest - (c[:, a:b] ** 2).sum(axis=1)
            x, y = np.sqrt(v_rest.astype(float))[row], np.sqrt(c_rest.astype(float))[which]
            least, most = summed.astype(float) + (x - y) ** 2, summed.astype(float) + (x + y) ** 2
            bound = np.minimum.reduceat(most, _starts(row))
            stays = least <= bound[row] * (1 + 1e-9)  # the margin exceeds any rounding
            row, which, summed = row[stays], which[stays], summed[stays]
    best = np.minimum.reduceat(summed, _starts(row))
    hits = np.flatnonzero(summed == best[row])
    first = hits[_starts(row[hits])]
    return which[first], best // SIZE


def _starts(row: np.ndarray) -> np.ndarray:
    """Where each row begins; every row is there and they are in order."""
    return np.flatnonzero(np.diff(row, prepend=-1))


def integers(batch: pa.RecordBatch) -> np.ndarray:
    """The scaled vectors of a batch, rounded down."""
    values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(values.reshape(-1, SIZE) * SCALE).astype(np.int64)


@dataclass
class Clusters:
    centroids: np.ndarray
    #: Summed squared distance of each cluster's vectors to its centroid.
    inertia: list[int]


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows with exactly 64 components, all of them finite numbers
    below ``LARGEST``. Repeated rows count as often as they occur."""
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(LARGEST)))  # false for NaN
    return vectors.where((F.size("embedding") == SIZE) & fits).select("vec_id", F.col("embedding").cast("array<double>"))


def _totals(vectors: DataFrame, centroids: np.ndarray) -> dict[int, dict]:
    """Number of vectors, summed distances and summed components by cluster."""
    k = len(centroids)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, distances, sums = [0] * k, [0] * k, np.zeros((k, SIZE), object)
        for batch in batches:
            if batch.num_rows:
                rows = integers(batch)
                cluster, distance = nearest(rows, centroids)
                for c in np.unique(cluster).tolist():
                    own = cluster == c
                    count[c] += int(own.sum())
                    distances[c] += sum(distance[own].tolist())
                    sums[c] += rows[own].sum(axis=0).astype(object)
        number = pa.decimal128(38, 0)
        yield pa.RecordBatch.from_arrays([
            pa.array(range(k), pa.int32()), pa.array(count, pa.int64()), pa.array(map(Decimal, distances), number),
            pa.array([[Decimal(int(x)) for x in s] for s in sums], pa.list_(number))], names=["cluster", "n", "distance", "sums"])

    parts = vectors.mapInArrow(summed, "cluster int, n bigint, distance decimal(38,0), sums array<decimal(38,0)>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.sum("distance").alias("distance"),
                                          F.array(*[F.sum(F.col("sums")[i]) for i in range(SIZE)]).alias("sums"))
    return {r["cluster"]: r for r in totals.collect()}  # a row per centroid


def fit_clusters(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> Clusters:
    """Lloyd's algorithm over all usable ``vectors``. It starts from the ``k`` of them whose
    SHA-256 of ``<seed>:<vec_id>`` is smallest. Each round moves every centroid that has
    vectors to their mean, rounded down. Fewer vectors than ``k`` give fewer centroids."""
    rows = usable(vectors)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(order, "embedding").limit(k).collect()
    centroids = np.floor(np.array([r["embedding"] for r in first], float).reshape(-1, SIZE) * SCALE).astype(np.int64)
    if not len(centroids):
        return Clusters(centroids, [])
    for _ in range(rounds):
        moved = centroids.copy()
        for c, total in _totals(rows, centroids).items():
            if total["n"]:
                moved[c] = [int(x) // total["n"] for x in total["sums"]]
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved
    totals = _totals(rows, centroids)
    return Clusters(centroids, [int(totals[c]["distance"]) for c in range(len(centroids))])


def assign_clusters(vectors: DataFrame, clusters: Clusters) -> DataFrame:
    """(vec_id, cluster, distance): the nearest centroid of every usable vector and the
    squared distance to it."""
    centroids = clusters.centroids

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(integers(batch), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)),
                                                  pa.array(distance.astype(np.int64))], names=["vec_id", "cluster", "distance"])

    rows = usable(vectors).withColumn("vec_id", F.col("vec_id").cast("bigint"))
    return rows.mapInArrow(work, "vec_id bigint, cluster int, distance bigint")
