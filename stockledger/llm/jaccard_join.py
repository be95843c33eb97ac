"""Similar texts by the Jaccard index of their word n-grams.

Each text is a set of hashed n-grams. A set is sampled by minimum hashes: for each of
``SAMPLES`` random orders, the first of its n-grams. In every run, sets with the
same sample form a node; a pair with similarity ``s`` does so with probability ``s``.
Nodes with few members are left for brute force. A large one shows a frequent n-gram: its
members go on with their next n-gram that is not frequent, and texts made of frequent
n-grams for a large part meet by their rarest ones, so that no set is dealt to more and
more nodes. Groups of near copies are linked to one of their members on the way. There are
so many runs that the chance to miss a pair at the threshold is below ``1 - recall``.

Equal sets are one class throughout. In a bucket the samples are compared; what looks
similar is linked to one member, never to all. The connected classes are then compared
exactly by their n-grams, large groups in tiles of bounded size. Links are counted
where they are found and only one link per class leaves a tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.blocks import byte_texts, map_blocks
from stockledger.llm.substring_dedup import mixed, word_names
from stockledger.operators.components import connected_components
from stockledger.operators.positions import checkpointed

SAMPLES = 64
#: Members of a node that are compared by brute force, and classes on one side of a tile.
BUCKET = 500
DEEPEST = 6
#: So many ids at most are sent to every task to pick their texts.
FEW_IDS = 200_000
_ORDERS = np.random.default_rng(11).integers(1, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def ngram_sets(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed ``n``-grams of all texts, in order within each, and their numbers.
    A text with fewer words has one n-gram of all its words; one without words has none."""
    words, counts = word_names(texts)
    doc = np.repeat(np.arange(len(texts)), counts)
    total = np.zeros(len(words), np.uint64)
    alone = np.arange(len(words)) + n > np.repeat(np.cumsum(counts), counts)
    for at in range(n):
        inside = np.zeros(len(words), bool)
        inside[:max(0, len(words) - at)] = doc[at:] == doc[:max(0, len(doc) - at)]
        follows = np.zeros(len(words), np.uint64)
        follows[:max(0, len(words) - at)] = words[at:]
        total = np.where(inside, total * _STEP + follows, total)
    first = np.zeros(len(words), bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True
    use = ~alone | (first & (counts[doc] < n) if len(words) else first)
    grams, doc = mixed(total[use]), doc[use]
    order = np.lexsort([grams, doc])
    grams, doc = grams[order], doc[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])
    return grams[new], np.bincount(doc[new], minlength=len(texts))


def _sketch(block: pa.RecordBatch, n: int) -> dict:
    grams, sizes = ngram_sets(byte_texts(block.column("text")), n)
    some = np.flatnonzero(sizes)
    begins = (np.cumsum(sizes) - sizes)[some]
    samples = np.zeros((len(some), SAMPLES), np.int32)
    keys = np.zeros((2, len(sizes)), np.int64)
    if len(some):
        for k, order in enumerate(_ORDERS):
            samples[:, k] = np.minimum.reduceat((grams * order) >> np.uint64(32), begins).astype(np.uint32).view(np.int32)
        keys[0, some] = np.add.reduceat(grams, begins).view(np.int64)
        keys[1, some] = np.add.reduceat(mixed(grams ^ _STEP), begins).view(np.int64)
    values = iter(samples)
    return {"id": block.column("id"), "k1": keys[0], "k2": keys[1],
            "samples": [next(values) if size else None for size in sizes]}


def by_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key`` from batches in which equal values follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if held and held[-1].column(key)[0].as_py() != values[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _stars(similar: np.ndarray) -> np.ndarray:
    """For each member of a similarity matrix the first member that it is connected to."""
    label = np.arange(len(similar))
    while True:
        new = np.minimum(label, np.where(similar, label, len(label)).min(axis=1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare_samples(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for group in by_group(batches, "bucket"):
        ids = group["id"].to_numpy()
        samples = group["samples"].combine_chunks().flatten().to_numpy().reshape(len(ids), SAMPLES)
        equal = np.zeros((len(ids), len(ids)), np.int16)
        for k in range(SAMPLES):
            equal += samples[:, k][:, None] == samples[:, k]
        star = _stars(equal >= least * SAMPLES)
        linked = np.flatnonzero(star != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[star[linked]]), pa.array(ids[linked])], names=["a", "b"])


def common_ngrams(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many n-grams each two sets have in common. N-grams with the same holders are
    one weighted column, which leaves few columns for near copies."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    distinct, at, holders = np.unique(grams, return_inverse=True, return_counts=True)
    pattern = np.zeros(len(distinct), np.uint64)
    np.add.at(pattern, at, mixed(owner.astype(np.uint64) + np.uint64(1)))
    shared = holders > 1
    _, column = np.unique(pattern[shared], return_inverse=True)
    weight = np.bincount(column)
    place = np.full(len(distinct), -1)
    place[shared] = column
    place = place[at]
    total = np.zeros((len(sizes), len(sizes)), np.float64)
    order = np.argsort(place, kind="stable")
    order = order[np.searchsorted(place[order], 0):]
    for begin in range(0, len(weight), 2048):
        here = order[np.searchsorted(place[order], begin):np.searchsorted(place[order], begin + 2048)]
        matrix = np.zeros((len(sizes), min(2048, len(weight) - begin)), np.float32)
        matrix[owner[here], place[here] - begin] = 1
        total += (matrix * weight[begin:begin + 2048].astype(np.float32)) @ matrix.T
    return np.rint(total).astype(np.int64)


def _compare_sets(batches: Iterator[pa.RecordBatch], n: int, threshold: float) -> Iterator[pa.RecordBatch]:
    for group in by_group(batches, "bucket"):
        ids, copies, side, across = (group[c].to_numpy() for c in ("id", "copies", "side", "across"))
        grams, sizes = ngram_sets(byte_texts(group["text"].combine_chunks()), n)
        common = common_ngrams(grams, sizes)
        similar = common >= threshold * (sizes[:, None] + sizes - common) - 1e-9
        np.fill_diagonal(similar, False)
        if across[0]:
            similar &= side[:, None] != side  # pairs of one side belong to that side's own tile
        star = _stars(similar)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[star]), pa.array(similar @ copies)],
                                         names=["id", "other", "links"])


def _tiles(rows: DataFrame, key: str, size: str, limit: int) -> DataFrame:
    """Deal the rows of each group to ``bucket``s: one if it has at most ``limit`` rows,
    else one for each pair of its parts, which hold about ``limit`` rows."""
    parts = F.ceil(F.col(size) / limit).cast("int")
    rows = rows.withColumn("_parts", parts).withColumn("side", F.pmod(F.xxhash64("id"), F.col("_parts")).cast("int"))
    rows = rows.withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    pair = F.struct(F.least("side", "_with"), F.greatest("side", "_with"))
    return rows.withColumns({"bucket": F.xxhash64(key, pair), "across": F.least("side", "_with") != F.greatest("side", "_with")}).drop("_parts", "_with")


def _in_buckets(rows: DataFrame) -> DataFrame:
    return rows.repartition("bucket").sortWithinPartitions("bucket", "id")


def _all_ngrams(block: pa.RecordBatch, n: int) -> dict:
    grams, sizes = ngram_sets(byte_texts(block.column("text")), n)
    row = pa.array(np.repeat(np.arange(len(sizes)), sizes))
    return {"gram": grams.view(np.int64)} | {c: block.column(c).take(row) for c in ("node", "n", "at")}


def _first_ngrams(block: pa.RecordBatch, n: int, frequent: np.ndarray) -> dict:
    """For each text and each of its ``runs`` the first n-gram in that run's order that is
    not ``frequent``. Texts without other n-grams have none."""
    grams, sizes = ngram_sets(byte_texts(block.column("text")), n)
    rare = ~np.isin(grams, frequent)
    counts = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[rare], minlength=len(sizes))
    grams, some = grams[rare], np.flatnonzero(counts)
    begins = (np.cumsum(counts) - counts)[some]
    runs = block.column("runs")
    row = np.repeat(np.arange(len(sizes)), runs.value_lengths().to_numpy())
    run = runs.flatten().to_numpy()
    keep = counts[row] > 0
    row, run = row[keep], run[keep]
    first = np.zeros(len(row), np.uint64)
    for k in np.unique(run):
        smallest = np.zeros(len(sizes), np.uint64)
        smallest[some] = np.minimum.reduceat(grams * _ORDERS[k], begins)
        first[run == k] = smallest[row[run == k]] * np.uint64(pow(int(_ORDERS[k]), -1, 2**64))
    return {"id": block.column("id").take(pa.array(row)), "run": run, "gram": first.view(np.int64)}


def _rarest_ngrams(block: pa.RecordBatch, n: int, frequent: np.ndarray, threshold: float) -> dict:
    """The rarest n-grams of each text of which ``frequent`` ones, given in order of their
    frequency, are more than a third: so many that two similar texts have one in common."""
    grams, sizes = ngram_sets(byte_texts(block.column("text")), n)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(frequent)
    at = np.minimum(np.searchsorted(frequent, grams, sorter=order), len(frequent) - 1)
    rank = np.where(frequent[order[at]] == grams, order[at] + 1, 0)
    common = np.bincount(doc[rank > 0], minlength=len(sizes)) * 3 > sizes
    rows = np.lexsort([grams, rank, doc])
    place = np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows = rows[common[doc] & (place <= (sizes - np.ceil(threshold * sizes - 1e-9))[doc])]
    return {"id": block.column("id").take(pa.array(doc[rows])), "gram": grams[rows].view(np.int64)}


def _settle(level: DataFrame, samples: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Of the nodes of ``level`` (node, run, id): the members (node, n, id) of those small
    enough for brute force; links (a, b) found on the way; the members (node, run, n, id) of
    those that are still too large; and for these (node, n, examples) with a member and two
    that do not resemble it.

    A large node may be a group of near copies, which no n-gram takes apart. So its members
    are first compared with one of them. All that resemble it are linked to it, and those
    very close to it leave the node: what is similar to them resembles it too. A node is
    done when all its members are linked. Small nodes with the same members are one."""
    sizes = level.groupBy("node").agg(
        F.count(F.lit(1)).alias("n"), F.expr("bit_xor(xxhash64(id))").alias("members"),
        F.min_by("id", F.xxhash64("node", "id")).alias("one")).where("n > 1")
    once = sizes.groupBy("n", "members", F.when(F.col("n") > BUCKET, F.col("node"))).agg(
        F.min("node").alias("node"), F.min("one").alias("one"))
    shared = checkpointed(level.join(once.select("node", "n", "one"), "node"))
    small = shared.where(F.col("n") <= BUCKET).select("node", "n", "id")
    members = shared.where(F.col("n") > BUCKET).select("node", "run", "id", "one")
    ones = members.select("one").distinct().join(samples.select(F.col("id").alias("one"), F.col("samples").alias("other")), "one")
    equal = F.aggregate(F.zip_with("samples", "other", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    compared = checkpointed(members.join(samples, "id").join(ones, "one").select("node", "run", "id", "one", equal.alias("equal")))
    alike = F.col("equal") >= (threshold - 0.4) * SAMPLES
    links = compared.where(alike & (F.col("id") != F.col("one"))).select(F.col("one").alias("a"), F.col("id").alias("b"))
    rest = compared.where(F.col("equal") < (threshold + 0.05) * SAMPLES)
    unlike = F.when(~alike, F.col("id"))
    left = checkpointed(rest.groupBy("node").agg(
        F.count(F.lit(1)).alias("n"), F.array(F.first("one"), F.min(unlike), F.max(unlike)).alias("examples"))
        .where((F.col("n") > 1) & F.col("examples")[1].isNotNull()))
    rest = checkpointed(rest.join(left, "node").select("node", "run", "n", "id"))
    small = small.unionByName(rest.where(F.col("n") <= BUCKET).select("node", "n", "id"))
    return small, links, rest.where(F.col("n") > BUCKET), left.where(F.col("n") > BUCKET)


def _buckets(classes: DataFrame, texts: DataFrame, n: int, runs: int, threshold: float) -> tuple[DataFrame, DataFrame]:
    """(node, n, id): the members of all nodes, and links (a, b) found on the way.

    What members of a large node share without being similar are frequent n-grams. They go
    on with the first n-gram of the same run that is not known as frequent, so a text never
    has more than one row a run. This loses similar texts only if they consist of frequent
    n-grams for a large part; such texts also meet by their rarest n-grams, which is exact."""
    level = classes.select("id", F.posexplode(F.slice("samples", 1, runs)).alias("run", "sample")).select(
        "id", "run", F.xxhash64("run", "sample").alias("node"))
    samples = classes.select("id", "samples")
    done, links, large, nodes = _settle(level, samples, threshold)
    if nodes.isEmpty():
        return done, links
    ids = checkpointed(large.select("id").union(nodes.select(F.explode("examples"))).distinct())
    held = checkpointed(texts.join(F.broadcast(ids) if ids.count() <= FEW_IDS else ids, "id", "left_semi"))
    sizes: dict[int, int] = {}
    for depth in range(1, DEEPEST):
        examples = held.join(nodes.select("node", "n", F.posexplode("examples").alias("at", "id")), "id")
        shared = map_blocks(examples, lambda b: _all_ngrams(b, n), "node bigint, n bigint, at int, gram bigint").groupBy(
            "node", "gram").agg(F.first("n").alias("n"), F.min("at").alias("one"), F.max("at").alias("other"))
        for row in shared.where("one = 0 and other > 0").groupBy("gram").agg(F.max("n").alias("n")).collect():
            sizes[row["gram"]] = max(row["n"], sizes.get(row["gram"], 0))
        frequent = np.array(sorted(sizes, key=lambda g: (sizes[g], g)), np.int64).view(np.uint64)
        wanted = held.join(large.groupBy("id").agg(F.collect_set("run").alias("runs")), "id")
        level = map_blocks(wanted, lambda b, known=frequent: _first_ngrams(b, n, known), "id bigint, run int, gram bigint").select(
            "id", "run", F.xxhash64(F.lit(depth), "run", "gram").alias("node"))
        small, near, large, nodes = _settle(level, samples, threshold)
        done, links = done.unionByName(small), links.unionByName(near)
        if nodes.isEmpty():
            break
    done = done.unionByName(large.select("node", "n", "id"))
    rarest = checkpointed(map_blocks(held, lambda b: _rarest_ngrams(b, n, frequent, threshold), "id bigint, gram bigint"))
    if rarest.isEmpty():
        return done, links
    small, near, large, _ = _settle(rarest.select("id", F.lit(0).alias("run"), F.xxhash64("gram").alias("node")), samples, threshold)
    return done.unionByName(small).unionByName(large.select("node", "n", "id")), links.unionByName(near)


def similar_groups(docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.999999) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``; ``class_id``, the smallest ``doc_id`` with the same
    set of ``n``-grams; ``n_links``, the number of other documents whose Jaccard index with
    this one is at least ``threshold``; and ``group_id``, the smallest ``doc_id`` reached by links.

    Words are runs without ASCII white space. Texts without words have no links. A null
    ``doc_id`` takes part as the smallest; repeated rows are copies of each other, and rows
    that share a ``doc_id`` but not a text are one member of their group."""
    runs = min(SAMPLES, math.ceil(math.log(1 - recall) / math.log(1 - threshold**2)))
    lowest = -2**63
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(lowest)).alias("id"), "text")
    sketches = checkpointed(map_blocks(texts, lambda b: _sketch(b, n), "id bigint, k1 bigint, k2 bigint, samples array<int>"))
    classes = checkpointed(sketches.where(F.col("samples").isNotNull()).groupBy("k1", "k2").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("samples").alias("samples")))

    nodes, near = _buckets(classes, texts, n, runs, threshold)
    buckets = _tiles(nodes, "node", "n", BUCKET).join(classes.select("id", "samples"), "id")
    maybe = _in_buckets(buckets.select("bucket", "id", "samples")).mapInArrow(
        lambda b: _compare_samples(b, threshold - 0.3), "a bigint, b bigint").unionByName(near)
    clusters = checkpointed(connected_components(maybe).withColumnsRenamed({"v": "id", "label": "cluster"}))
    sized = clusters.join(clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")), "cluster").join(
        classes.select("id", "copies"), "id")
    members = _tiles(sized, "cluster", "n", BUCKET).join(texts, "id")
    links = checkpointed(_in_buckets(members.select("bucket", "id", "side", "across", "copies", "text")).mapInArrow(
        lambda b: _compare_sets(b, n, threshold), "id bigint, other bigint, links bigint"))

    groups = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    found = links.groupBy("id").agg(F.sum("links").alias("links")).join(groups.withColumnRenamed("v", "id"), "id")
    by_class = classes.select("k1", "k2", F.col("id").alias("class_id"), "copies").join(
        found.withColumnRenamed("id", "class_id"), "class_id", "left")
    known = lambda c: F.when(F.col(c) != lowest, F.col(c))
    alone = F.col("samples").isNull()
    return sketches.join(by_class, ["k1", "k2"], "left").select(
        known("id").alias("doc_id"),
        F.when(alone, known("id")).otherwise(known("class_id")).alias("class_id"),
        F.when(alone, 0).otherwise(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("bigint").alias("n_links"),
        F.when(alone, known("id")).otherwise(F.coalesce(F.when(F.col("label") != lowest, F.col("label")), known("class_id"))).alias("group_id"))


def drop_similar(docs: DataFrame, threshold: float = 0.8, n: int = 5) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of their group, with all columns."""
    groups = similar_groups(docs, threshold, n)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("group_id"))).select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(first, docs["doc_id"].cast("bigint").eqNullSafe(first["_id"]), "left_semi")
