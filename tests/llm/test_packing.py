"""Packed sequences against the library's own ids, and clusters against plain Python integers."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockledger.llm import jobs
from stockledger.llm.centroid_clusters import assign_clusters, fit_clusters, nearest
from stockledger.llm.packing import BestFit, pack_texts


@pytest.fixture(scope="module")
def tokenizer_json():
    return jobs.tokenizer_json("byte_bpe_50k.json", os.environ["TOKENIZER_DIR"])


def check_sequences(rows, texts, tokenizer, length):
    """Every document's ids are there once and in order, and sequences have no gaps; returns
    how many sequences there are."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        pieces[r["doc_id"]].append((r["piece"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == texts.keys()
    for doc, text in texts.items():
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        parts = sorted(pieces[doc])
        assert [i for *_, ids in parts for i in ids] == want
        sizes = [len(ids) for *_, ids in parts]
        assert [start for _, start, _ in parts] == [sum(sizes[:i]) for i in range(len(sizes))]
        assert len(parts) == -(-len(want) // length) and all(n == length for n in sizes[1:])
    for placed in sequences.values():
        end = 0
        for offset, n in sorted(placed):
            assert offset == end
            end += n
        assert end <= length
    return len(sequences)


@pytest.mark.parametrize("length", [2048, 64])
def test_packing_keeps_every_token(spark, scratch, tokenizer_json, length):
    draw = random.Random(3)
    texts = {i: " ".join(draw.choices(["some", "made-up", "words,", "\n", "ção", "<|endoftext|>", " "], k=int(draw.paretovariate(0.7) * 9) % 9000))
             for i in range(400)} | {-1: None, -2: "", -3: " ", -4: "long text " * 40_000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id int, text string, piece string").repartition(7)
    rows = pack_texts(docs, tokenizer_json, f"{scratch}/packed-{length}", length).collect()
    used = check_sequences(rows, texts, Tokenizer.from_str(tokenizer_json), length)
    assert used <= 1.02 * sum(r["length"] for r in rows) / length + 1


def test_packing_nothing_and_repeated_rows(spark, scratch, tokenizer_json):
    docs = spark.createDataFrame([(1, "same"), (1, "same")], "doc_id bigint, text string")
    assert pack_texts(docs.limit(0), tokenizer_json, f"{scratch}/packed-none").collect() == []
    rows = pack_texts(docs, tokenizer_json, f"{scratch}/packed-twice").collect()
    assert [(r["doc_id"], r["length"]) for r in rows] == [(1, 2)] * 2 and {r["offset"] for r in rows} == {0, 2}


def test_best_fit_takes_the_fullest_and_closes_it_first():
    packer = BestFit(10, open_sequences=2)
    assert packer.place(6) == (0, 0) and packer.place(7) == (1, 0)
    assert packer.place(3) == (1, 7)  # fills the fuller one, which is then no longer open
    assert packer.place(8) == (2, 0)
    assert packer.place(9) == (3, 0)  # closes sequence 2, the fullest
    assert packer.place(1) == (3, 9) and packer.place(2) == (0, 6)


def lloyd(vectors, k, rounds, seed):
    """Plain Python: (vec_id, cluster, distance) and the final centroids."""
    rows = [(i, [int(np.floor(1024.0 * x)) for x in v]) for i, v in vectors]
    order = sorted(rows, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [list(v) for _, v in order[:k]]

    def assigned():
        for i, v in rows:
            distances = [sum((x - y) ** 2 for x, y in zip(v, c)) for c in centroids]
            yield i, distances.index(min(distances)), min(distances), v

    for _ in range(rounds):
        own = defaultdict(list)
        for _, c, _, v in assigned():
            own[c].append(v)
        for c, members in own.items():
            centroids[c] = [sum(x) // len(members) for x in zip(*members)]
    return sorted((i, c, d) for i, c, d, _ in assigned()), centroids


def test_clusters_equal_plain_integers(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(9, 64))
    vectors = [(i, (centres[i % 9] + draw.normal(size=64) * 0.6).astype(np.float32).astype(float).tolist()) for i in range(700)]
    vectors += [(700 + i, vectors[i][1]) for i in range(40)] + [(800, [0.0] * 64), (801, [90_000.0] * 64)]
    broken = [(900, None), (901, [1.0] * 63), (902, [float("nan")] * 64), (903, [float("inf")] + [0.0] * 63), (904, [None] + [0.0] * 63)]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors + broken], "vec_id bigint, embedding array<double>, cluster string")
    found = fit_clusters(table.repartition(5), k=8, rounds=10, seed=3)
    rows, centroids = lloyd(vectors, 8, 10, 3)
    assert found.centroids.tolist() == centroids
    assert sorted(map(tuple, assign_clusters(table, found).collect())) == rows
    inertia = Counter()
    for _, c, d in rows:
        inertia[c] += d
    assert found.inertia == [inertia[c] for c in range(8)]


def test_clusters_of_few_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 64), (1, [0.5] * 64), (2, [0.5] * 64)], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in assign_clusters(table, fit_clusters(table)).collect()] == [(1, 0, 0), (1, 0, 0), (2, 0, 0)]
    none = table.limit(0)
    assert assign_clusters(none, fit_clusters(none)).collect() == []


@pytest.mark.parametrize("size", [700, 3_000_000, 2 ** 26])
def test_progressive_search_is_exact(size):
    draw = np.random.default_rng(size)
    centroids = draw.integers(-size, size, (6, 64))
    centroids[4] = centroids[1]  # a tie goes to the smaller number
    vectors = np.concatenate([draw.integers(-size, size, (300, 64)), centroids[draw.integers(0, 6, 300)] + draw.integers(-9, 9, (300, 64))])
    distances = ((vectors[:, None].astype(object) - centroids[None]) ** 2).sum(axis=-1)
    cluster, distance = nearest(vectors, centroids)
    assert cluster.tolist() == distances.argmin(axis=1).tolist() and distance.tolist() == distances.min(axis=1).tolist()
