"""How the tokens of two tokenizers correspond, over a corpus.

A text is encoded by a byte-level BPE (A) and a SentencePiece model (B). Where tokens of
both end at the same byte, the text is cut into groups; every A token of a group is linked
to every B token of it. Every document is aligned once: its groups and links are saved, with
the distinct linked pairs and the number of documents that hold them. A minimal perfect hash
gives each distinct pair a slot of its own, so the counts are dense vectors without keys:
each task adds up one of its own, and the vectors are summed in a tree. The saved links are
then looked up; the key kept for each slot shows that a pair is the one that was counted.

Neither tokenizer joins what lies before a single space to what follows it. So each distinct
stretch between single spaces is aligned once per block of documents.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockledger.llm.blocks import cut, extend_rows, once_per_worker, split_at_single_spaces
from stockledger.llm.bpe import byte_alphabet
from stockledger.llm.token_records import TextEncoder
from stockledger.sources.output import write_table

#: Pairs that one hash function, and so one table sent to the tasks, holds; more need more passes.
TABLE_PAIRS = 2_000_000
_BLOCK_BYTES = 4_000_000
_LINK_BYTES = 1_000_000  # of deflated links, looked up at once
_FAN_IN = 4  # count vectors that are summed at once

#: What is saved of each document. ``links`` has the key of each linked pair and how many links it has,
#: as 64-bit numbers; it and ``packed``, the groups, are deflated.
SAVED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, packed binary, links binary"


class Links(NamedTuple):
    """The alignment of a block of texts: figures for each distinct stretch, and where they occur."""
    index: np.ndarray  # number of the stretch at each place of the texts laid end to end
    starts: np.ndarray  # place where each text starts, and the last end
    aligned: np.ndarray  # whether each text has tokens
    figures: np.ndarray  # n_a, n_b, n_groups and n_links by stretch
    groups: pa.Array  # the groups of each stretch, written out
    first: np.ndarray  # first link of each stretch, and the last end
    keys: np.ndarray  # distinct pairs
    pair: np.ndarray  # number of each link's pair in ``keys``
    times: np.ndarray  # how often the link occurs in its stretch


def _laid(table: pa.Array, ids: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The strings of ``ids``, joined between ``edges``."""
    taken = table.take(pa.array(ids))
    offsets = np.frombuffer(taken.buffers()[1], np.int64)[edges] if len(ids) else np.zeros(len(edges), np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(offsets), taken.buffers()[2]])


def _edges(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...``, ``sizes[i]`` numbers for each i."""
    return np.arange(sizes.sum()) + np.repeat(first - _edges(sizes)[:-1], sizes)


class Aligner:
    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self.a = TextEncoder(tokenizer_json, special=False)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        vocabulary = self.a.tokenizer.get_vocab()
        names = {i: t for t, i in vocabulary.items()}
        back = {c: b for b, c in enumerate(byte_alphabet())}
        self.a_bytes = pa.array([bytes(back[c] for c in names[i]) if all(c in back for c in names.get(i, " ")) else b""
                                 for i in range(max(names) + 1)], pa.large_binary())
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = pa.array([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                 for i, p in enumerate(pieces)], pa.large_binary())
        self.space = [self.b.piece_to_id("▁")]
        self.a_size, self.b_size = (pc.binary_length(t).to_numpy() for t in (self.a_bytes, self.b_bytes))
        self.written = max(len(self.a_bytes), len(self.b_bytes))
        self.numbers = pa.array([f"{i}{end}".encode() for end in ",|;" for i in range(self.written)], pa.large_binary())

    def align(self, texts: pa.Array) -> Links:
        words, index, starts = split_at_single_spaces(texts, after_space=True)
        a_ids = self.a.after_space(words)
        b_ids = [ids if word else self.space for word, ids in zip(words, self.b.encode(words, num_threads=1))]
        a = np.frombuffer(b"".join(a_ids), self.a.id_type).astype(np.int64)
        b = np.fromiter(chain.from_iterable(b_ids), np.int64)
        n_a = np.array([len(x) for x in a_ids], np.int64) // self.a.id_type.itemsize
        n_b = np.array([len(x) for x in b_ids], np.int64)
        joined = _laid(self.a_bytes, a, _edges(n_a))
        whole = pc.and_(pc.equal(joined, _laid(self.b_bytes, b, _edges(n_b))),
                        pc.equal(joined, pa.array([b" " + w.encode() for w in words], pa.large_binary())))
        good = whole.to_numpy(zero_copy_only=False).astype(bool)
        a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
        n_a, n_b = n_a * good, n_b * good

        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        word_of = np.zeros(len(cuts), np.int64)
        word_of[a_group] = np.repeat(np.arange(len(words)), n_a)
        in_a, in_b = (np.bincount(g, minlength=len(cuts)) for g in (a_group, b_group))

        codes = np.zeros(len(a) + len(b), np.int64)  # every group's A tokens, then its B tokens
        codes[np.arange(len(a)) + _edges(in_b)[a_group]] = a + self.written * (np.diff(a_group, append=-1) != 0)
        codes[np.arange(len(b)) + _edges(in_a)[b_group + 1]] = b + 2 * self.written * (np.diff(b_group, append=-1) != 0)

        # A token may recur within a group; links are kept once, with how often they occur.
        (a_key, a_times), (b_key, b_times) = (np.unique((g << 32) | t, return_counts=True) for g, t in ((a_group, a), (b_group, b)))
        b_kinds = np.bincount(b_key >> 32, minlength=len(cuts))
        partners = b_kinds[a_key >> 32]
        b_at = _spread(_edges(b_kinds)[a_key >> 32], partners)
        key = np.repeat(a_key << 32, partners) | (b_key[b_at] & 0xFFFFFFFF)
        keys, pair = np.unique(key, return_inverse=True)
        links = np.bincount(word_of[np.repeat(a_key >> 32, partners)], minlength=len(words))
        n_links = _edges(in_a * in_b)[_edges(np.bincount(word_of, minlength=len(words)))]

        lost = _edges(~good[index])[starts]
        return Links(index, starts, (np.diff(lost) == 0) & (pc.fill_null(pc.binary_length(texts), 0).to_numpy() > 0),
                     np.stack([n_a, n_b, np.bincount(word_of, minlength=len(words)), np.diff(n_links)], axis=1),
                     _laid(self.numbers, codes, _edges(n_a + n_b)), _edges(links), keys, pair,
                     np.repeat(a_times, partners) * b_times[b_at])


class TextLinks(NamedTuple):
    """The distinct linked pairs of each text of a block."""
    text: np.ndarray  # number of the text, ascending
    pair: np.ndarray  # number of the pair in the block's ``keys``
    times: np.ndarray  # how many links of the text are this pair


def links_by_text(found: Links) -> TextLinks:
    text = np.repeat(np.arange(len(found.aligned)), np.diff(found.starts))
    here = found.aligned[text]
    held, recurs = np.unique(text[here] * len(found.figures) + found.index[here], return_counts=True)
    text, word = np.divmod(held, max(1, len(found.figures)))
    links = np.diff(found.first)[word]
    at = _spread(found.first[word], links)
    held, same = np.unique(np.repeat(text, links) * len(found.keys) + found.pair[at], return_inverse=True)
    times = np.zeros(len(held), np.int64)
    np.add.at(times, same, found.times[at] * np.repeat(recurs, links))
    return TextLinks(*np.divmod(held, max(1, len(found.keys))), times)


class PerfectHash:
    """Gives ``n`` distinct keys the numbers 0 to n - 1, in a few bits a key.

    Keys are thrown into a field of bits; those that land alone set their bit, the others try
    again in the next, smaller field. A key's number is the count of set bits before its own.
    Other keys get any number, or -1."""

    def __init__(self, keys: np.ndarray):
        self.fields: list[tuple[int, np.ndarray, np.ndarray]] = []
        left, before = keys, 0
        while len(left):
            size = 2 * len(left) + 64
            at = self._throw(left, size)
            alone = np.bincount(at, minlength=size) == 1
            bits = np.packbits(np.append(alone, np.zeros(-size % 64, bool)), bitorder="little").view("<u8")
            counts = np.bitwise_count(bits).astype(np.int64)
            self.fields.append((size, bits, np.cumsum(counts) - counts + before))
            before += int(counts.sum())
            left = left[~alone[at]]

    def _throw(self, keys: np.ndarray, size: int, field: int | None = None) -> np.ndarray:
        salt = (len(self.fields) if field is None else field) + 1
        x = keys.astype(np.uint64) + np.uint64(salt * 0x9E3779B97F4A7C15 % 2 ** 64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for field, (size, bits, before) in enumerate(self.fields):
            at = self._throw(keys[left], size, field)
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (before[at >> 6] + below)[hit]
            left = left[~hit]
        return out


class PairCounts(NamedTuple):
    """Counts by slot, with the key of each slot."""
    slot: PerfectHash
    keys: np.ndarray
    counts: np.ndarray

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The count of each pair; 0 for those that this table doesn't hold."""
        slots = self.slot(keys)
        known = (slots >= 0) & (self.keys[slots] == keys) if len(self.keys) else np.zeros(len(keys), bool)
        return np.where(known, self.counts[slots] if len(self.keys) else 0, 0)


def _aligner(model: tuple[str, bytes]) -> Aligner:
    return once_per_worker("align-" + hashlib.sha256(model[0].encode() + model[1]).hexdigest(), lambda: Aligner(*model))


def _figures(found: Links, links: TextLinks) -> dict:
    """The columns of ``SAVED`` for the texts of a block."""
    places = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(found.figures[found.index], axis=0)])
    made = dict(zip(("n_a", "n_b", "n_groups", "n_links"), (np.diff(places[found.starts], axis=0) * found.aligned[:, None]).T))
    laid = found.groups.take(pa.array(found.index))
    edges, data = np.frombuffer(laid.buffers()[1], np.int64)[found.starts], memoryview(laid.buffers()[2] or b"")
    made["packed"] = [zlib.compress(data[a:b - 1] if whole else b"", 1)
                      for a, b, whole in zip(edges.tolist(), edges[1:].tolist(), found.aligned.tolist())]
    numbers = np.stack([found.keys[links.pair], links.times], axis=1).tobytes()
    edges = (16 * np.searchsorted(links.text, np.arange(len(found.aligned) + 1))).tolist()
    made["links"] = [zlib.compress(numbers[a:b], 1) for a, b in zip(edges, edges[1:])]
    return made


def _align_all(docs: DataFrame, model, limit: int = 4_000_000) -> DataFrame:
    """``doc_id`` and the columns of ``SAVED`` for every document, where ``key`` is null. The
    other rows are linked pairs (``key``) and ``n``, the number of documents that hold them,
    added up within each task as far as ``limit`` pairs go."""
    schema = StructType([*docs.select("doc_id").schema, *StructType.fromDDL(SAVED + ", key bigint, n bigint")])
    out = to_arrow_schema(schema)

    def rows(size: int, columns: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type)
                                           for f in out], schema=out)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for block in cut(batch, "text", _BLOCK_BYTES):
                found = _aligner(model.value).align(block.column("text"))
                links = links_by_text(found)
                yield rows(block.num_rows, {"doc_id": block.column("doc_id"), **_figures(found, links)})
                counts = np.concatenate([sums, np.bincount(links.pair, minlength=len(found.keys))])
                keys, at = np.unique(np.concatenate([keys, found.keys]), return_inverse=True)
                sums = np.zeros(len(keys), np.int64)
                np.add.at(sums, at, counts)
                if len(keys) > limit:
                    yield rows(len(keys), {"key": keys, "n": sums})
                    keys, sums = keys[:0], sums[:0]
        yield rows(len(keys), {"key": keys, "n": sums})
        pa.default_memory_pool().release_unused()  # the worker may serve other tasks for long

    return docs.select("doc_id", "text").mapInArrow(align, schema)


def _count_vector(pairs: DataFrame, slot: PerfectHash, size: int) -> np.ndarray:
    """The counts of ``pairs`` by slot: a dense vector per task, summed in a tree."""
    shared = pairs.sparkSession.sparkContext.broadcast(slot)  # a few bits for each of TABLE_PAIRS

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            np.add.at(total, shared.value(batch.column("key").to_numpy()), batch.column("n").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([total.tobytes()], pa.binary())],
                                         names=["task", "counts"])

    def merge(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int64) for c in rows.column("counts").to_pylist())
        return pa.table({"task": [rows.column("task")[0].as_py() // _FAN_IN], "counts": pa.array([total.tobytes()], pa.binary())})

    vectors = pairs.mapInArrow(add_up, "task bigint, counts binary")
    left = vectors.rdd.getNumPartitions()
    while left > 1:
        vectors = vectors.groupBy(F.floor(F.col("task") / _FAN_IN)).applyInArrow(merge, "task bigint, counts binary")
        left = -(-left // _FAN_IN)
    return np.frombuffer(vectors.first()["counts"], np.int64)


def count_pairs(pairs: DataFrame, folder: str, table_pairs: int = TABLE_PAIRS) -> list[PairCounts]:
    """The sum of ``n`` for each ``key`` of ``pairs``, as tables of about ``table_pairs`` each.
    The distinct keys are written below ``folder``, which must be new and shared."""
    keys = pairs.sparkSession.read.parquet(write_table(pairs.select("key").distinct(), folder.rstrip("/") + "/keys"))
    parts = -(-keys.count() // table_pairs) or 1
    tables = []
    for part in range(parts):
        here = F.pmod(F.xxhash64("key"), F.lit(parts)) == part
        own = keys.where(here).toArrow().column("key").to_numpy()  # about table_pairs numbers
        slot = PerfectHash(own)
        by_slot = np.zeros_like(own)
        by_slot[slot(own)] = own
        tables.append(PairCounts(slot, by_slot, _count_vector(pairs.where(here), slot, len(own))))
    return tables


def _look_up(table, highest, last: bool) -> Callable[[pa.RecordBatch], dict]:
    """Adds the counts in ``table`` to what earlier tables gave; the last one also unpacks the groups."""

    def work(block: pa.RecordBatch) -> dict:
        links = [zlib.decompress(x) for x in block.column("links").to_pylist()]
        keys, times = np.frombuffer(b"".join(links), np.int64).reshape(-1, 2).T
        counts = table.value(keys)
        best = (counts > 0) & (counts == highest.value[keys >> 32])
        edges = _edges(np.array([len(x) for x in links], np.int64) // 16)
        made = {name: block.column(name).to_numpy() + np.diff(_edges(times * by_link)[edges])
                for name, by_link in (("n_best", best), ("count_sum", counts))}
        if last:
            made["groups"] = [zlib.decompress(x).decode() for x in block.column("packed").to_pylist()]
        return made

    return work


def align_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes, folder: str,
                 table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """One row per document: ``doc_id``, the numbers of A tokens, B tokens, groups and links,
    ``n_best`` links whose pair no other pair of the same A token exceeds in documents,
    ``count_sum``, the documents of its links' pairs added up, and ``groups``, written as
    ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that a tokenizer doesn't keep byte by byte, have no
    tokens. Repeated rows are documents of their own. ``folder`` must be new and shared."""
    spark, folder = docs.sparkSession, folder.rstrip("/")
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    model = spark.sparkContext.broadcast((tokenizer_json, piece_model))  # two vocabulary files
    saved = spark.read.parquet(write_table(_align_all(docs, model), folder + "/aligned"))
    tables = count_pairs(saved.where(F.col("key").isNotNull()).select("key", "n"), folder, table_pairs)
    highest = np.zeros(max((int(t.keys.max(initial=0)) >> 32 for t in tables)) + 1, np.int64)  # by A token
    for table in tables:
        np.maximum.at(highest, table.keys >> 32, table.counts)
    best = spark.sparkContext.broadcast(highest)
    zero = F.lit(0).cast("bigint")
    found = saved.where(F.col("key").isNull()).drop("key", "n").withColumns({"n_best": zero, "count_sum": zero})
    for number, table in enumerate(tables):
        if number:  # one table's worth of Python at a time
            found = spark.read.parquet(write_table(found, f"{folder}/looked_up_{number}"))
        last = number == len(tables) - 1
        found = extend_rows(found, _look_up(spark.sparkContext.broadcast(table), best, last),
                            "n_best bigint, count_sum bigint" + ", groups string" * last,
                            drop=("links", "packed") if last else (), text="links", block_bytes=_LINK_BYTES)
    return found
