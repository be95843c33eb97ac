"""Long passages repeated across documents, found by recompression.

Each word gets a 64-bit name. Runs of one word are named as one symbol; then, twice,
the symbols are split into two halves by a hash, and each first-half symbol joins the
second-half one after it under a new name. A name is a hash of its parts, so all
tasks agree on it without exchanging dictionaries, and equal passages get equal
symbols everywhere but at their ends. Every symbol carries the range of words that
decided it. A window's anchor is the smallest name among the symbols that were decided
inside it, so equal windows have equal anchors; where there is none, the window is its
own anchor.

Anchors that occur in two documents reveal candidates; only the windows at such
anchors are compared, by a 128-bit hash of their words, and a document loses the
words of every window that a smaller ``doc_id`` has too. Whole documents are one more
kind of symbol: a copy of a smaller document needs no window comparison.

In both exchanges a block of documents first settles what it can by itself: of the
documents in a block that share a key only the smallest has to meet other blocks, so
a passage that a third of all documents hold sends one row per block to its key's task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.llm.blocks import Memo, byte_texts, map_blocks, once_per_worker

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread one-to-one hash of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * _MIX[0]
    x = (x ^ (x >> np.uint64(29))) * _MIX[1]
    return x ^ (x >> np.uint64(32))


def word_names(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit names of all words of the texts, and each text's number of words."""
    names = once_per_worker("words", lambda: Memo(xxhash.xxh3_64_intdigest))
    tokens = [t.split() for t in texts]
    counts = np.array([len(t) for t in tokens], np.int64)
    return np.fromiter((names[w] for t in tokens for w in t), np.uint64, int(counts.sum())), counts


class Symbols:
    """A sequence of symbols over the words of many documents: each one's name, its
    document, and the range of words (end exclusive) that decided it."""

    def __init__(self, names: np.ndarray, doc: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.names, self.doc, self.low, self.high = names, doc, low, high

    @classmethod
    def runs(cls, words: np.ndarray, doc: np.ndarray) -> Symbols:
        """Name each maximal run of one word; the words on either side decide its ends."""
        new = np.ones(len(words), bool)
        new[1:] = (words[1:] != words[:-1]) | (doc[1:] != doc[:-1])
        first = np.flatnonzero(new)
        end = np.append(first[1:], len(words))
        length = (end - first).astype(np.uint64)
        return cls(np.where(length > 1, mixed(words[first] + length * _MIX[2]), words[first]), doc[first], first - 1, end + 1)

    def pairs(self, salt: int) -> Symbols:
        """Join each first-half symbol to a second-half one right after it. A symbol left
        alone was decided by the neighbour that it might have joined."""
        n = len(self.names)
        left = (mixed(self.names + np.uint64(salt)) >> np.uint64(63)).astype(bool)
        with_next = np.zeros(n, bool)
        with_next[:-1] = left[:-1] & ~left[1:] & (self.doc[:-1] == self.doc[1:])
        keep = np.ones(n, bool)
        keep[1:] = ~with_next[:-1]
        at = np.flatnonzero(keep)
        other = np.where(left[at], at + 1, at - 1)
        edge = (other < 0) | (other >= n)
        other[edge] = at[edge]
        edge |= self.doc[other] != self.doc[at]
        low, high = np.minimum(self.low[at], self.low[other]), np.maximum(self.high[at], self.high[other])
        low[edge] = -1  # the neighbour lies outside the document, so no window decides this one
        names = np.where(with_next[at], mixed(mixed(self.names[at]) * _MIX[1] + self.names[other]), self.names[at])
        return Symbols(names, self.doc[at], low, high)


def window_hashes(words: np.ndarray, window: int, mix: np.uint64) -> np.ndarray:
    """A hash of the words of each window, by the place of its first word."""
    n = len(words) - window + 1
    total = np.zeros(max(0, n), np.uint64)
    for at in range(window if n > 0 else 0):
        total = total * mix + words[at:at + n]
    return mixed(total)


def window_anchors(words: np.ndarray, doc: np.ndarray, window: int) -> np.ndarray:
    """The anchor of each window, by the place of its first word."""
    out = window_hashes(words, window, _MIX[0])
    if not len(out):
        return out
    symbols = Symbols.runs(words, doc).pairs(1).pairs(2)
    use = (symbols.low >= 0) & (symbols.high - symbols.low <= window)
    low = symbols.low[use]
    none = np.uint64(2**64 - 1)
    names, room = np.full(len(words), none), np.zeros(len(words), np.int64)
    span = symbols.high[use] - low
    # the names of single frequent words say little, so the deciding words join in
    context = words[low] * _MIX[0] + words[np.minimum(low + span - 1, len(words) - 1)] * _MIX[1] + symbols.names[use]
    names[low], room[low] = mixed(context), window - span
    best = np.full(len(out), none)
    for at in range(window):
        here = slice(at, at + len(out))
        np.minimum(best, np.where(room[here] >= at, names[here], none), out=best)
    return np.where(best == none, out, best)


def _settle(keys: list[np.ndarray], doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of (key, document) rows: the places of distinct ones, whether each has the smallest
    document of its key in this block, and whether the key has several."""
    order = np.lexsort([doc_ids, *keys[::-1]])
    new_key = np.zeros(len(order), bool)
    new_key[:1] = True
    for key in keys:
        sorted_key = key[order]
        new_key[1:] |= sorted_key[1:] != sorted_key[:-1]
    ids = doc_ids[order]
    distinct = new_key.copy()
    distinct[1:] |= ids[1:] != ids[:-1]
    at = np.flatnonzero(distinct)
    smallest = new_key[at]
    group = np.cumsum(smallest) - 1
    return order[at], smallest, (np.bincount(group) > 1)[group] if len(at) else smallest


def _windows(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word names, each word's document, words per document, and whether a window starts at each place."""
    words, counts = word_names(texts)
    doc = np.repeat(np.arange(len(texts)), counts)
    n = max(0, len(words) - window + 1)
    return words, doc, counts, doc[:n] == doc[len(doc) - n:]


def _text_key(text: bytes) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(text.split()))


def _is_copy(text: bytes, copies: pa.Scalar) -> bool:
    return copies.is_valid and len(copies.values) > 0 and (
        np.uint64(_text_key(text)).view(np.int64) in copies.values.to_numpy())


def _anchor_rows(block: pa.RecordBatch, window: int) -> dict:
    texts = byte_texts(block.column("text"))
    ids = block.column("id").to_numpy()
    words, doc, counts, whole = _windows(texts, window)
    at = np.flatnonzero(whole)
    anchors = window_anchors(words, doc, window)[at]
    change = np.ones(len(at), bool)  # neighbouring windows mostly share their anchor
    change[1:] = (anchors[1:] != anchors[:-1]) | (doc[at][1:] != doc[at][:-1])
    anchors, owner = anchors[change], doc[at][change]
    long = np.flatnonzero(counts >= window)
    copies = np.array([_text_key(texts[d]) for d in long], np.uint64)
    keys = np.concatenate([anchors, copies]).view(np.int64)
    kind = np.concatenate([np.zeros(len(anchors), np.int8), np.ones(len(copies), np.int8)])
    owners = ids[np.concatenate([owner, long])]
    rows, smallest, several = _settle([kind, keys], owners)
    return {"key": keys[rows], "whole": kind[rows].astype(bool), "id": owners[rows], "meets": smallest, "several": several}


def _window_rows(block: pa.RecordBatch, window: int) -> dict:
    texts = [b"" if _is_copy(t, c) else t for t, c in zip(byte_texts(block.column("text")), block.column("copies"))]
    words, doc, _, whole = _windows(texts, window)
    shared = block.column("anchors")
    flat = shared.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    sizes = np.diff(shared.offsets.to_numpy())
    pairs = np.unique(mixed(flat) + np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64) * _MIX[2])
    at = np.flatnonzero(whole)
    mine = mixed(window_anchors(words, doc, window)[at]) + doc[at].astype(np.uint64) * _MIX[2]
    at = at[np.isin(mine, pairs)]
    first, second = (window_hashes(words, window, mix)[at].view(np.int64) for mix in _MIX[1:])
    owners = block.column("id").to_numpy()[doc[at]]
    rows, smallest, _ = _settle([first, second], owners)
    return {"first": first[rows], "second": second[rows], "id": owners[rows], "meets": smallest}


def _cut_rows(block: pa.RecordBatch, window: int) -> dict:
    texts = byte_texts(block.column("text"))
    n_words, n_removed, kept = [], [], []
    for text, copies, cuts in zip(texts, block.column("copies"), block.column("cuts")):
        tokens = text.split()
        n_words.append(len(tokens))
        if _is_copy(text, copies):
            tokens = []
        elif cuts.is_valid:
            words, _ = word_names([text])
            hit = np.isin(window_hashes(words, window, _MIX[1]).view(np.int64), cuts.values.to_numpy())
            edges = np.zeros(len(tokens) + 1, np.int64)
            edges[:len(hit)] += hit
            edges[window:window + len(hit)] -= hit
            tokens = [t for t, c in zip(tokens, np.cumsum(edges).tolist()) if not c]
        n_removed.append(n_words[-1] - len(tokens))
        kept.append(b" ".join(tokens).decode())
    return {"doc_id": block.column("doc_id"), "n_words": n_words, "n_removed": n_removed, "kept_text": kept}


def anchors_of_copies(found: DataFrame) -> DataFrame:
    return found.select("id", F.explode("copies").alias("first"), F.lit(True).alias("whole"))


def drop_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the
    words outside every window of ``window`` words that also starts in a document with a
    smaller ``doc_id``, joined by single spaces.

    Words are runs without ASCII white space. Null texts have no words. A null ``doc_id``
    counts as smaller than all others; rows that share a ``doc_id`` do not cut each other."""
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").withColumn(
        "id", F.coalesce("doc_id", F.lit(-2**63).cast("bigint")))
    plain = texts.select("id", "text")

    anchors = map_blocks(plain, lambda b: _anchor_rows(b, window),
                         "key bigint, whole boolean, id bigint, meets boolean, several boolean")
    alone = F.when(~F.col("meets"), F.col("id"))
    group = Window.partitionBy("key", "whole", alone)
    found = (anchors.withColumns({"_low": F.min("id").over(group), "_high": F.max("id").over(group)})
             .where(F.when(F.col("whole"), ~F.col("meets") | (F.col("_low") < F.col("id")))
                    .otherwise(F.col("several") | (F.col("_low") < F.col("_high"))))
             .groupBy("id").agg(F.collect_list(F.when(F.col("whole"), F.col("key"))).alias("copies"),
                                F.collect_list(F.when(~F.col("whole"), F.col("key"))).alias("anchors")))
    candidates = plain.join(found.where(F.size("anchors") > 0), "id")
    windows = map_blocks(candidates.select("id", "text", "copies", "anchors"), lambda b: _window_rows(b, window),
                         "first bigint, second bigint, id bigint, meets boolean")
    cuts = (windows.withColumn("_low", F.min("id").over(Window.partitionBy("first", "second", alone)))
            .where(~F.col("meets") | (F.col("_low") < F.col("id")))
            .select("id", "first", F.lit(False).alias("whole"))
            .union(anchors_of_copies(found)).groupBy("id")
            .agg(F.collect_list(F.when(F.col("whole"), F.col("first"))).alias("copies"),
                 F.collect_list(F.when(~F.col("whole"), F.col("first"))).alias("cuts")))
    marked = plain.join(cuts, "id", "left").select(
        F.when(F.col("id") != -2**63, F.col("id")).alias("doc_id"), "text", "copies", "cuts")
    return map_blocks(marked, lambda b: _cut_rows(b, window),
                      "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
