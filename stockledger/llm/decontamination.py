"""Benchmark passages in training texts, found through an FM-index per shard.

A shard is a block of documents inside one task. Its words become symbols: one per
word that occurs in the benchmark, and 0 for any other word and between documents.
The shard's suffixes are sorted, and the word before each is kept in a wavelet matrix
that answers ranks. All phrases are searched at once, last word first, and
the places of what is left are found from sampled suffix positions. Overlapping
finds merge into spans.

The benchmark is sent to the tasks in blocks of bounded size, one pass over the
documents for each; a usual benchmark is one block.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.blocks import byte_texts, extend_rows
from stockledger.sources.output import new_run_dir, write_table

#: Bytes of benchmark text that are sent to every task at once.
PHRASE_BYTES = 32_000_000
_SAMPLE = 8
#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isdigit() or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32
                    for b in range(256))

FOUND = "n_words bigint, spans array<struct<start:int,end:int>>, item_ids array<string>"


def words(text: bytes) -> list[bytes]:
    """Runs of letters and digits, A-Z lower-cased; every character beyond ASCII is a letter."""
    return text.translate(_WORD_BYTES).split()


class FmIndex:
    """Full-text index of a symbol sequence for phrases without 0."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0)  # the last suffix starts with the smallest symbol
        n = len(text)
        _, rank = np.unique(text, return_inverse=True)
        width = 1
        while rank.max() < n - 1:  # suffixes are in order by their first ``width`` words
            later = np.zeros(n, np.int64)
            later[:n - width] = rank[width:] + 1
            _, rank = np.unique(rank * (n + 1) + later, return_inverse=True)
            width *= 2
        order = np.argsort(rank)
        before = text[order - 1]  # the word before each suffix, in suffix order
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.size, self.bits = n, max(1, int(text.max()).bit_length())
        self.ones, self.zeros, row = [], [], before
        for bit in reversed(range(self.bits)):
            on = (row >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(on)]))
            self.zeros.append(n - int(on.sum()))
            row = np.concatenate([row[on == 0], row[on == 1]])
        self.symbols = before
        self.sampled = np.where(order % _SAMPLE == 0, order, -1)

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol occurs among the first ``upto`` of the preceding words."""
        low, high = np.zeros_like(upto), upto
        for level, bit in enumerate(reversed(range(self.bits))):
            ones, on = self.ones[level], (symbol >> bit) & 1 == 1
            low, high = (np.where(on, self.zeros[level] + ones[x], x - ones[x]) for x in (low, high))
        return high - low

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase; rows of ``phrases`` are
        aligned to the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        width = phrases.shape[1]
        for step in range(1, width + 1):
            on = np.flatnonzero((lengths >= step) & (low < high))
            symbol = phrases[on, width - step]
            known = symbol < len(self.first) - 1
            on, gone, symbol = on[known], on[~known], symbol[known]
            low[on], high[on] = (self.first[symbol] + self.rank(symbol, x[on]) for x in (low, high))
            high[gone] = low[gone]
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text positions: step back word by word to a sampled suffix."""
        at, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        left = np.flatnonzero(self.sampled[at] < 0)
        while len(left):
            symbol = self.symbols[at[left]]
            at[left] = self.first[symbol] + self.rank(symbol, at[left])
            steps[left] += 1
            left = left[self.sampled[at[left]] < 0]
        return self.sampled[at] + steps


class Phrases:
    """The windows of a block of benchmark items: ``window`` consecutive words of each,
    or all the words of a shorter one."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.symbols: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str | None]] = {}
        for item, text in items:
            ids = [self.symbols.setdefault(w, len(self.symbols) + 1) for w in words(text)]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                found.setdefault(tuple(ids[at:at + window]), set()).add(item)
        self.items = list(found.values())
        self.lengths = np.array([len(p) for p in found], np.int64)
        self.table = np.zeros((len(found), window), np.int64)
        for row, phrase in zip(self.table, found):
            row[window - len(phrase):] = phrase
        self.window = window


def _find(texts: list[bytes], phrases: Phrases) -> tuple[list[int], list[list[dict]], list[list[str]]]:
    lookup = phrases.symbols.get
    shortest = int(phrases.lengths.min(initial=phrases.window))
    counts, pieces, starts, owners, total = [], [np.zeros(1, np.int64)], [0], [(-1, 0)], 1
    for doc, text in enumerate(texts):
        tokens = words(text)
        counts.append(len(tokens))
        ids = np.fromiter((lookup(w, 0) for w in tokens), np.int64, len(tokens))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 0, [0]])))
        for a, b in zip(edges[::2], edges[1::2]):  # stretches of benchmark words; no phrase crosses another word
            if b - a >= shortest:
                pieces += [ids[a:b], np.zeros(1, np.int64)]
                starts.append(total)
                owners.append((doc, int(a)))
                total += int(b - a) + 1
    spans: list[list[dict]] = [[] for _ in texts]
    items: list[set] = [set() for _ in texts]
    if len(starts) > 1 and len(phrases.items):
        index = FmIndex(np.concatenate(pieces))
        low, high = index.search(phrases.table, phrases.lengths)
        sizes = high - low
        which = np.repeat(np.arange(len(sizes)), sizes)
        places = index.locate(np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low, sizes))
        order = np.argsort(places, kind="stable")
        pieces_of = np.searchsorted(starts, places[order], side="right") - 1
        for phrase, place, piece in zip(which[order].tolist(), places[order].tolist(), pieces_of.tolist()):
            doc, begin = owners[piece]
            start = begin + place - starts[piece]
            end = start + int(phrases.lengths[phrase])
            items[doc] |= phrases.items[phrase]
            spans[doc].append({"start": start, "end": end})
    return counts, [merge(s) for s in spans], [sorted(str(i) for i in x if i is not None) for x in items]


def merge(spans: list[dict]) -> list[dict]:
    """Sorted spans in which those that touch or overlap are one."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def _marked(docs: DataFrame, benchmark: DataFrame, window: int, phrase_bytes: int, cut: bool = False) -> DataFrame:
    """``docs`` with the columns of ``FOUND`` in place of ``text``, or with ``cut`` with the
    texts that remain without what was found. Each block of the benchmark adds its finds in a
    pass of its own, and what one pass gives is written before the next, so that a task never
    runs more than one Python process."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // phrase_bytes) or 1
    for number in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number).select("item_id", "text").collect()
        items = [(None if r["item_id"] is None else str(r["item_id"]), (r["text"] or "").encode()) for r in rows]
        if number:
            docs = docs.sparkSession.read.parquet(write_table(docs, new_run_dir(docs.sparkSession, "benchmark")))
        last = number == blocks - 1
        work = _finder(docs, Phrases(items, window), number > 0, last and cut)
        docs = extend_rows(docs, work, "text string" if last and cut else FOUND,
                           tuple(c.split()[0] for c in FOUND.split(", ")) if cut and last else ("text",) if last else ())
    return docs


def _finder(docs: DataFrame, phrases: Phrases, later: bool, cut: bool) -> Callable[[pa.RecordBatch], dict]:
    shared = docs.sparkSession.sparkContext.broadcast(phrases)  # made of a bounded block of text

    def work(block: pa.RecordBatch) -> dict:
        counts, spans, items = _find(byte_texts(block.column("text")), shared.value)
        if later:
            spans = [merge(a + b) for a, b in zip(spans, block.column("spans").to_pylist())]
            items = [sorted({*a, *b}) for a, b in zip(items, block.column("item_ids").to_pylist())]
        if cut:
            return {"text": [cut_spans(t, s) for t, s in zip(block.column("text").to_pylist(), spans)]}
        return {"n_words": counts, "spans": spans, "item_ids": items}

    return work


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                   phrase_bytes: int = PHRASE_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, merged word ``spans`` (end
    exclusive) inside any window of the benchmark, and the sorted ``item_ids`` found.

    Null and empty texts have no words and no spans; benchmark items without words
    match nothing, and one with a null id hits words but is not listed. Repeated
    documents get a row each."""
    own = docs.select(F.col("doc_id").cast("bigint"), "text")
    return _marked(own, benchmark, window, phrase_bytes)


def cut_spans(text: str | None, spans: list[dict]) -> str | None:
    """The text without the words of ``spans`` and what lies between them."""
    if not spans:
        return text
    data = text.encode()
    places = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(_WORD_BYTES))]
    at, kept = 0, []
    for span in spans:
        kept.append(data[at:places[span["start"]][0]])
        at = places[span["end"] - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                     phrase_bytes: int = PHRASE_BYTES) -> DataFrame:
    """``docs`` with the benchmark's passages cut out of their texts. Documents without any
    stay as they are, and so do all columns but ``text``."""
    others = [c for c in docs.columns if c != "text"]  # in a struct, where no name can clash
    row = F.struct(*others) if others else F.lit(0)
    cut = _marked(docs.select(row.alias("row"), "text"), benchmark, window, phrase_bytes, cut=True)
    return cut.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
