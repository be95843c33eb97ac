"""Toxic spans and document scores from a linear-chain conditional random field.

The labels name toxic documents, not words, so training words are tagged first. A
beginning of a word (3 to 8 characters, or the word whole) that is much more frequent
in toxic documents than in others marks its words there as toxic; all other words are
clean. The field learns from these tags, and a small logistic model turns what it
finds in a document, the expected number of toxic words and their density, into a
score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm import crf
from stockledger.llm.blocks import Memo, map_blocks, once_per_worker, select_rows
from stockledger.llm.language import bounded_sample, thinned

#: A training sample has at most so many texts of at most so many characters.
SAMPLE_TEXTS, SAMPLE_CHARS = 5_000, 6_000
ENOUGH_WHOLE = 300


@dataclass
class ToxicityModel:
    field: crf.Model
    document: np.ndarray  # weights of the values of ``_summary``


def _stems(word: str) -> list[str]:
    return [word[:k] for k in range(3, min(8, len(word)) + 1)] + [word + "$"]


def tag_words(texts: list[list[str]], toxic: np.ndarray, ratio: float = 6.0, least: int = 3) -> list[np.ndarray]:
    """1 for words of toxic texts with a stem that ``least`` such texts hold and whose
    rate among all words is ``ratio`` times that in clean texts."""
    stems = Memo(_stems, 1 << 60)  # of a bounded sample
    words, counts, holders = (Counter(), Counter()), (Counter(), Counter()), Counter()
    for text, label in zip(texts, toxic):
        words[label].update(text)
        if label:
            holders.update({s for w in set(text) for s in stems[w]})
    for label in (0, 1):
        for word, n in words[label].items():
            for s in stems[word]:
                counts[label][s] += n
    size = [1 + words[label].total() for label in (0, 1)]
    marked = {s for s, n in counts[1].items()
              if holders[s] >= least and n / size[1] >= ratio * (counts[0][s] + 1) / size[0]}
    toxic_words = {w for w in words[1] if not marked.isdisjoint(stems[w])}
    return [np.array([int(bool(y) and w in toxic_words) for w in t], np.int64) for t, y in zip(texts, toxic)]


def _summary(expected: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    density = expected / np.maximum(lengths, 1)
    return np.stack([np.ones(len(lengths)), np.log1p(expected), np.log(density + 1e-3), np.minimum(expected, 3.0)], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic model whose first column is constant; the others are
    standardised for the penalty."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    mean[0], spread[0] = 0, 1
    z, penalty = (x - mean) / spread, ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        weights = weights + np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + penalty,
                                            z.T @ (y - p) - penalty @ weights)
    weights = weights / spread
    weights[0] -= (weights[1:] * mean[1:]).sum()
    return weights


def train_toxicity_model(docs: DataFrame, labels: DataFrame, texts: int = SAMPLE_TEXTS,
                         chars: int = SAMPLE_CHARS) -> ToxicityModel:
    """Fit the field and the document model to a bounded sample of ``docs`` that have a row
    (doc_id, toxic) in ``labels``. The sample is drawn from the labels, so only its ids are
    sent to the documents. The document model learns from texts that the field has not
    seen. A stretch of a long text may lack what made it toxic, so stretches are only used for
    a label with fewer than ``ENOUGH_WHOLE`` whole texts. Nulls teach nothing; without labelled texts every score is one half."""
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    chosen = thinned(usable, texts).orderBy(F.xxhash64("doc_id"), "toxic").limit(texts)
    rows = bounded_sample(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), texts, chars)
    whole = Counter(r["toxic"] for r in rows if r["whole"])
    rows = [r for r in rows if r["whole"] or whole[r["toxic"]] < ENOUGH_WHOLE]
    tokens = [crf.words(r["text"]) for r in rows]
    toxic = np.array([r["toxic"] for r in rows], np.int64)
    features_of = Memo(crf.features, 1 << 60).__getitem__  # of a bounded sample
    fold = np.arange(len(rows)) % 2
    expected = np.zeros(len(rows))
    for part in (0, 1):
        learn, test = np.flatnonzero(fold != part), np.flatnonzero(fold == part)
        if len(learn) and len(test):
            field = _train_field([tokens[i] for i in learn], toxic[learn], features_of)
            expected[test] = _expected(crf.Vocabulary(field), [tokens[i] for i in test])[0]
    summary = _summary(expected, np.array([len(t) for t in tokens], np.int64))
    document = _logistic(summary, toxic) if len(rows) else np.zeros(summary.shape[1])
    return ToxicityModel(_train_field(tokens, toxic, features_of), document)


def _train_field(tokens: list[list[str]], toxic: np.ndarray, features_of: Callable[[str], list[int]]) -> crf.Model:
    return crf.train(tokens, tag_words(tokens, toxic), 2, epochs=4, features_of=features_of)


def _expected(vocabulary: crf.Vocabulary, tokens: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(t) for t in tokens], np.int64)
    chance = crf.marginals(vocabulary.model, vocabulary.score(tokens), lengths)[:, 1:]
    return crf.by_text(chance, lengths)[:, 0], chance[:, 0]


def _offsets(text: str, chance: np.ndarray) -> list[dict]:
    """Character ranges of neighbouring words that are more likely toxic than not."""
    if not (chance > 0.5).any():
        return []
    out: list[dict] = []
    before = False
    lowered = crf.lowered(text)
    for found, p in zip(crf._WORD.finditer(lowered), chance):
        if p > 0.5 and before:
            out[-1]["end"] = found.end()
        elif p > 0.5:
            out.append({"start": found.start(), "end": found.end()})
        before = p > 0.5
    if len(lowered) != len(text):  # a few capitals have two characters in lower case
        ends = np.cumsum([len(c.lower()) for c in text])
        out = [{"start": int(np.searchsorted(ends, r["start"], "right")),
                "end": int(np.searchsorted(ends, r["end"] - 1, "right")) + 1} for r in out]
    return out


def _scorer(docs: DataFrame, model: ToxicityModel) -> Callable[[list[str | None]], tuple]:
    """A function for tasks that scores texts: word probabilities, lengths, expected toxic words, scores."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights
    name = uuid4().hex

    def score(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        vocabulary = once_per_worker(name, lambda: crf.Vocabulary(shared.value.field))
        tokens = [crf.words(t) for t in texts]
        lengths = np.array([len(t) for t in tokens], np.int64)
        expected, chance = _expected(vocabulary, tokens)
        total = _summary(expected, lengths) @ shared.value.document
        return chance, lengths, expected, 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, toxic_words, spans): the probability that a document is toxic, the
    expected number of toxic words, and the character ranges of the likely ones.
    Null and empty texts are scored as texts without words."""
    score = _scorer(docs, model)

    def work(block: pa.RecordBatch) -> dict:
        texts = block.column("text").to_pylist()
        chance, lengths, expected, scores = score(texts)
        by_doc = np.split(chance, np.cumsum(lengths)[:-1])
        return {"doc_id": block.column("doc_id"), "score": scores, "toxic_words": expected,
                "spans": [_offsets(t or "", c) for t, c in zip(texts, by_doc)]}

    return map_blocks(docs.select(F.col("doc_id").cast("bigint"), "text"), work,
                      "doc_id bigint, score double, toxic_words double, spans array<struct<start:int,end:int>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    score = _scorer(docs, model)
    return select_rows(docs, lambda block: score(block.column("text").to_pylist())[3] < threshold)
