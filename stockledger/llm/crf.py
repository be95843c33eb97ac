"""A linear-chain conditional random field over the words of texts.

A word's features are hashed: the word itself, its beginnings and ends, and its inner
character n-grams. Tags also have learned transitions and starts. Marginals come from
the forward-backward algorithm, run over pieces of all texts of a block side by side. Training
maximises the likelihood of tagged texts by adaptive gradient steps; it works on the
bounded sample that the callers draw.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np

from stockledger.llm.blocks import Memo

DIMENSIONS = 1 << 18
_WORD = re.compile(r"[^\W\d_]+")
_LONGEST = 40  # characters of a word that inner n-grams are taken from; ends and the word itself count whole


def lowered(text: str | None) -> str:
    """The text in lower case. Numbers such as a half or a raised two, which count as word
    characters but are no letters, become spaces."""
    text = (text or "").lower()
    if all(map(str.isalpha, _WORD.findall(text))):
        return text
    return "".join(c if c.isalpha() or not c.isnumeric() else " " for c in text)


def words(text: str | None) -> list[str]:
    """Runs of letters, lower-cased."""
    found = _WORD.findall((text or "").lower())
    return found if all(map(str.isalpha, found)) else _WORD.findall(lowered(text))


def features(word: str) -> list[int]:
    """Hashed features of one word: itself, beginnings and ends of 1 to 7 characters, and trigrams."""
    ends = range(1, min(7, len(word)) + 1)
    found = ["=" + word, *("<" + word[:k] for k in ends), *(">" + word[-k:] for k in ends)]
    found += {"." + word[i:i + 3] for i in range(1, min(len(word), _LONGEST) - 3)}
    return [crc32(f.encode()) % DIMENSIONS for f in found]


@dataclass
class Model:
    """Feature weights for each tag, and the scores of transitions and first tags."""

    weights: np.ndarray
    transitions: np.ndarray
    starts: np.ndarray


class Vocabulary:
    """Numbers words by first appearance and keeps the tag scores of each; emptied when
    it has grown beyond ``limit`` words."""

    def __init__(self, model: Model, limit: int = 300_000):
        self.model, self.limit = model, limit
        self.clear()

    def clear(self) -> None:
        self.new: list[str] = []
        self.numbers = Memo(self._number, 1 << 60)
        self.scores = np.zeros((0, len(self.model.starts)), np.float32)

    def _number(self, word: str) -> int:
        self.new.append(word)
        return len(self.numbers)

    def score(self, texts: list[list[str]]) -> np.ndarray:
        """The tag scores of all words of the texts, one after the other."""
        if len(self.numbers) > self.limit:
            self.clear()
        at = np.fromiter((self.numbers[w] for t in texts for w in t), np.int64, sum(map(len, texts)))
        if self.new:
            flat, begins = flatten([features(w) for w in self.new])
            fresh = np.add.reduceat(self.model.weights[flat], begins, axis=0)
            self.scores = np.concatenate([self.scores, fresh])
            self.new = []
        return self.scores[at]


def flatten(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((x for y in lists for x in y), np.int64, int(sizes.sum())), np.cumsum(sizes) - sizes


def _share(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def marginals(model: Model, scores: np.ndarray, lengths: np.ndarray, pairs: np.ndarray | None = None,
              span: int | None = None) -> np.ndarray:
    """The probability of each tag for each word of texts that lie one after the other.
    If given, ``pairs`` gains the expected number of each transition.

    Texts are cut into pieces of ``span`` words, by default the root of the longest text's
    length. What a piece does to any tag before or after it is a small matrix; these link the
    pieces of a text, so that all pieces run side by side and the result stays exact."""
    if not len(scores):
        return np.zeros(scores.shape)
    local = np.exp((scores - scores.max(axis=1, keepdims=True)).astype(np.float64)) + 1e-30
    step = np.exp(model.transitions - model.transitions.max())
    span = span or max(16, int(lengths.max() ** 0.5))
    n_pieces = -(-lengths // span)
    piece = np.cumsum(n_pieces) - n_pieces  # the first one of each text
    text = np.repeat(np.arange(len(lengths)), n_pieces)
    done = (np.arange(len(text)) - piece[text]) * span
    first, sizes = (np.cumsum(lengths) - lengths)[text] + done, np.minimum(span, lengths[text] - done)
    order = np.argsort(-sizes, kind="stable")
    active = [order[:n] for n in np.searchsorted(-sizes[order], -np.arange(sizes.max()), side="left")]

    before = np.tile(np.exp(model.starts - model.starts.max()), (len(text), 1))
    after = np.ones(before.shape)
    if n_pieces.max() > 1:
        effect = np.eye(len(step)) * local[first][:, None, :]
        for place, at in enumerate(active[1:], 1):
            longer = (effect[at] @ step) * local[first[at] + place][:, None, :]
            effect[at] = longer / longer.sum(axis=(1, 2), keepdims=True)
        for k in range(1, n_pieces.max()):
            at = piece[n_pieces > k] + k
            before[at] = _share(np.einsum("ni,nij->nj", before[at - 1], effect[at - 1]) @ step)
        for k in range(n_pieces.max() - 1, 0, -1):
            at = piece[n_pieces > k] + k
            after[at - 1] = _share(np.einsum("nij,nj->ni", effect[at], after[at]) @ step.T)

    forward, backward = np.empty_like(local), np.empty_like(local)
    for place, at in enumerate(active):
        here = first[at] + place
        forward[here] = _share((before[at] if place == 0 else forward[here - 1] @ step) * local[here])
    backward[first + sizes - 1] = after
    for place in range(len(active) - 2, -1, -1):
        here = first[active[place + 1]] + place
        backward[here] = _share((local[here + 1] * backward[here + 1]) @ step.T)
    if pairs is not None:
        inner = np.ones(len(local), bool)
        inner[first[done == 0]] = False
        here = np.flatnonzero(inner)
        left, right = forward[here - 1], local[here] * backward[here]
        pairs += step * ((left / ((left @ step) * right).sum(axis=1, keepdims=True)).T @ right)
    return _share(forward * backward)


def train(texts: list[list[str]], tags: list[np.ndarray], n_tags: int, epochs: int = 8, batch_words: int = 20_000,
          rate: float = 0.15, decay: float = 1e-6, seed: int = 7,
          features_of: Callable[[str], list[int]] = features) -> Model:
    """Fit a model to texts and their words' tags; texts without words are left out. Callers
    that train on the same words again can pass a ``features_of`` that remembers them."""
    model = Model(np.zeros((DIMENSIONS, n_tags), np.float32), np.zeros((n_tags, n_tags)), np.zeros(n_tags))
    texts, tags = [t for t in texts if t], [y for t, y in zip(texts, tags) if t]
    if not texts:
        return model
    numbers: dict[str, int] = {}
    coded = [np.array([numbers.setdefault(w, len(numbers)) for w in t]) for t in texts]
    flat_features, begins = flatten([features_of(w) for w in numbers])
    n_features = np.diff(begins, append=len(flat_features))
    known, flat_features = np.unique(flat_features, return_inverse=True)
    weights = model.weights[known]
    squares = [np.full_like(x, 1e-4, dtype=np.float64) for x in (weights, model.transitions, model.starts)]
    random = np.random.default_rng(seed)

    def climb(values: np.ndarray, past: np.ndarray, at, slope: np.ndarray) -> None:
        past[at] += slope**2
        values[at] += rate * slope / np.sqrt(past[at])

    for _ in range(epochs):
        order = random.permutation(len(texts))
        ends = np.cumsum([len(coded[i]) for i in order]) // batch_words
        for group in np.split(order, np.flatnonzero(np.diff(ends)) + 1):
            flat = np.concatenate([coded[i] for i in group])
            gold = np.concatenate([tags[i] for i in group])
            lengths = np.array([len(coded[i]) for i in group])
            present, at = np.unique(flat, return_inverse=True)
            sizes = n_features[present]
            ahead = np.cumsum(sizes) - sizes
            used = flat_features[np.repeat(begins[present] - ahead, sizes) + np.arange(sizes.sum())]
            scores = np.add.reduceat(weights[used], ahead, axis=0)
            expected = np.zeros((n_tags, n_tags))
            chance = marginals(model, scores[at], lengths, expected)
            slope = -chance
            slope[np.arange(len(flat)), gold] += 1
            by_word = np.stack([np.bincount(at, slope[:, k], len(present)) for k in range(n_tags)], axis=1)
            distinct = np.flatnonzero(np.bincount(used))
            spread = np.repeat(by_word, sizes, axis=0)
            by_feature = np.stack([np.bincount(used, spread[:, k])[distinct] for k in range(n_tags)], axis=1)
            starts = np.cumsum(lengths) - lengths
            inside = np.ones(len(flat), bool)
            inside[starts] = False
            seen = np.bincount(gold[:-1][inside[1:]] * n_tags + gold[1:][inside[1:]], minlength=n_tags**2)
            climb(weights, squares[0], distinct, by_feature - decay * len(flat) * weights[distinct])
            climb(model.transitions, squares[1], slice(None), seen.reshape(n_tags, n_tags) - expected)
            climb(model.starts, squares[2], slice(None), slope[starts].sum(axis=0))
    model.weights[known] = weights
    return model


def by_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Column sums for each text; zeros for texts without words."""
    total = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]
