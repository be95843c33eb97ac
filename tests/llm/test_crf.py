"""Word probabilities of the conditional random field against sums over all taggings."""

from itertools import product

import numpy as np
import pytest

from stockledger.llm import crf, toxicity


def by_all_taggings(model: crf.Model, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n, k = scores.shape
    chance, pairs, total = np.zeros((n, k)), np.zeros((k, k)), 0.0
    for tags in product(range(k), repeat=n):
        weight = np.exp(model.starts[tags[0]] + sum(scores[i, t] for i, t in enumerate(tags))
                        + sum(model.transitions[a, b] for a, b in zip(tags, tags[1:])))
        total += weight
        for i, t in enumerate(tags):
            chance[i, t] += weight
        for a, b in zip(tags, tags[1:]):
            pairs[a, b] += weight
    return chance / total, pairs / total


@pytest.mark.parametrize("span", [None, 1, 2, 3])
@pytest.mark.parametrize("n_tags", [1, 2, 3])
def test_marginals_equal_the_sum_over_all_taggings(span, n_tags):
    random = np.random.default_rng(n_tags)
    lengths = np.array([0, 5, 1, 7, 0, 2, 6, 0])
    scores = random.normal(0, 3, (lengths.sum(), n_tags))
    model = crf.Model(np.zeros((1, n_tags)), random.normal(0, 2, (n_tags, n_tags)), random.normal(0, 2, n_tags))
    wanted = [by_all_taggings(model, s) for s in np.split(scores, np.cumsum(lengths)[:-1]) if len(s)]
    pairs = np.zeros((n_tags, n_tags))
    found = crf.marginals(model, scores, lengths, pairs, span)
    np.testing.assert_allclose(found, np.concatenate([chance for chance, _ in wanted]), atol=1e-9)
    np.testing.assert_allclose(pairs, sum(p for _, p in wanted), atol=1e-9)


def test_a_very_long_text_has_the_same_marginals_in_pieces_and_in_one():
    random = np.random.default_rng(5)
    lengths = np.array([20_000, 3])
    scores = random.normal(0, 8, (lengths.sum(), 2))
    model = crf.Model(np.zeros((1, 2)), np.array([[4.0, -9.0], [-7.0, 3.0]]), np.array([2.0, -2.0]))
    np.testing.assert_allclose(crf.marginals(model, scores, lengths),
                               crf.marginals(model, scores, lengths, span=20_000), atol=1e-9)


def test_toxic_ranges_are_places_in_the_original_text():
    text = "\u0130\u0130 fine BAD words"
    words = crf.words(text)
    chance = np.array([float(w in ("bad", "words")) for w in words])
    assert [text[r["start"]:r["end"]] for r in toxicity._offsets(text, chance)] == ["BAD words"]
