"""Test the CRF and network against brute-force path enumeration and finite differences."""

from itertools import pairwise, product

import numpy as np
import pytest

from tallystar.llm import crf
from tallystar.llm.pii import network

SEQUENCE_MASK = np.arange(4)[:, None] < np.array([4, 2, 1])


def path_scores(emissions: np.ndarray, transitions: np.ndarray, seq_idx: int) -> dict:
    paths = product(range(len(transitions)), repeat=SEQUENCE_MASK[:, seq_idx].sum())
    return {
        path: sum(emissions[step, tag, seq_idx] for step, tag in enumerate(path))
        + sum(transitions[tag_pair] for tag_pair in pairwise(path))
        for path in paths
    }


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(4, 3, 3))
    transitions = rng.normal(size=(3, 3))
    tags = crf.viterbi(emissions, transitions, SEQUENCE_MASK)
    for seq_idx in range(3):
        scores = path_scores(emissions, transitions, seq_idx)
        assert tuple(tags[SEQUENCE_MASK[:, seq_idx], seq_idx]) == max(
            scores, key=scores.get
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: w.astype(float) for name, w in network.init_weights(3, rng).items()
    }
    symbols = np.where(
        SEQUENCE_MASK, rng.integers(40, 70, SEQUENCE_MASK.shape), network.PAD
    )
    tags = rng.integers(3, size=SEQUENCE_MASK.shape) * SEQUENCE_MASK

    def compute_loss(weights: crf.Weights) -> float:
        emissions = network.emissions(weights, symbols)
        crf_loss = 0
        for seq_idx in range(3):
            scores = path_scores(emissions, weights["transitions"], seq_idx)
            gold_path = tuple(tags[SEQUENCE_MASK[:, seq_idx], seq_idx])
            crf_loss += np.logaddexp.reduce(list(scores.values())) - scores[gold_path]
        cross_entropy = np.logaddexp.reduce(emissions, axis=1) - (
            emissions * crf.one_hot(tags, 3)
        ).sum(1)
        return crf_loss + cross_entropy[SEQUENCE_MASK].sum()

    for name, gradient in network.gradients(weights, symbols, tags).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(weights | {name: weights[name] + sign * delta})
            for sign in (1, -1)
        )
        assert (gradient * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        ), name


def test_predict_tags_with_window_skipping_matches_full_viterbi():
    rng = np.random.default_rng(1)
    weights = network.init_weights(3, rng)
    weights["transitions"] = rng.normal(0, 0.3, (3, 3)).astype(np.float32)
    symbols = rng.integers(32, 127, (6, 2000))
    for outside_bias in (0, 0.5, 1, 2):
        weights["bias"][0] = outside_bias
        emissions = network.emissions(weights, symbols)
        expected_tags = crf.viterbi(emissions, weights["transitions"], symbols > 0)
        assert (network.predict_tags(weights, symbols) == expected_tags).all()
