"""Batched linear-chain conditional random fields (CRFs) and an Adam optimizer to train them.

Emissions have shape (steps, tags, sequences), and ``transitions[a, b]`` scores tag b after tag a.
Sequences are right-padded, and ``mask`` is true at the non-padding steps.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def one_hot(tags: np.ndarray, n_tags: int) -> np.ndarray:
    """One-hot encode tags of shape (steps, sequences) as booleans shaped like the emissions."""
    return tags[:, None] == np.arange(n_tags)[:, None]


def gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute gradients of the negative log-likelihood of ``tags`` using forward-backward."""
    scores = np.exp(emissions - emissions.max(1, keepdims=True), dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    mask = mask[:, None]
    alpha = np.empty_like(scores)
    beta = np.ones_like(scores)
    scales = np.empty(mask.shape)
    for step in range(len(scores)):
        unscaled_alpha = scores[step] * (
            exp_transitions.T @ alpha[step - 1] if step else 1
        )
        scales[step] = unscaled_alpha.sum(0)
        alpha[step] = unscaled_alpha / scales[step]
    weighted_beta = scores / scales * mask
    padding = 1.0 - mask
    for step in range(len(scores) - 1, 0, -1):
        weighted_beta[step] *= beta[step]
        beta[step - 1] = exp_transitions @ weighted_beta[step] + padding[step]

    def sum_pairs(source: np.ndarray, target: np.ndarray) -> np.ndarray:
        return (source[:-1] @ target[1:].transpose(0, 2, 1)).sum(0)

    observed = (one_hot(tags, len(exp_transitions)) & mask).astype(np.float64)
    emission_grad = alpha * beta * mask - observed
    transition_grad = exp_transitions * sum_pairs(alpha, weighted_beta) - sum_pairs(
        observed, observed
    )
    return emission_grad.astype(emissions.dtype), transition_grad.astype(
        transitions.dtype
    )


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Decode the most likely tags of each sequence. Padding gets tag 0; ties pick the lower tag."""
    path_scores = emissions.copy()
    for step in range(1, len(path_scores)):
        path_scores[step] += (
            path_scores[step - 1, :, None] + transitions[:, :, None]
        ).max(0)
    tags = np.empty(mask.shape, np.uint8)
    transition_scores = 0
    for step in reversed(range(len(path_scores))):
        tags[step] = (path_scores[step] + transition_scores).argmax(0)
        transition_scores = transitions[:, tags[step]] * mask[step]
    return tags * mask


def minimize(
    weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    n_steps: int,
    learning_rate: float,
) -> None:
    """Optimize ``weights`` in place with Adam, with linear learning rate decay after halfway."""
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, n_steps + 1):
        step_size = learning_rate * min(1, 2 * (n_steps - step + 1) / n_steps)
        for name, gradient in gradient_fn(weights).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            scale = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            weights[name] -= step_size * first_moments[name] / (1 - 0.9**step) / scale
