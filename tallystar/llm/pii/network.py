"""A NumPy implementation of a character-level BiLSTM-CRF (Lample et al., 2016).

A batch is an array of character IDs with shape (steps, windows). LSTM arrays keep windows on the
last axis and stack both directions, so each time step takes only a few large vectorized operations.
"""

import sys
from functools import cache

import numpy as np

from tallystar.llm import crf
from tallystar.llm.crf import Weights

# ASCII characters use their code point as their ID. All others map to one of these five classes.
_CHAR_CLASSES = (str.islower, str.isupper, str.isdigit, str.isspace, bool)
PAD = 128 + len(_CHAR_CLASSES)

_HIDDEN_SIZE = 12
_EMBEDDING_SIZE = 8


def _get_char_class(character: str) -> int:
    return next(
        index for index, predicate in enumerate(_CHAR_CLASSES) if predicate(character)
    )


@cache
def _symbol_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, PAD - 1, np.uint8)
    table[:128] = range(128)
    table[128:0x3100] = [
        128 + _get_char_class(chr(codepoint)) for codepoint in range(128, 0x3100)
    ]
    return table


def encode_characters(text: str) -> np.ndarray:
    """Encode text as one character ID per code point."""
    return _symbol_table().take(np.frombuffer(text.encode("utf-32-le"), np.uint32))


def init_weights(n_tags: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights, with embeddings clustered by class and forget gates biased open."""
    classes = [_get_char_class(chr(codepoint)) for codepoint in range(128)] + [
        *range(len(_CHAR_CLASSES)),
        0,
    ]
    noise_std = np.where(np.array(classes) == len(_CHAR_CLASSES) - 1, 0.7, 0.1)
    centroids = rng.normal(size=(_EMBEDDING_SIZE, len(_CHAR_CLASSES)))[:, classes]
    gates = rng.normal(
        0, 0.2, (2, 4 * _HIDDEN_SIZE, _HIDDEN_SIZE + _EMBEDDING_SIZE + 1)
    )
    gates[:, _HIDDEN_SIZE : 2 * _HIDDEN_SIZE, -1] = np.linspace(0, 1.5, _HIDDEN_SIZE)
    weights = {
        "embedding": centroids + noise_std * rng.normal(size=centroids.shape),
        "gates": gates,
        "output": rng.normal(0, 0.2, (2, n_tags, _HIDDEN_SIZE)),
        "bias": 2.0 * (np.arange(n_tags) == 0),
        "transitions": 3.0 * (np.eye(n_tags) - 1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    """Split ``gates`` into the input, forget and output gates and the candidate cell state."""
    return [gates[..., n * _HIDDEN_SIZE : (n + 1) * _HIDDEN_SIZE, :] for n in range(4)]


def emissions(
    weights: Weights, char_ids: np.ndarray, activations: list | None = None
) -> np.ndarray:
    """Compute emission scores with shape (steps, tags, windows). Padding resets the LSTM state.

    If ``activations`` is given, each step appends the values needed for backpropagation to it.
    """
    n_steps, n_windows = char_ids.shape
    embedded = weights["embedding"].take(char_ids, axis=1)
    mask = _stack_bidirectional(char_ids != PAD)[:, :, None]
    is_padded = ~mask.all(axis=(1, 2, 3))

    inputs = np.zeros(
        (2, _HIDDEN_SIZE + _EMBEDDING_SIZE + 1, n_windows), embedded.dtype
    )
    inputs[:, -1] = 1
    gates = np.empty((2, 4 * _HIDDEN_SIZE, n_windows), embedded.dtype)
    hidden = inputs[:, :_HIDDEN_SIZE]
    sigmoids = gates[:, : 3 * _HIDDEN_SIZE]
    input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
    cell, cell_tanh = np.zeros((2, *hidden.shape), embedded.dtype)
    scores = np.empty((n_steps, 2, len(weights["bias"]), n_windows), embedded.dtype)
    for step in range(n_steps):
        inputs[0, _HIDDEN_SIZE:-1] = embedded[:, step]
        inputs[1, _HIDDEN_SIZE:-1] = embedded[:, -1 - step]
        np.tanh(np.matmul(weights["gates"], inputs, out=gates), out=gates)
        sigmoids *= 0.5
        sigmoids += 0.5
        if activations is not None:
            activations.append((inputs.copy(), gates.copy(), cell.copy()))
        cell *= forget_gate
        cell += np.multiply(input_gate, candidate, out=cell_tanh)
        if is_padded[step]:
            cell *= mask[step]
        np.multiply(output_gate, np.tanh(cell, out=cell_tanh), out=hidden)
        np.matmul(weights["output"], hidden, out=scores[step])
    total = scores[:, 0] + scores[::-1, 1]
    total += weights["bias"][:, None]
    return total


def gradients(weights: Weights, char_ids: np.ndarray, tags: np.ndarray) -> Weights:
    """Compute the gradients of the loss on ``tags`` by backpropagation through time.

    The loss is the CRF negative log-likelihood plus per-character cross-entropy. The second term
    keeps the model from relying too heavily on the transitions, which produces overlong spans.
    """
    activations: list = []
    scores = emissions(weights, char_ids, activations)
    d_scores, d_transitions = crf.gradients(
        scores, weights["transitions"], tags, char_ids != PAD
    )
    exp_scores = np.exp(scores - scores.max(1, keepdims=True))
    cross_entropy_grad = exp_scores / exp_scores.sum(1, keepdims=True) - crf.one_hot(
        tags, scores.shape[1]
    )
    d_scores = _stack_bidirectional(
        d_scores + cross_entropy_grad * (char_ids != PAD)[:, None]
    )

    inputs, gates, prev_cells = map(np.stack, zip(*activations, strict=True))
    input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
    mask = _stack_bidirectional(char_ids != PAD)[:, :, None]
    cell_tanh = np.tanh((prev_cells * forget_gate + input_gate * candidate) * mask)
    dh_dc = output_gate * (1 - cell_tanh**2)
    # Start with local derivatives: of the hidden state for the output gate, else of the cell state.
    d_gates = np.concatenate(
        [candidate, prev_cells, cell_tanh, input_gate * (1 - candidate**2)], axis=2
    )
    d_gates[:, :, : 3 * _HIDDEN_SIZE] *= (2 * gates * (1 - gates))[
        :, :, : 3 * _HIDDEN_SIZE
    ]

    d_lstm_out = weights["output"].transpose(0, 2, 1) @ d_scores
    recurrent_weights = weights["gates"][:, :, :_HIDDEN_SIZE].transpose(0, 2, 1).copy()
    d_hidden_next = d_cell = 0
    for step in reversed(range(len(char_ids))):
        d_hidden = d_lstm_out[step] + d_hidden_next
        d_cell = (d_cell + d_hidden * dh_dc[step]) * mask[step]
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
        d_hidden_next = recurrent_weights @ d_gates[step]
        d_cell = d_cell * forget_gate[step]

    d_inputs = weights["gates"][:, :, _HIDDEN_SIZE:-1].transpose(0, 2, 1) @ d_gates
    d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1]).transpose(1, 0, 2)
    d_embedding_table = [
        np.bincount(char_ids.ravel(), row.ravel(), PAD + 1) for row in d_embedded
    ]
    return {
        "embedding": np.array(d_embedding_table, d_inputs.dtype),
        "gates": (d_gates @ inputs.transpose(0, 1, 3, 2)).sum(0),
        "output": (d_scores @ (output_gate * cell_tanh).transpose(0, 1, 3, 2)).sum(0),
        "bias": d_scores[:, 0].sum((0, 2)),
        "transitions": d_transitions,
    }


def predict_tags(weights: Weights, char_ids: np.ndarray) -> np.ndarray:
    """Return the Viterbi path for each window.

    Decoding is skipped when tag 0 outscores the other tags at every step by more than the
    transitions could offset, since the best path is then all zeros.
    """
    scores = emissions(weights, char_ids)
    transitions = weights["transitions"]
    gains = np.maximum(transitions - transitions[0, 0], 0)
    mask = char_ids != PAD
    pii_upper_bound = scores[:, 1:].max(1) + gains[:, 1:].max() + gains[1:, 0].max()
    needs_decoding = ((pii_upper_bound >= scores[:, 0]) & mask).any(0)
    tags = np.zeros(char_ids.shape, np.uint8)
    if needs_decoding.any():
        tags[:, needs_decoding] = crf.viterbi(
            scores[:, :, needs_decoding], transitions, mask[:, needs_decoding]
        )
    return tags
