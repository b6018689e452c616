"""Tagger training on labelled spans, and sliding-window inference on texts of any length."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallystar.llm import crf
from tallystar.llm.pii import network
from tallystar.llm.pii.patterns import Span
from tallystar.llm.workers import sizes_to_offsets, segment_indices

Example = tuple[str, Sequence[Span]]

WINDOW = 512
OVERLAP = 64
TRAINING_STEPS = 900

_WINDOWS_PER_BATCH = 512
_TRAINING_WINDOW = 96
_TRAINING_BATCH = 48
_LEARNING_RATE = 0.03


def _build_padded_windows(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pad: int
) -> np.ndarray:
    """Return one padded column per window. ``values`` must end with a full window of padding."""
    steps = np.arange(lengths.max())
    rows = sliding_window_view(values, len(steps))[starts]
    return np.ascontiguousarray(np.where(steps < lengths[:, None], rows, pad).T)


def _encode_texts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    char_ids = network.encode_characters("".join([*texts, " " * WINDOW]))
    return char_ids, sizes_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


@dataclass(frozen=True)
class Tagger:
    """Sequence tagger for spans of the given ``kinds``. Tag 0 is non-PII; tag n is the nth kind."""

    kinds: tuple[str, ...]
    weights: crf.Weights

    @classmethod
    def train(
        cls, examples: Sequence[Example], steps: int = TRAINING_STEPS, seed: int = 0
    ) -> "Tagger":
        """Train on fully annotated texts. Half of the windows are sampled around labelled spans."""
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        if not kinds:
            raise ValueError("the examples have no spans to learn from")
        char_ids, offsets = _encode_texts([text for text, _ in examples])
        tags, midpoints = np.zeros_like(char_ids), []
        for offset, (text, spans) in zip(offsets, examples, strict=False):
            for kind, start, end in spans:
                tags[offset : offset + len(text)][start:end] = 1 + kinds.index(kind)
                midpoints.append(offset + min((start + end) // 2, len(text) - 1))
        rng = np.random.default_rng(seed)

        def compute_batch_gradients(weights: crf.Weights) -> crf.Weights:
            half_batch = _TRAINING_BATCH // 2
            anchors = np.append(
                rng.choice(midpoints, half_batch),
                rng.integers(offsets[-1], size=half_batch),
            )
            text_indices = np.searchsorted(offsets, anchors, side="right") - 1
            left_context = rng.integers(
                _TRAINING_WINDOW // 3, 2 * _TRAINING_WINDOW // 3, len(anchors)
            )
            starts = np.maximum(anchors - left_context, offsets[text_indices])
            lengths = np.minimum(_TRAINING_WINDOW, offsets[text_indices + 1] - starts)
            batch = _build_padded_windows(char_ids, starts, lengths, network.PAD)
            return network.gradients(
                weights, batch, _build_padded_windows(tags, starts, lengths, 0)
            )

        weights = network.init_weights(1 + len(kinds), rng)
        crf.minimize(weights, compute_batch_gradients, steps, _LEARNING_RATE)
        return cls(kinds, weights)

    def _tags(self, char_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Decode overlapping windows, tagging each character from the one it is most central in."""
        sizes, stride = np.diff(offsets), WINDOW - OVERLAP
        window_counts = np.where(
            sizes > 0, np.maximum(1, -(-(sizes - OVERLAP) // stride)), 0
        )
        text_indices, window_indices = segment_indices(window_counts)
        starts = offsets[text_indices] + window_indices * stride
        lengths = np.minimum(WINDOW, offsets[text_indices + 1] - starts)
        valid_starts = np.where(window_indices > 0, OVERLAP // 2, 0)
        valid_ends = np.where(
            window_indices < window_counts[text_indices] - 1,
            WINDOW - OVERLAP // 2,
            lengths,
        )

        tags = np.zeros_like(char_ids)
        length_order = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = length_order[batch_start : batch_start + _WINDOWS_PER_BATCH]
            windows = _build_padded_windows(
                char_ids, starts[batch], lengths[batch], network.PAD
            )
            decoded = network.predict_tags(self.weights, windows)
            for column in np.flatnonzero(decoded.any(0)):
                window = batch[column]
                valid_slice = slice(valid_starts[window], valid_ends[window])
                tags[starts[window] :][valid_slice] = decoded[valid_slice, column]
        return tags

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted spans for each text, in order.

        A span is a contiguous run of tagged characters and may cross window boundaries. Its kind
        is chosen by majority vote over its characters.
        """
        char_ids, offsets = _encode_texts(texts)
        tags = self._tags(char_ids, offsets)
        tagged_positions = np.flatnonzero(tags)
        text_indices = np.searchsorted(offsets, tagged_positions, side="right") - 1
        run_starts = np.flatnonzero(
            np.diff(tagged_positions + text_indices, prepend=-2) > 1
        )
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for text_index, run in zip(
            text_indices[run_starts],
            np.split(tagged_positions, run_starts)[1:],
            strict=True,
        ):
            kind = self.kinds[np.bincount(tags[run]).argmax() - 1]
            start = int(run[0] - offsets[text_index])
            spans_by_text[text_index].append(Span(kind, start, start + len(run)))
        return spans_by_text
