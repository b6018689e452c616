"""Text shingling and prefix-filter probes for a Jaccard similarity threshold."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from tallystar.llm.words import extend_hashes, hash_strings, split_words
from tallystar.llm.workers import sizes_to_offsets, segment_indices

PROBE_FIELDS = "digest binary, n_shingles long, probe array<long>, n_needed long"
SET_FIELDS = "digest binary, shingles array<long>"

# Extend a probe by one shingle per this many of required overlap, to make it more selective.
_EXTRA_PROBE_INTERVAL = 12


@dataclass(frozen=True)
class Shingler:
    """Builds sets of hashed ``n_words``-word shingles for comparison at a Jaccard ``threshold``."""

    n_words: int
    threshold: Fraction

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingles as a flat array with per-text offsets."""
        words, word_counts = split_words(pc.ascii_lower(texts))
        hashes = hash_strings(words.dictionary)[words.indices.to_numpy()]
        # Pad short, non-empty texts so that they produce exactly one shingle.
        padding = np.where(
            word_counts > 0, np.maximum(self.n_words - word_counts, 0), 0
        )
        hashes = np.insert(hashes, np.repeat(np.cumsum(word_counts), padding), 0)
        ngrams = hashes
        for shift in range(1, self.n_words):
            ngrams = extend_hashes(ngrams[:-1], hashes[shift:])
        ngrams = ngrams.view(np.int64)
        sizes = np.where(word_counts > 0, word_counts + padding - self.n_words + 1, 0)
        segments = zip(
            sizes_to_offsets(word_counts + padding).tolist(),
            sizes.tolist(),
            strict=False,
        )
        shingles = np.concatenate(
            [np.sort(ngrams[start : start + size]) for start, size in segments]
        )
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[sizes_to_offsets(sizes)] = True
        return (
            shingles[is_first[:-1]],
            sizes_to_offsets(is_first)[sizes_to_offsets(sizes)],
        )

    def sets(self, texts: pa.Array) -> list[pa.Array]:
        """Return ``SET_FIELDS`` for each text: the digest of its shingle set and the set itself."""
        shingles, offsets = self._sets(texts)
        return [_compute_digests(shingles, offsets), _to_list_array(shingles, offsets)]

    def probes(self, texts: pa.Array) -> list[pa.Array]:
        """Return ``PROBE_FIELDS`` for each text. A probe is a prefix of the sorted shingle set.

        At threshold t, a set of size n shares at least ceil(t * n) shingles with any match. Its
        prefix of length n - ceil(t * n) + k therefore contains the k smallest shared shingles, so
        ``n_needed`` shingles of a probe must also appear in the probe of any match (Wang et al.,
        "Can We Beat the Prefix Filtering?", 2012).
        """
        shingles, offsets = self._sets(texts)
        sizes = np.diff(offsets)
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        candidate_min_overlap = -(
            -min_overlap * self.threshold.numerator // self.threshold.denominator
        )
        probe_lengths = np.minimum(
            sizes, sizes - min_overlap + 1 + min_overlap // _EXTRA_PROBE_INTERVAL
        )
        text_indices, positions = segment_indices(probe_lengths)
        probes = _to_list_array(
            shingles[offsets[text_indices] + positions], sizes_to_offsets(probe_lengths)
        )
        n_needed = 1 + candidate_min_overlap // _EXTRA_PROBE_INTERVAL
        return [
            _compute_digests(shingles, offsets),
            pa.array(sizes),
            probes,
            pa.array(n_needed),
        ]


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _compute_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    digests = [
        xxh3_128_digest(shingles[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]
    return pa.array(digests, pa.binary())
