"""Batch word tokenization and 64-bit hashing of words and word sequences."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Odd multipliers with well-distributed bits, as in the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def flatten_non_empty(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened non-empty strings and their count per list."""
    strings = lists.flatten()
    is_non_empty = pc.binary_length(strings).to_numpy() > 0
    parent_indices = pc.list_parent_indices(lists).to_numpy()[is_non_empty]
    return strings.filter(is_non_empty), np.bincount(
        parent_indices, minlength=len(lists)
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return all words and the word count per text."""
    words, counts = flatten_non_empty(pc.ascii_split_whitespace(texts))
    return words.dictionary_encode(), counts


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string's bytes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def extend_hashes(
    sequence_hashes: np.ndarray, word_hashes: np.ndarray | int
) -> np.ndarray:
    """Return the hash of each sequence after appending one word."""
    mixed = sequence_hashes * _HASH_MULTIPLIER
    mixed += word_hashes
    mixed ^= mixed >> 31
    mixed *= _MIX_MULTIPLIER
    return mixed
