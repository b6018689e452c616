"""Text encoding with a per-worker cache, so each worker tokenizes a distinct word only once.

Texts are split into chunks at positions guaranteed to be word boundaries for the tokenizer. A
text's token ids are the concatenated ids of its chunks, nearly all of which are cache hits. Ids
are packed into one binary value per text, as little-endian unsigned 32-bit integers.
"""

import json
import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallystar.llm.workers import binary_array, sizes_to_offsets, flat_bytes

ID_TYPE = np.dtype("<u4")

# Per-worker memory limit for the chunk cache, enough for about two million words.
_MEMO_BYTES = 64 << 20
_EMPTY_CACHE = pa.schema({"chunk": pa.binary(), "ids": pa.binary()}).empty_table()
_CHUNKS_PER_CALL = 1_000

# Tokenizer pipeline steps known not to depend on context across a chunk boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    *_WORD_SPLITTERS,
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "NFC"},
    {"type": "Lowercase"},
)

_IS_ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def unpack(token_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat view of the token ids in a binary array and the offsets delimiting each row."""
    content, offsets = flat_bytes(token_ids)
    return content.view(ID_TYPE), offsets // ID_TYPE.itemsize


def _matches_any_step(step: dict, specs: tuple[dict, ...]) -> bool:
    return any(
        all(step.get(key) == value for key, value in spec.items()) for spec in specs
    )


def _splits_into_words(definition: dict) -> bool:
    steps = []
    for stage in ("normalizer", "pre_tokenizer"):
        if step := definition.get(stage):
            steps += step.get("normalizers", step.get("pretokenizers", [step]))
    added_tokens_are_chunk_safe = all(
        not (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
        )
        and set(token["content"]).isdisjoint(" \n.,")
        for token in definition["added_tokens"]
    )
    return (
        added_tokens_are_chunk_safe
        and any(_matches_any_step(step, _WORD_SPLITTERS) for step in steps)
        and all(_matches_any_step(step, _LOCAL_STEPS) for step in steps)
    )


def _mark_word_starts(content: np.ndarray) -> np.ndarray:
    """Mark spaces and newlines after visible characters, and periods and commas after alphanumerics.

    Non-ASCII characters count as visible only if they are two-byte characters from U+00C0 up.
    The returned mask has one more element than ``content``.
    """
    prev, curr = content[:-1], content[1:]
    prev_is_visible = (prev > 0x20) & (prev < 0x7F)
    prev_is_visible[1:] |= (content[:-2] >= 0xC3) & (content[:-2] <= 0xDF)
    is_start = np.zeros(len(content) + 1, bool)
    is_start[1:-1] = prev_is_visible & ((curr == ord(" ")) | (curr == ord("\n")))
    punct_indices = np.flatnonzero((curr == ord(".")) | (curr == ord(",")))
    is_start[punct_indices + 1] = _IS_ALPHANUMERIC[prev[punct_indices]]
    return is_start


class Encoder:
    """Caching encoder that matches the ``tokenizers`` library with no special tokens added.

    The tokenizer file is read on construction. Broadcast the encoder so that all tasks on a worker
    share its cache. Truncation and padding settings in the file are ignored. Texts are not split
    into chunks unless the tokenizer is known to process words independently.
    """

    def __init__(self, path: str) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        self._by_words = _splits_into_words(json.loads(self.definition))
        self._memo = _EMPTY_CACHE

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying ``Tokenizer``, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        content, text_offsets = flat_bytes(texts)
        is_start = (
            _mark_word_starts(content)
            if self._by_words
            else np.zeros(len(content) + 1, bool)
        )
        is_start[text_offsets] = True
        split_points = np.flatnonzero(is_start)
        chunks = binary_array(content, split_points).dictionary_encode()
        ids, chunk_offsets = unpack(
            self._recall(chunks.dictionary).take(chunks.indices)
        )
        return binary_array(
            ids, chunk_offsets[np.searchsorted(split_points, text_offsets)]
        )

    def encode_ended(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids with ``end_id`` after each text, and the texts' offsets."""
        ids, offsets = unpack(self.encode(texts))
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _recall(self, unique_chunks: pa.Array) -> pa.Array:
        """Look up or encode each chunk. The Arrow table cache uses a fifth of a dict's memory."""
        cache = self._memo if self._memo.nbytes < _MEMO_BYTES else _EMPTY_CACHE
        positions = pc.index_in(cache["chunk"], unique_chunks)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(unique_chunks)), hit_indices)
        misses = unique_chunks.take(miss_indices)
        ids = self._encode_chunks(
            misses.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        new_entries = pa.table(
            [misses, pa.array(ids, pa.binary())], schema=cache.schema
        )
        self._memo = pa.concat_tables([cache, new_entries]) if ids else cache
        encoded = pa.concat_tables([cache.filter(positions.is_valid()), new_entries])[
            "ids"
        ]
        return encoded.combine_chunks().take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        encodings = []
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL]
            result = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            sizes = np.bincount(
                np.array(result.word_ids, np.intp), minlength=len(batch)
            )
            packed = binary_array(
                np.array(result.ids, ID_TYPE), sizes_to_offsets(sizes)
            )
            encodings += packed.to_numpy(zero_copy_only=False).tolist()
        return encodings
