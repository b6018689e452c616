"""Byte-pair encoding (BPE) by depth-first traversal of a word trie, and decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its
own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoding of a
prefix is therefore that of a shorter prefix plus one token, and this last token is the only state
a trie node needs. Words with a common prefix reuse its states.
"""

import json
import re
from collections.abc import Iterable
from functools import cached_property, lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.corpus import doc_id, select_texts
from tallystar.llm.tokens.encoding import ID_TYPE, Encoder, unpack
from tallystar.llm.workers import map_column

# A byte-level vocabulary maps these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_PAIR_CACHE_SIZE = 1 << 18
_WORD = None


class MergeTable:
    """The merges of a byte-level BPE model, arranged to tell which token may follow which."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        # A token can appear in the output only if its own text encodes to that token.
        self._tokens = {
            text: token
            for text, token in vocabulary.items()
            if len(text.removesuffix(self._suffix)) == 1
        }
        self._origins = {token: (-1, token, token) for token in self._tokens.values()}
        self._ranks: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = (vocabulary[left], vocabulary[right])
            if (
                left in self._tokens
                and right in self._tokens
                and self._stay_apart(*pair)
            ):
                self._tokens[left + right] = vocabulary[left + right]
                self._origins[vocabulary[left + right]] = (rank, *pair)
            self._ranks[pair] = rank
        self._longest = max(map(len, self._tokens))
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the boundary between two tokens by unwinding their merges."""
        rank_limit = inf
        while self._ranks.get((left, right), inf) >= rank_limit:
            left_rank, _, left_end = self._origins[left]
            right_rank, right_start, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so a cross-boundary merge wins the tie.
                rank_limit, right = right_rank + 1, right_start
            else:
                return True
        return False

    def _state(self, tail: str, states: list, depth: int) -> tuple:
        """Return the last token and the previous state for the prefix ending in ``tail``.

        ``states`` holds the states along the trie path; ``states[depth]`` precedes ``tail``.
        """
        for start in range(len(tail)):
            token = self._tokens.get(tail[start:])
            if token is not None:
                prev_state = states[depth + start]
                if prev_state is None or self._may_follow(prev_state[0], token):
                    return token, prev_state
        raise ValueError(f"the vocabulary and its merges cannot spell {tail!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Map each distinct word to its token ids. Words must use the byte-level alphabet."""
        trie: dict = {}
        for word in words:
            node = trie
            for char in word[:-1]:
                node = node.setdefault(char, {})
            node.setdefault(word[-1] + self._suffix, {})[_WORD] = word

        encodings = {}
        states: list = [None]
        stack = [(symbol, child, "", 0) for symbol, child in trie.items()]
        while stack:
            symbol, node, path, depth = stack.pop()
            del states[depth + 1 :]
            states.append(self._state(path + symbol, states, depth - len(path)))
            path = (path + symbol)[-self._longest :]
            for key, child in node.items():
                if key is _WORD:
                    encodings[child] = _backtrack_token_ids(states[-1])
                else:
                    stack.append((key, child, path, depth + 1))
        return encodings


def _backtrack_token_ids(state: tuple | None) -> list[int]:
    ids = []
    while state:
        token, state = state
        ids.append(token)
    return ids[::-1]


class TrieCodec(Encoder):
    """Encodes and decodes with a byte-level BPE file of the ``tokenizers`` library.

    The library only normalizes and splits new chunks, so that Unicode is treated exactly as it
    was when the vocabulary was made. Other kinds of tokenizer raise ``ValueError``.
    """

    def __init__(self, path: str) -> None:
        super().__init__(path)
        definition = json.loads(self.definition)
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        self._decodes_bytes = definition["decoder"] is not None
        self._added = {token["content"]: token["id"] for token in added_tokens}
        if (
            model["type"] != "BPE"
            or not self._by_words
            or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
            or (self._decodes_bytes and definition["decoder"]["type"] != "ByteLevel")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    @cached_property
    def _merges(self) -> MergeTable:
        return MergeTable(json.loads(self.definition)["model"])

    @cached_property
    def _spellings(self) -> pa.Array:
        n_ids = max(self.tokenizer.get_vocab().values()) + 1
        texts = [self.tokenizer.id_to_token(token) or "" for token in range(n_ids)]
        return pa.array(
            (
                text.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
                if self._decodes_bytes and text not in self._added
                else text.encode()
            )
            for text in texts
        )

    def _split(self, chunks: list[str]) -> list[list[str | int]]:
        """Pre-tokenize each chunk into words, replacing added tokens with their ids."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        longest_first = sorted(self._added, key=len, reverse=True)
        added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        split_chunks = []
        for chunk in chunks:
            parts: list[str | int] = []
            for text in added_pattern.split(chunk):
                if text in self._added:
                    parts.append(self._added[text])
                else:
                    normalized = normalizer.normalize_str(text) if normalizer else text
                    parts += [
                        word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                    ]
            split_chunks.append(parts)
        return split_chunks

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        split_chunks = self._split(chunks)
        words = {
            part for parts in split_chunks for part in parts if isinstance(part, str)
        }
        ids = self._merges.encode_words(words) | {
            token: [token] for token in self._added.values()
        }
        packed = {
            part: np.array(tokens, ID_TYPE).tobytes() for part, tokens in ids.items()
        }
        return [b"".join([packed[part] for part in parts]) for parts in split_chunks]

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each packed id sequence to text, keeping special tokens and skipping unknown ids.

        If the tokenizer file has no decoder, the raw token strings are joined with spaces.
        """
        ids, offsets = unpack(token_ids)
        unknown = np.flatnonzero(ids >= len(self._spellings))
        ids = np.delete(ids, unknown)
        offsets = offsets - np.searchsorted(unknown, offsets)
        tokens = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._spellings.take(ids)
        )
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id`` and packed ``token_ids`` for each row, without a shuffle.

    Null or empty text yields no tokens. Null and duplicate ``doc_id`` values pass through; other
    columns are dropped.
    """
    codec = docs.sparkSession.sparkContext.broadcast(TrieCodec(tokenizer_file))
    return map_column(
        select_texts(docs),
        "text",
        lambda texts: [codec.value.encode(texts)],
        "token_ids binary",
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id`` and decoded ``text`` for each row. Null ``token_ids`` yield empty text."""
    codec = encoded.sparkSession.sparkContext.broadcast(TrieCodec(tokenizer_file))
    rows = encoded.select(
        doc_id(), F.coalesce("token_ids", F.lit(b"")).alias("token_ids")
    )
    return map_column(
        rows, "token_ids", lambda ids: [codec.value.decode(ids)], "text string"
    )


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode in one pass, returning the ``encode`` columns plus ``decoded`` text."""
    codec = docs.sparkSession.sparkContext.broadcast(TrieCodec(tokenizer_file))

    def encode_decode(texts: pa.Array) -> list[pa.Array]:
        token_ids = codec.value.encode(texts)
        return [token_ids, codec.value.decode(token_ids)]

    return map_column(
        select_texts(docs), "text", encode_decode, "token_ids binary, decoded string"
    )
