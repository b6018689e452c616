"""Test encoding, token files and sequence packing against the tokenizers library."""

import hashlib
import json
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tallystar.llm import queries
from tallystar.llm.tokens import encoding, packing, sequence_files, trie_bpe
from tallystar.llm.tokens.encoding import Encoder, tokenizer_path
from tests.comparing import assert_rows_equal, physical_plan, collect_rows
from tests.llm.made_up import EDGE_CASE_ROWS, documents

load_reference_tokenizer = cache(Tokenizer.from_file)
encoder = cache(Encoder)
codec = cache(trie_bpe.TrieCodec)

FRAGMENTS = [
    *(" ", "  ", "\n", "\t", "\r\n", " ", " ", "　", "\x85", "\x1c", ".", ",", "!"),
    *(
        "'",
        "'s",
        "'LL",
        "a",
        "aa",
        "the",
        "ing",
        "É",
        "é",
        "×",
        "İ",
        "Σ",
        "7",
        "42",
        "語",
    ),
    *("😀", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|", "</w>", "\x00"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
    "".join
)


def encode_with_reference(text: str | None, file: str) -> list[int]:
    return (
        load_reference_tokenizer(file).encode(text or "", add_special_tokens=False).ids
    )


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encoders_and_decoder_match_reference(tokenizer_file, texts):
    ids = [encode_with_reference(text, tokenizer_file) for text in texts]
    for make_encoder in (encoder, codec):
        encoded = make_encoder(tokenizer_file).encode(pa.array(["skipped", *texts])[1:])
        assert encoded.to_pylist() == list(map(packed, ids))
    decoded = load_reference_tokenizer(tokenizer_file).decode_batch(
        ids, skip_special_tokens=False
    )
    assert codec(tokenizer_file).decode(encoded).to_pylist() == decoded


def test_decoding_arbitrary_ids_matches_reference(tokenizer_file):
    rng = random.Random(0)
    edge_case_ids = [*range(100, 300), 9_000, 49_407, 50_256, 70_000]
    ids = [rng.choices(edge_case_ids, k=6) for _ in range(999)]
    expected = load_reference_tokenizer(tokenizer_file).decode_batch(
        ids, skip_special_tokens=False
    )
    assert (
        codec(tokenizer_file).decode(pa.array(map(packed, ids))).to_pylist() == expected
    )


@pytest.mark.parametrize("seed", range(20))
def test_trie_matches_reference_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = tuple(rng.choices(tokens[: 4 + len(merges) // 2], k=2))
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    words = [
        "".join(letters) for n in range(1, 10) for letters in product("ab", repeat=n)
    ]
    model = models.BPE(vocabulary, merges)
    encodings = trie_bpe.MergeTable(
        {"vocab": vocabulary, "merges": merges}
    ).encode_words(words)
    assert encodings == {
        word: [token.id for token in model.tokenize(word)] for word in words
    }


def test_unrecognized_tokenizer_encodes_full_text_without_truncation(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(encoding, "_MEMO_BYTES", 0)
    config = json.loads(Path(tokenizer_path(queries.BYTE_TOKENIZER)).read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    expected = Tokenizer.from_str(json.dumps(config)).encode("Yes, it is.\nNo").ids
    config["truncation"] = {"max_length": 2, "strategy": "LongestFirst", "stride": 0}
    (file := tmp_path / "other.json").write_text(json.dumps(config))
    fallback_encoder = Encoder(str(file))
    for _ in range(2):
        assert fallback_encoder.encode(pa.array(["Yes, it is.\nNo"])).to_pylist() == [
            packed(expected)
        ]
    with pytest.raises(ValueError, match="byte-level BPE"):
        trie_bpe.TrieCodec(str(file))


def test_edge_case_rows_are_encoded_and_decoded(spark, tokenizer_file):
    encoded_df = trie_bpe.encode(documents(spark, EDGE_CASE_ROWS, 2), tokenizer_file)
    expected_ids = [
        (doc_id, encode_with_reference(text, tokenizer_file))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        encoded_df, [(doc_id, packed(token_ids)) for doc_id, token_ids in expected_ids]
    )
    expected_texts = [
        (doc_id, load_reference_tokenizer(tokenizer_file).decode(token_ids, False))
        for doc_id, token_ids in expected_ids
    ]
    assert_rows_equal(trie_bpe.decode(encoded_df, tokenizer_file), expected_texts)


def test_sample_corpus_round_trip_digests_match_reference(spark, medium_dir, ask):
    file = tokenizer_path(queries.WORD_TOKENIZER)
    expected = []
    for doc_id, text in ask("SELECT doc_id, text FROM documents"):
        ids = encode_with_reference(text, file)
        payloads = (
            packed(ids),
            load_reference_tokenizer(file).decode(ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    result = queries.bpe_round_trip(spark, medium_dir)
    assert_rows_equal(result, expected)
    assert "Exchange" not in physical_plan(result)


def test_token_files_store_sample_corpus_in_doc_id_order(spark, medium_dir, ask, root):
    doc_ids, texts = zip(
        *ask("SELECT doc_id, text FROM documents ORDER BY doc_id"), strict=True
    )
    ids = [
        [*encode_with_reference(text, tokenizer_path(queries.WORD_TOKENIZER)), 2]
        for text in texts
    ]
    starts = accumulate(map(len, ids), initial=0)
    expected = zip(
        doc_ids, starts, map(len, ids), map(zlib.crc32, map(packed, ids)), strict=False
    )
    assert_rows_equal(queries.token_file_contents(spark, medium_dir, root), expected)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(("doc_id", "n_shards"), [("89 - id", 3), ("id * 7 % 90", 8)])
def test_repartitions_only_when_id_ranges_overlap(spark, root, doc_id, n_shards):
    docs = spark.range(90, numPartitions=3).selectExpr(
        f"{doc_id} AS doc_id", "'the' AS text"
    )
    sequence_files.write_sequences(
        docs, root, tokenizer_path(queries.WORD_TOKENIZER), 2
    )
    assert sequence_files.read_manifest(spark, root).count() == n_shards
    starts = sequence_files.read_documents(spark, root).select("doc_id", "start")
    assert_rows_equal(starts, [(n, 2 * n) for n in range(90)])
    with pytest.raises(FileExistsError):
        sequence_files.write_sequences(
            docs, root, tokenizer_path(queries.WORD_TOKENIZER), 2
        )


def test_shards_support_zero_copy_reads_and_standard_arrow_readers(spark, root):
    file = tokenizer_path(queries.BYTE_TOKENIZER)
    docs = documents(spark, EDGE_CASE_ROWS)
    sequence_files.write_sequences(
        docs, root, file, 50_256, length=16, sequences_per_batch=50
    )
    (entry,) = sequence_files.read_manifest(spark, root).collect()
    Path(root, "shard-000000-lost.arrow").write_bytes(
        b"made up: what a lost task left behind"
    )

    rows = sequence_files.read_documents(spark, root).orderBy("start").collect()
    expected = [
        (doc_id, packed([*encode_with_reference(text, file), 50_256]))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal([(row.doc_id, row.token_ids) for row in rows], expected)
    assert [row.doc_id for row in rows[:3]] == [None, None, -(2**63)]

    token_stream = np.frombuffer(b"".join(row.token_ids for row in rows), "<u4")
    shard = sequence_files.Shard(f"file:{root}/{entry.file}")
    assert len(shard) == entry.n_sequences
    baseline_bytes = pa.total_allocated_bytes()
    for seq_idx in (0, 49, 50, 1234, len(shard) - 1):
        ids, mask = shard[seq_idx]
        assert (
            len(ids) == 16
            and not ids.flags.owndata
            and pa.total_allocated_bytes() <= baseline_bytes
        )
        assert (
            ids[mask.to_pylist()].tolist()
            == token_stream[16 * seq_idx : 16 * seq_idx + 16].tolist()
        )
    ipc_stream_bytes = Path(root, entry.file).read_bytes()[8:]
    assert pa.ipc.open_stream(ipc_stream_bytes).read_all().num_rows == len(shard)


def test_open_bins_uses_best_fit_and_evicts_fullest_bin():
    bins = packing.OpenBins(capacity=10, limit=2)
    placements = [bins.place(length) for length in (6, 8, 10, 7, 2, 4, 1, 1)]
    assert placements == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 7),
        (0, 6),
        (3, 9),
        (4, 0),
    ]
    with pytest.raises(ValueError, match="does not fit"):
        bins.place(11)


def assert_contiguous(segments: list, capacity: int) -> int:
    end_offsets = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == end_offsets[segment.sequence_id]
        end_offsets[segment.sequence_id] += segment.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def compute_expected_segments(rows: list[tuple], capacity: int) -> list[tuple]:
    expected = []
    for doc_id, text in rows:
        ids = [*encode_with_reference(text, tokenizer_path(queries.BYTE_TOKENIZER)), 0]
        for segment_idx, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            expected.append(
                (doc_id, segment_idx, start, end - start, packed(ids[start:end]))
            )
    return expected


def test_sample_corpus_is_packed_with_minimal_padding(spark, medium_dir, ask):
    plan = queries.packing_plan(spark, medium_dir).collect()
    expected = compute_expected_segments(
        ask("SELECT doc_id, text FROM documents"), 2048
    )
    assert_rows_equal(
        [row[:5] for row in plan], [(*row[:4], zlib.crc32(row[4])) for row in expected]
    )
    assert (
        assert_contiguous(plan, 2048) < 1.005 * sum(row.length for row in plan) / 2048
    )


def test_edge_case_rows_are_packed_in_lanes_and_assembled(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    segments = packing.tokenize_and_split(
        docs, tokenizer_path(queries.BYTE_TOKENIZER), 0, capacity=32
    )
    packed_df = packing.pack_pieces(segments, lanes=3, capacity=32, open_bins=4)
    rows = packed_df.collect()
    assert_rows_equal(
        [row[:5] for row in rows], compute_expected_segments(EDGE_CASE_ROWS, 32)
    )
    sequences = dict(
        collect_rows(
            packing.assemble_sequences(packed_df).select("sequence_id", "token_ids")
        )
    )
    assert assert_contiguous(rows, 32) == len(sequences)
    for row in rows:
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.token_ids)


def test_empty_corpus_has_no_tokens(spark, root):
    docs = documents(spark, [])
    file = tokenizer_path(queries.WORD_TOKENIZER)
    sequence_files.write_sequences(docs, root, file, 2)
    assert sequence_files.read_documents(spark, root).isEmpty()
    assert trie_bpe.round_trip(docs, file).isEmpty()
    segments = packing.tokenize_and_split(docs, file, 0)
    assert packing.pack_pieces(segments, packing.estimate_lane_count(docs)).isEmpty()
