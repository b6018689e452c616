"""Test exact and near-duplicate detection against brute-force reference implementations."""

import hashlib
import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallystar.llm import corpus, queries, sql
from tallystar.llm.dedup import exact, jaccard
from tallystar.llm.dedup.product import BlockedProduct
from tallystar.llm.dedup.tiles import link_tile
from tests.comparing import assert_rows_equal, physical_plan
from tests.invented import make_df
from tests.llm.made_up import EDGE_CASE_ROWS, documents, random_text


def expected_duplicate_groups(rows: list[tuple], select_id) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest, keep_idx = hashlib.sha256(text).hexdigest(), ids.index(keep_id)
        expected += [
            (member_id, keep_id, len(ids), n == keep_idx, digest)
            for n, member_id in enumerate(ids)
        ]
    return expected


def expected_components(
    rows: list[tuple], n_words: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - n_words + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + n_words]) for start in starts})
    groups = [{row_idx} for row_idx in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_links[a], n_links[b], merged = (
                n_links[a] + 1,
                n_links[b] + 1,
                groups[a] | groups[b],
            )
            for member in merged:
                groups[member] = merged
    component_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (rows[n][0], len(shingle_sets[n]), component_ids[n], n_links[n])
        for n in range(len(rows))
    ]


def make_near_duplicate_texts() -> list[tuple]:
    """Build a dense cluster, a long chain, texts with shared lines, and near-threshold pairs."""
    rng = random.Random(5)
    base_words = random_text(120, 1).split()
    chain_words = random_text(400, 2).split()
    texts = [" ".join(base_words)] * 30
    for variant in range(70):
        words = list(base_words)
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(len(words))] = f"slip{variant % 9}"
        texts.append(" ".join(words))
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    lines = [random_text(12, seed) for seed in range(10, 16)]
    texts += ["\n".join(rng.sample(lines, rng.randint(1, 6))) for _ in range(60)]
    for length in range(14, 24):
        texts += [
            random_text(23, 100 + length),
            " ".join(random_text(23, 100 + length).split()[:length]),
        ]
    return list(zip(rng.sample(range(100, 10_000), len(texts)), texts, strict=True))


@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.jaccard_clusters])
def test_dedup_queries_match_sql_on_sample_corpus(spark, medium_dir, ask, query):
    assert_rows_equal(query(spark, medium_dir), ask(sql.statements()[query.__name__]))


@pytest.mark.parametrize(
    ("keep", "best", "fan_in"), [("smallest", min, 2), ("largest", max, 3)]
)
def test_tree_merge_groups_duplicates_across_levels(spark, keep, best, fan_in):
    rows = EDGE_CASE_ROWS + [
        (n, "Hot" if n % 3 else f"text {n % 40}") for n in range(-150, 0)
    ]
    groups = exact.copy_groups(documents(spark, rows, 7), keep, fan_in).drop("text_key")
    assert_rows_equal(groups, expected_duplicate_groups(rows, best))


def test_tree_merge_separates_texts_with_colliding_digests(spark):
    # Simulate a hash collision: the same digest with different lengths and secondary hashes.
    rows = [(bytes(32) + bytes([n % 2]) * 16, n, n) for n in range(16)]
    records = make_df(
        spark, "fingerprint binary, doc_id long, row long", rows
    ).repartition(8)
    groups = exact.find_duplicates_by_tree_merge(records, fan_in=2).select(
        "keep_id", "group_size"
    )
    assert_rows_equal(groups, [(0, 8), (1, 8)])
    assert physical_plan(groups).count("FlatMapGroupsInArrow") == 3


@pytest.mark.parametrize("max_broadcast_keys", [0, 1000])
def test_drop_exact_duplicates_keeps_one_full_row_per_text(
    spark, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    docs = documents(spark, EDGE_CASE_ROWS)
    deduped_df = exact.drop_exact_duplicates(docs, "largest")
    dropped_rows = {
        (1, None),
        (4, "One"),
        (None, "One"),
        (-(2**63), "the lowest and the highest id"),
    }
    dropped_rows.add((None, "a text without an id"))
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), set(EDGE_CASE_ROWS) - dropped_rows
    )


@pytest.mark.parametrize(
    ("n_words", "percent", "block_rows"), [(4, 85, 8), (5, 80, 1024), (1, 50, 3)]
)
def test_similarity_join_matches_brute_force(spark, n_words, percent, block_rows):
    blank_rows_with_reused_ids = [(9, ""), (9, None), (None, " ")]
    rows = EDGE_CASE_ROWS + blank_rows_with_reused_ids + make_near_duplicate_texts()
    components_df = jaccard.jaccard_components(
        documents(spark, rows), n_words, percent / 100, block_rows
    )
    assert_rows_equal(
        components_df.drop("text_key", "cluster"),
        expected_components(rows, n_words, percent),
    )


def test_dense_cluster_is_connected_without_comparing_all_block_pairs(
    spark, monkeypatch
):
    cluster_rows = [
        (20_000 + n, f"{random_text(60, 7)} variant{n}") for n in range(400)
    ]
    rows = EDGE_CASE_ROWS + make_near_duplicate_texts() + cluster_rows
    tile_row_counts = []
    original_multiply = BlockedProduct._multiply

    def multiply_spy(similarity_join: BlockedProduct, tiles):
        tile_row_counts.append(tiles.where("n_shingles = 58").count())
        return original_multiply(similarity_join, tiles)

    monkeypatch.setattr(BlockedProduct, "_multiply", multiply_spy)
    components_df = jaccard.jaccard_components(
        documents(spark, rows), 4, 0.85, 8, count_links=False
    )
    expected = [row[:3] for row in expected_components(rows, 4, 85)]
    assert_rows_equal(components_df.drop("text_key", "cluster"), expected)
    assert len(cluster_rows) <= sum(tile_row_counts) <= 3 * len(cluster_rows)


def test_sparse_tile_link_counts_match_brute_force():
    rng = random.Random(1)
    shingle_sets = [
        {-1, *rng.sample(range(n // 2 * 9, n // 2 * 9 + 12), 10)} for n in range(300)
    ]
    columns = {"set_id": range(300), "n_copies": [2] * 300, "n_shingles": [11] * 300}
    columns |= {"left_block": [0] * 300, "shared": list(map(list, shingle_sets))}
    for one_sided in ([True] * 300, [False] * 300):
        tile = pa.table({**columns, "right_block": [1] * 300, "on_left": one_sided})
        assert link_tile(tile, Fraction(7, 10)).num_rows == 0
    for right_block, on_left in enumerate(
        ([True] * 300, [n % 2 == 0 for n in range(300)])
    ):
        tile = pa.table(
            {**columns, "right_block": [right_block] * 300, "on_left": on_left}
        )
        expected = defaultdict(int)
        for a, b in combinations(range(300), 2):
            is_candidate = all(on_left) or on_left[a] != on_left[b]
            if is_candidate and 10 * len(shingle_sets[a] & shingle_sets[b]) >= 7 * len(
                shingle_sets[a] | shingle_sets[b]
            ):
                expected[a], expected[b] = expected[a] + 2, expected[b] + 2
        links = link_tile(tile, Fraction(7, 10)).to_pylist()
        assert (
            expected and {link["set_id"]: link["n_links"] for link in links} == expected
        )


def test_drop_near_duplicates_keeps_smallest_id_and_all_blank_rows(spark):
    text = random_text(200, 3)
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, (21, text), (20, f"{text} more"), (None, f"And {text}")],
    )
    deduped_df = jaccard.drop_near_duplicates(docs)
    dropped_rows = {
        (5, "one"),
        (None, "One"),
        (2**63 - 1, "The lowest and the highest id"),
    }
    dropped_rows.add((None, "a text without an id"))
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        set(EDGE_CASE_ROWS) - dropped_rows | {(20, f"{text} more")},
    )


def test_exact_dedup_does_not_shuffle_text(spark, medium_dir):
    plan = physical_plan(queries.exact_duplicates(spark, medium_dir))
    assert not re.search(r"\btext#|SinglePartition", plan)


def test_exact_dedup_handles_invalid_utf8(spark):
    docs = spark.range(2).select(
        F.col("id").alias("doc_id"), F.unhex(F.lit("61ff")).alias("text")
    )
    assert_rows_equal(
        exact.copy_groups(docs).select("doc_id", "kept"), [(0, True), (1, False)]
    )


def test_empty_corpus_has_no_duplicates(spark):
    for operator in (exact.copy_groups, jaccard.jaccard_components):
        assert operator(documents(spark, [])).isEmpty()
