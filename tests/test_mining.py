"""Tests for market basket analysis on a mix of regular and very large baskets."""

import random
from collections import Counter
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallystar.mining.affinity import pair_affinity
from tallystar.mining.baskets import Baskets
from tallystar.mining.itemsets import find_frequent_itemsets
from tallystar.mining.network import centrality
from tallystar.sources import files
from tallystar.sources.readers import read_table
from tallystar.sources.scratch import get_checkpoint_folder
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.invented import write_data_folder, make_df


def make_invoice_lines(baskets: list) -> list[tuple]:
    loaded_at = datetime(2010, 1, 1)
    return [
        (i, product, 1, 1, loaded_at)
        for i, basket in enumerate(baskets)
        for product in basket
    ]


@pytest.mark.parametrize("sizes", [(2, 2), (50, 200), (256, 750), (10_000, 10_000)])
def test_results_are_independent_of_basket_size_thresholds(spark, tmp_path, sizes):
    rng = random.Random(2)
    large_baskets = [rng.sample(range(700), size) for size in (600, 300, 120, 120)]
    small_baskets = [rng.sample(range(40), rng.randint(1, 6)) for _ in range(150)]
    data_dir = write_data_folder(
        tmp_path,
        invoice_lines=make_invoice_lines(
            [*large_baskets, *small_baskets, [900], [None, 1, 1]]
        ),
    )
    baskets = Baskets.of(read_table(spark, data_dir, "invoice_lines"), *sizes)
    assert_matches_sql(pair_affinity(baskets), data_dir, "product_pair_affinity")
    assert_matches_sql(centrality(baskets), data_dir, "product_copurchase_rank")


def test_baskets_with_billions_of_pairs_are_not_expanded(spark):
    basket_size = 100_000
    large_df = spark.range(2 * basket_size).select(
        (100 + F.col("id") % 2).alias("invoice_id"),
        F.floor(F.col("id") / 2).alias("product_id"),
    )
    small_df = make_df(
        spark, "invoice_id long, product_id long", [(1, 5), (1, 6), (1, basket_size)]
    )
    baskets = Baskets.of(large_df.union(small_df))
    assert_rows_equal(pair_affinity(baskets), [(5, 6, 3, 3, 3, 1.0, 1.0, 1.0)])
    degree_counts_df = centrality(baskets, iterations=1).groupBy("n_neighbours").count()
    assert_rows_equal(
        degree_counts_df, [(2, 1), (basket_size, 2), (basket_size - 1, basket_size - 2)]
    )


def test_many_large_baskets_are_not_expanded(spark):
    n_baskets, n_unique = 80, 5_000
    unique_items_df = spark.range(n_baskets * n_unique).select(
        F.floor(F.col("id") / n_unique).alias("invoice_id"),
        F.col("id").alias("product_id"),
    )
    shared_items_df = spark.range(n_baskets).select("id", F.explode(F.lit([-2, -1])))
    baskets = Baskets.of(unique_items_df.union(shared_items_df))
    assert baskets.ordinary.isEmpty()
    assert_rows_equal(
        pair_affinity(baskets), [(-2, -1, *[n_baskets] * 3, 1.0, 1.0, 1.0)]
    )
    degree_counts_df = centrality(baskets, iterations=1).groupBy("n_neighbours").count()
    assert_rows_equal(
        degree_counts_df,
        [(n_baskets * n_unique + 1, 2), (n_unique + 1, n_baskets * n_unique)],
    )


def test_checkpoint_count_does_not_grow_with_iterations(spark):
    baskets = Baskets.of(
        make_df(spark, "invoice_lines", make_invoice_lines([[1, 2], [2, 3]]))
    )

    def count_new_checkpoints(iterations: int) -> int:
        paths_before = files.glob_paths(spark, f"{get_checkpoint_folder(spark)}/*")
        centrality(baskets, iterations).collect()
        return len(files.glob_paths(spark, f"{get_checkpoint_folder(spark)}/*")) - len(
            paths_before
        )

    assert count_new_checkpoints(1) == count_new_checkpoints(4)


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(4)
    baskets = [sorted(rng.sample(range(5, 16), rng.randint(1, 7))) for _ in range(80)]
    baskets += [[1, 2, 9, 10, 11, 100]] * 5
    support_counts = Counter(
        itemset
        for basket in baskets
        for n in range(1, 8)
        for itemset in combinations(basket, n)
    )
    expected = [
        (",".join(map(str, itemset)), len(itemset), n, n / len(baskets))
        for itemset, n in support_counts.items()
        if n >= 5
    ]
    assert_rows_equal(
        find_frequent_itemsets(
            make_df(spark, "invoice_lines", make_invoice_lines(baskets) * 2)
        ),
        expected,
    )
