"""Tests that candidate pruning saves work without changing recommendations, on synthetic data."""

import random

from pyspark.sql import functions as F

from tallystar.models import recommendations
from tallystar.models.recommendations import recommend
from tests.comparing import assert_rows_equal, collect_rows
from tests.invented import make_df


def test_weak_associations_of_best_seller_are_not_expanded_per_buyer(
    spark, monkeypatch
):
    n_buyers = 500
    n_copurchased = 5_000
    i = F.col("id")
    best_seller_lines = spark.range(3 * n_copurchased).select(
        i, i % n_buyers, F.explode(F.array(F.lit(0), 1 + i % n_copurchased))
    )
    single_item_lines = spark.range(1, 400_000).select(
        -i, F.lit(-1), -1 - F.floor(F.sqrt(i) / 10)
    )
    lines = best_seller_lines.union(single_item_lines).toDF(
        "invoice_id", "customer_id", "product_id"
    )
    row_counts = []

    def record_row_count(step):
        def wrapper(*args):
            df = step(*args)
            row_counts.append(df.count())
            return df

        return wrapper

    for name in ("_pulls", "_first_sums", "_with_faint_pulls", "_all_terms"):
        monkeypatch.setattr(
            recommendations, name, record_row_count(getattr(recommendations, name))
        )
    assert recommend(lines).count() == 10 * (n_buyers + 1)
    n_associations, *term_counts = row_counts
    assert n_associations == 2 * n_copurchased
    assert sum(term_counts) < 50 * n_buyers


def test_recommendations_are_independent_of_pruning_thresholds(spark):
    rng = random.Random(5)
    baskets = [
        [popular, other]
        for popular in range(6)
        for other in rng.sample(range(10, 40), 12)
    ]
    baskets = [basket for basket in baskets for _ in range(rng.randint(3, 40))]
    baskets += [[100 + n % 500] for n in range(20_000)]
    rows = [
        (invoice, customer, product)
        for invoice, basket in enumerate(baskets)
        for customer in [rng.randrange(700)]
        for product in basket
    ]
    lines = make_df(spark, "invoice_id long, customer_id long, product_id long", rows)
    unpruned_rows = collect_rows(recommend(lines, k=2, faint_below=0.0, long_from=0))
    assert_rows_equal(
        recommend(lines, k=2, faint_below=0.08, long_from=40), unpruned_rows
    )
