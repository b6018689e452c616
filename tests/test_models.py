"""Tests for model accuracy on held-out data and for target leakage."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystar.models import queries, segments
from tallystar.models.age_bands import predict_age_bands
from tallystar.models.recommendations import recommend
from tallystar.models.repurchase import fit_repurchase
from tallystar.models.subcategories import predict_subcategories
from tallystar.sources.readers import read_invoicing
from tallystar.sources.tables import Table
from tallystar.warehouse.star import DerivedStar
from tests.comparing import assert_rows_equal, collect_rows, fetch_sql_rows
from tests.invented import make_df, write_sales_data


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, medium_dir, root
):
    result_df = queries.customer_segments(spark, medium_dir, root)
    rows = result_df.collect()
    features = np.array(
        [
            (r.recency, np.log(r.frequency), np.log1p(max(float(r.monetary), 0)))
            for r in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(6))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(6)]
    )
    assert ((features - centroids[labels]) ** 2).sum() <= 0.27 * (features**2).sum()
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.95
    model_df = Table(spark, f"{root}/segment_model").read()
    assert_rows_equal(
        segments.assign_segments(result_df.drop("segment"), model_df), rows
    )


def test_identical_buyers_form_one_segment(spark, tmp_path):
    data_dir = write_sales_data(
        tmp_path, [(customer, 1, date(2010, 1, 1), -1, "3") for customer in range(4)]
    )
    assert_rows_equal(
        queries.customer_segments(spark, data_dir).select("segment"), [(0,)] * 4
    )


def _query_purchases(data_dir: str, operator: str) -> set[tuple]:
    sql = f"SELECT customer_id, product_id FROM result WHERE sale_date {operator} '2011-01-01'"
    return set(fetch_sql_rows(data_dir, "purchases", sql))


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    train = _query_purchases(medium_dir, "<")
    holdout = _query_purchases(medium_dir, ">=")
    buyer_counts = Counter(product for _, product in train)
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer in {customer for customer, _ in train}
        for product in islice(
            (p for p in best_sellers if (customer, p) not in train), 10
        )
    }
    recommendations_df = queries.product_recommendations(spark, medium_dir).select(
        "customer_id", "product_id"
    )
    recommended = set(collect_rows(recommendations_df))
    assert len(recommended) == len(baseline)
    assert len(recommended & holdout) > len(baseline & holdout)


def test_recommendations_are_stable_across_history_lengths(spark):
    def recommend_for_new_customer(history_length: int) -> list[tuple]:
        histories = [
            (c * 1000 + p // 5, c, p) for c in range(20) for p in range(history_length)
        ]
        schema = "invoice_id long, customer_id long, product_id long"
        recommendations_df = recommend(
            make_df(spark, schema, [*histories, (-1, -1, 502)]), k=4
        )
        return sorted(
            collect_rows(
                recommendations_df.where("customer_id = -1").select(
                    "product_id", "score"
                )
            )
        )

    short_history_scores = dict(recommend_for_new_customer(1000))
    long_history_scores = dict(recommend_for_new_customer(1001))
    assert list(short_history_scores) == [500, 501, 503, 504]
    assert long_history_scores == pytest.approx(short_history_scores, rel=0.01)


def test_rare_product_affinity_requires_two_cooccurrences(spark):
    popular_purchases = [(invoice, 1, 10 + invoice // 3) for invoice in range(300)]
    repeated_pair = [
        (invoice, 2, product) for invoice in (300, 301) for product in (1, 2)
    ]
    single_pair = [(302, 3, 3), (302, 3, 4)]
    new_customer_purchases = [(303, -1, 1), (304, -2, 3)]
    schema = "invoice_id long, customer_id long, product_id long"
    recommendations_df = recommend(
        make_df(
            spark,
            schema,
            popular_purchases + repeated_pair + single_pair + new_customer_purchases,
        ),
        k=1,
    )
    expected_count = 3 * 2 / 305
    affinity = (
        2 - 1 - expected_count - float(np.sqrt(2 * np.log(104) * expected_count))
    ) / (3 + 10)
    expected = [(-1, 1, 2, 2 / 308 + affinity), (-2, 1, 1, 3 / 308)]
    assert_rows_equal(recommendations_df.where("customer_id < 0"), expected)


def test_recommends_ten_unpurchased_products_or_all_remaining(spark, odd_dir):
    train = _query_purchases(odd_dir, "<")
    recommendations_by_customer = defaultdict(list)
    for row in (
        queries.product_recommendations(spark, odd_dir).orderBy("rank").collect()
    ):
        recommendations_by_customer[row.customer_id].append(row)
    for customer in {customer for customer, _ in train}:
        candidates = {
            product for _, product in train if (customer, product) not in train
        }
        rows = recommendations_by_customer[customer]
        assert [row.rank for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row.product_id for row in rows} & candidates) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_forecast_beats_constant_baseline(spark, medium_dir):
    rows = queries.category_demand_forecast(spark, medium_dir).collect()
    sql = "SELECT category, sale_date, coalesce(sum(quantity), 0) FROM result GROUP BY ALL"
    daily_units = {row[:2]: row[2] for row in fetch_sql_rows(medium_dir, "sales", sql)}
    start = date(2011, 10, 1)
    trailing_year_units = Counter()
    for (category, day), n in daily_units.items():
        if day < start:
            trailing_year_units[category] += n if day >= start - timedelta(365) else 0
    expected = [
        (category, day, daily_units.get((category, day), 0), total / 365)
        for category, total in trailing_year_units.items()
        for day in (start + timedelta(offset) for offset in range(92))
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert min(row.forecast_units for row in rows) >= 0
    forecast_error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    assert forecast_error <= 0.95 * sum(
        abs(row.baseline_units - row.actual_units) for row in rows
    )


def test_forecast_ignores_future_sales_and_handles_short_history(spark, tmp_path):
    history = [(1, 1, date(2011, 9, 29), 8, "1"), (1, 1, date(2011, 9, 30), -3, "1")]
    history_only_dir = write_sales_data(tmp_path / "quiet", history)
    with_future_dir = write_sales_data(
        tmp_path / "busy", [*history, (1, 1, date(2011, 10, 6), 90, "1")]
    )
    forecasts = [
        collect_rows(
            queries.category_demand_forecast(spark, data_dir).drop("actual_units")
        )
        for data_dir in (history_only_dir, with_future_dir)
    ]
    assert_rows_equal(*forecasts)
    assert len(forecasts[0]) == 92
    assert all(0 <= row[-1] < 20 for row in forecasts[0])


def test_repurchase_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, medium_dir
):
    rows = queries.repurchase_prediction(spark, medium_dir).collect()
    probabilities = np.array([row.probability for row in rows])
    labels = np.array([row.bought_again for row in rows])
    auc = (np.sign(probabilities[labels, None] - probabilities[~labels]).mean() + 1) / 2
    assert auc >= 0.8
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.15)


def test_future_invoices_do_not_leak_into_repurchase_model(spark, small_dir):
    sources = read_invoicing(spark, small_dir)
    cutoff = date(2011, 7, 1)
    full_data_model, pre_cutoff_model = (
        dict(fit_repurchase(sources.customers, invoices_df, cutoff, 184).collect())
        for invoices_df in (
            sources.invoices,
            sources.invoices.where(F.col("invoice_date") < cutoff),
        )
    )
    assert full_data_model == pytest.approx(pre_cutoff_model)


def test_subcategory_imputation_meets_accuracy_threshold_and_fills_only_nulls(
    spark, medium_dir, root
):
    rows = queries.subcategory_imputation(spark, medium_dir, root).collect()
    source_rows = fetch_sql_rows(
        medium_dir, "dim_product", "SELECT id, category, subcategory FROM result"
    )
    assert_rows_equal([row[:3] for row in rows], source_rows)
    labelled = [row for row in rows if row.subcategory is not None]
    assert (
        np.mean([row.predicted_subcategory == row.subcategory for row in labelled])
        >= 0.55
    )
    assert {row.predicted_subcategory for row in rows} <= {
        row.subcategory for row in labelled
    }
    imputed_df = Table(spark, f"{root}/dim_product_imputed").read()
    expected = [
        (r.id, r.subcategory or r.predicted_subcategory, r.subcategory is None)
        for r in rows
    ]
    assert_rows_equal(imputed_df.select("id", "subcategory", "imputed"), expected)


def test_own_label_does_not_leak_into_subcategory_prediction(spark):
    schema = "id long, name string, category string, subcategory string"
    products = [
        (1, "pan", "Kitchen", "Pans"),
        (2, None, None, None),
        (3, "kite", "Toys", "Kites"),
    ]
    cases = [
        (products[:2], {1: None, 2: "Pans"}),
        (products, {1: "Kites", 2: "Kites", 3: "Pans"}),
    ]
    for rows, expected in cases:
        predictions_df = predict_subcategories(make_df(spark, schema, rows))
        assert_rows_equal(
            predictions_df.select("id", "predicted_subcategory"), expected.items()
        )


def test_age_band_predictions_beat_majority_class_baseline(spark, medium_dir):
    rows = queries.age_band_imputation(spark, medium_dir).collect()
    buyers = fetch_sql_rows(
        medium_dir, "purchases", "SELECT DISTINCT customer_id FROM result"
    )
    assert_rows_equal([row[:1] for row in rows if row.predicted_band], buyers)
    labelled = [row for row in rows if row.known_band]
    n_majority = max(Counter(row.known_band for row in labelled).values())
    n_correct = sum(row.known_band == row.predicted_band for row in labelled)
    assert n_correct >= n_majority + 0.08 * len(labelled)


def test_own_birth_date_does_not_leak_into_age_band_prediction(spark, tmp_path):
    sales = [(1, product, date(2010, 1, 1), 1, "1") for product in range(60)]
    sources = read_invoicing(spark, write_sales_data(tmp_path, sales))
    predictions = []
    for birth_year in (1930, 1990):
        customers_df = sources.customers.withColumn(
            "birth_date", F.lit(date(birth_year, 1, 1))
        )
        star = DerivedStar(replace(sources, customers=customers_df))
        predictions.append(predict_age_bands(star, customers_df).first())
    assert predictions[0].known_band != predictions[1].known_band
    assert predictions[0].predicted_band == predictions[1].predicted_band


def test_regression_requires_distinct_discounts_and_r2_requires_distinct_quantities(
    spark, tmp_path
):
    cases = [(1, 2, 5), (1, 3, 5), (2, 4, 0), (2, 4, 10), (3, 1, 0), (3, 6, 10)]
    data_dir = write_sales_data(
        tmp_path,
        [(1, product, date(2010, 1, 1), units, "1") for product, units, _ in cases],
        products=[(1, "a.one discount"), (2, "b.one quantity"), (3, "c.rising")],
        prices=[
            (i, 1, discount, None, None) for i, (_, _, discount) in enumerate(cases)
        ],
    )
    expected = [
        ("one discount", 2, None, None, None),
        ("one quantity", 2, 0.0, 4.0, None),
        ("rising", 2, 0.5, 1.0, 1.0),
    ]
    assert_rows_equal(queries.discount_response(spark, data_dir), expected)
