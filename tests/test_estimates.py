"""Tests for approximate aggregations against exact results."""

import bisect
import math
import statistics
from datetime import datetime

import pytest

from tallystar.reports import estimates, queries
from tallystar.sources.tables import Table
from tests.comparing import connect_duckdb, fetch_sql_rows
from tests.invented import make_df

AMOUNTS_SQL = """
    SELECT year, region, category, grouping(year, region, category), list(quantity * unit_price)
    FROM result
    WHERE quantity * unit_price IS NOT NULL
    GROUP BY ROLLUP (year, region, category)
"""
BUYERS_SQL = """
    SELECT
        category, year, quarter, month, grouping(category, year, quarter, month),
        count(*), count(DISTINCT customer_id)
    FROM (SELECT category, year, quarter(sale_date) AS quarter, month, customer_id FROM result)
    GROUP BY ROLLUP (category, year, quarter, month)
"""
LINE_COUNTS_SQL = """
    SELECT year(loaded_at) AS year, product_id, sum(count(*)) OVER (PARTITION BY year), count(*)
    FROM invoice_lines
    WHERE product_id IS NOT NULL
    GROUP BY year, product_id
"""


@pytest.fixture(params=["medium_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_buyer_estimates_are_within_five_percent(spark, folder):
    exact = {row[:-1]: row[-1] for row in fetch_sql_rows(folder, "sales", BUYERS_SQL)}
    estimated = {
        row[:-1]: row[-1]
        for row in queries.approx_buyers_rollup(spark, folder).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark, folder):
    amounts_by_group = {
        row[:4]: sorted(row[4])
        for row in fetch_sql_rows(folder, "described_sales", AMOUNTS_SQL)
    }
    rows = queries.approx_sale_quantiles(spark, folder).collect()
    assert len(rows) == len(amounts_by_group)
    for row in rows:
        amounts = amounts_by_group[row[:4]]
        assert row.n_sales == len(amounts)
        for percent in (50, 90, 99):
            value = row[f"p{percent}"]
            tolerance = 0.005 * len(amounts) + 1
            min_rank = bisect.bisect_left(amounts, value) + 1
            max_rank = bisect.bisect(amounts, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= len(amounts) * percent / 100
                <= max_rank + tolerance
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    counts = {1: 30_000, 2: 500, 3: 399, **dict.fromkeys(range(10, 69_111), 1)}
    lines = [
        (product, datetime(2010, 5, 1))
        for product, n in counts.items()
        for _ in range(n)
    ]
    lines_df = make_df(
        spark, "product_id long, loaded_at timestamp_ntz", lines
    ).repartition(3)
    result_df = estimates.heavy_products(lines_df)
    approx_counts = {
        (row.product_id, row.year_lines): row.approx_lines
        for row in result_df.collect()
    }
    assert approx_counts == pytest.approx(
        {(1, 100_000): 30_000, (2, 100_000): 500}, abs=100
    )


def test_finds_all_heavy_hitters_per_year(spark, folder):
    exact_counts = connect_duckdb(folder).execute(LINE_COUNTS_SQL).fetchall()
    rows = queries.approx_heavy_products(spark, folder).collect()
    approx_counts = {
        (row.year, row.product_id, row.year_lines): row.approx_lines for row in rows
    }
    assert len(approx_counts) == len(rows)
    for year, product, year_total, n_lines in exact_counts:
        if (estimate := approx_counts.pop((year, product, year_total), None)) is None:
            assert n_lines < 0.005 * year_total
        else:
            assert (
                n_lines >= 0.004 * year_total
                and abs(estimate - n_lines) <= 0.001 * year_total
            )
    assert not approx_counts


def test_sampled_averages_are_within_tolerance_and_exact_for_small_strata(
    spark, folder, root
):
    strata = {
        row[:3]: [float(amount) for amount in row[4]]
        for row in fetch_sql_rows(folder, "described_sales", AMOUNTS_SQL)
        if row[3] == 0
    }
    rows = queries.sampled_avg_sale(spark, folder, root).collect()
    assert len(rows) == len(strata)
    for row in rows:
        amounts = strata[row[:3]]
        sample_size = min(len(amounts), max(100, math.ceil(len(amounts) / 100)))
        assert (row.n_sales, row.n_sampled) == (len(amounts), sample_size)
        tolerance = (
            0
            if sample_size == len(amounts)
            else 4 * statistics.pstdev(amounts) / math.sqrt(sample_size)
        )
        assert row.approx_avg == pytest.approx(
            statistics.mean(amounts), rel=1e-9, abs=tolerance + 1e-9
        )
    weights = [
        row.weight for row in Table(spark, f"{root}/mart_sample").read().collect()
    ]
    assert sum(weights) == pytest.approx(sum(map(len, strata.values())))
