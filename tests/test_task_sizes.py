"""Tests that task count scales with input size, even with few shuffle partitions. Data is synthetic."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame

from tallystar.catalog import all_queries
from tallystar.operators import joins
from tallystar.sources.readers import read_invoicing
from tallystar.warehouse import facts
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.invented import write_sales_data
from tests.test_hot_keys import get_max_partition_size

N_SALES = 1_200
LINES_PER_TASK = 100


@pytest.fixture
def busy_shop(tmp_path) -> str:
    days = [date(2008, 1, 1) + timedelta(n) for n in range(N_SALES)]
    return write_sales_data(
        tmp_path, [(n % 400, n % 7, day, 1, "2") for n, day in enumerate(days)]
    )


@pytest.fixture
def shrink_tasks(configure, monkeypatch):
    """Return a function that simulates large inputs: no broadcasts, few partitions, small tasks."""

    def apply_limits(lines_per_task: int = LINES_PER_TASK) -> None:
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        configure({"spark.sql.shuffle.partitions": "2"})
        monkeypatch.setattr(facts, "_MOST_LINES_PER_TASK", lines_per_task)
        monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 0)

    return apply_limits


@pytest.mark.parametrize(
    "query",
    [
        "monthly_summary_restatement",
        "approx_buyers_rollup",
        "category_demand_forecast",
        "category_month_crosstab",
        "monthly_revenue_growth",
        "sales_cube",
    ],
)
def test_deduplication_keeps_partitions_small(
    spark, busy_shop, shrink_tasks, monkeypatch, query
):
    expected = collect_rows(all_queries()[query](spark, busy_shop))
    original_sales, partition_sizes = facts.sales, []

    def sales_spy(billed: DataFrame, dedupe: bool) -> DataFrame:
        sales_df = original_sales(billed, dedupe)
        if not partition_sizes:
            partition_sizes.append(get_max_partition_size(sales_df))
        return sales_df

    shrink_tasks()
    monkeypatch.setattr(facts, "sales", sales_spy)
    assert_rows_equal(all_queries()[query](spark, busy_shop), expected)
    assert partition_sizes[0] < 2 * LINES_PER_TASK


@pytest.mark.parametrize("query", ["monthly_summary_restatement", "sales_cube"])
def test_small_partitions_preserve_results_on_dirty_data(
    spark, odd_dir, shrink_tasks, query
):
    shrink_tasks(spark.read.parquet(f"{odd_dir}/invoice_lines.parquet").count() // 8)
    assert_matches_sql(all_queries()[query](spark, odd_dir), odd_dir, query)


@pytest.fixture
def largest_join(spark, configure, shrink_tasks, monkeypatch):
    """Return a function that measures the maximum rows per partition in a query's joins on a key.

    It configures enough shuffle partitions for all rows and checks the result against plain joins.
    """

    def measure_joins(query: str, data_dir: str, join_key: str) -> int:
        expected = collect_rows(all_queries()[query](spark, data_dir))
        original_join, partition_sizes = joins._join, []

        def join_spy(left: DataFrame, right: DataFrame, keys, *args) -> DataFrame:
            joined_df = original_join(left, right, keys, *args)
            if join_key in keys:
                partition_sizes.append(get_max_partition_size(joined_df))
            return joined_df

        shrink_tasks()
        configure({"spark.sql.shuffle.partitions": str(N_SALES // LINES_PER_TASK)})
        monkeypatch.setattr(joins, "_join", join_spy)
        assert expected
        assert_rows_equal(all_queries()[query](spark, data_dir), expected)
        return max(partition_sizes)

    return measure_joins


def make_daily_sales(n_customers: int = 400, n_products: int = N_SALES) -> list[tuple]:
    days = [date(2008, 1, 1) + timedelta(n) for n in range(N_SALES)]
    return [
        (n % n_customers, n % n_products, day, 1, "2") for n, day in enumerate(days)
    ]


def test_hot_price_key_is_split_even_with_enough_partitions(tmp_path, largest_join):
    same_price_lines = [(n, n, 1, 0, None) for n in range(N_SALES)]
    data_dir = write_sales_data(
        tmp_path, make_daily_sales(), invoice_lines=same_price_lines
    )
    assert (
        largest_join("approx_buyers_rollup", data_dir, "price_id") < 3 * LINES_PER_TASK
    )


@pytest.mark.parametrize("n_invoices", [1, N_SALES])
def test_invoice_line_join_keeps_partitions_small(tmp_path, largest_join, n_invoices):
    lines = [(n % n_invoices, n, 1, n, None) for n in range(N_SALES)]
    data_dir = write_sales_data(tmp_path, make_daily_sales(), invoice_lines=lines)
    assert (
        largest_join("category_demand_forecast", data_dir, "invoice_id")
        < 3 * LINES_PER_TASK
    )


@pytest.mark.parametrize("n_customers", [1, N_SALES])
def test_invoice_customer_join_keeps_partitions_small(
    tmp_path, largest_join, n_customers
):
    data_dir = write_sales_data(tmp_path, make_daily_sales(n_customers))
    assert (
        largest_join("category_month_crosstab", data_dir, "customer_id")
        < 3 * LINES_PER_TASK
    )


@pytest.mark.parametrize("with_age", [False, True])
def test_skew_joins_match_plain_joins_on_null_and_duplicate_keys(
    spark, odd_dir, shrink_tasks, with_age
):
    sources = read_invoicing(spark, odd_dir)
    duplicated = replace(
        sources, **{name: df.union(df) for name, df in vars(sources).items()}
    )
    expected = collect_rows(facts.billed_lines(duplicated, with_age, ["category"]))
    shrink_tasks(1)
    assert expected
    assert_rows_equal(
        facts.billed_lines(duplicated, with_age, ["category"], n_tasks=12), expected
    )


def test_product_key_exceeding_task_size_is_split_regardless_of_share(
    tmp_path, largest_join, monkeypatch
):
    # Keep each product below the hot-key share threshold, as happens with many hundreds of tasks.
    monkeypatch.setattr(joins, "_HOT_SHARE", 0.5)
    data_dir = write_sales_data(tmp_path, make_daily_sales(n_products=3))
    assert (
        largest_join("monthly_revenue_growth", data_dir, "product_id")
        < 3 * LINES_PER_TASK
    )
