"""Tests that jobs avoid unnecessary shuffles of their largest tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallystar.catalog import all_queries
from tallystar.operators import joins
from tests.comparing import assert_matches_sql, physical_plan


@pytest.fixture
def writes_of(spark, medium_dir, configure, monkeypatch):
    """Run a job with a low broadcast threshold and return the physical plans of writes to a named folder."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "30k"})
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    original_parquet = DataFrameWriter.parquet
    plans_by_path = {}

    def spy_parquet(writer: DataFrameWriter, path: str, **options) -> None:
        plans_by_path[path] = physical_plan(writer._df)
        original_parquet(writer, path, **options)

    def capture_write_plans(query: str, folder_name: str) -> list[str]:
        all_queries()[query](spark, medium_dir)
        return [
            plan
            for path, plan in plans_by_path.items()
            if folder_name in path.split("/")
        ]

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return capture_write_plans


@pytest.mark.parametrize(
    "query",
    [
        "warehouse_refresh",
    ],
)
def test_fact_write_shuffles_once_after_joins(writes_of, query):
    post_join_plans = [
        plan[: plan.index("Join")] for plan in writes_of(query, "fact_sales")
    ]
    assert [len(re.findall("Exchange", plan)) for plan in post_join_plans] == [1, 1]


def test_large_product_table_does_not_shuffle_lines_by_product(
    writes_of, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 0)
    plans = writes_of("warehouse_refresh", "fact_sales")
    assert ["hashpartitioning(~product_id" in plan for plan in plans] == [False, False]


def test_fact_excludes_lines_unmatched_in_large_product_table(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 0)
    assert_matches_sql(
        all_queries()["fact_sales"](spark, odd_dir), odd_dir, "fact_sales"
    )


def test_pagerank_does_not_shuffle_baskets_per_iteration(writes_of):
    plans = writes_of("product_copurchase_rank", "rows")
    iteration_plans = [plan for plan in plans if "sum(pot" in plan]
    assert len(iteration_plans) == 10
    assert not any(
        re.search(r"hashpartitioning\(~?invoice_id", plan) for plan in iteration_plans
    )


def test_pending_lines_are_found_without_shuffle(writes_of):
    plans = writes_of("fact_incremental_refresh", "waiting_lines")
    assert ["hashpartitioning" in plan for plan in plans] == [False] * 3


def test_line_fact_scans_lines_once_and_shuffles_once_after_joins(writes_of):
    (plan,) = writes_of("fact_sales_all_lines", "fact_sales_all_lines")
    assert plan.count("invoice_lines.parquet") == 1
    assert plan[: plan.index("Join")].count("Exchange") == 1
