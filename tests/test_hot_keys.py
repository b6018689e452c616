"""Data skew tests: sales for a hot product or customer key are spread across partitions. Data is synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.catalog import all_queries
from tallystar.warehouse import facts
from tests.invented import write_sales_data

N_SALES = 1_200


@pytest.fixture
def one_regular(tmp_path, configure, many_tasks) -> str:
    """Disable auto-broadcast joins and write a dataset where one customer buys one product every day."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return write_sales_data(
        tmp_path,
        [(1, 1, date(2008, 1, 1) + timedelta(n), 1, "2") for n in range(N_SALES)],
    )


def get_max_partition_size(df: DataFrame) -> int:
    partition_sizes_df = (
        df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    return max(row["count"] for row in partition_sizes_df.collect())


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
def test_hot_product_key_does_not_skew_category_join(
    spark, one_regular, monkeypatch, query
):
    def check_skew_and_abort(lines_df: DataFrame, dedupe: bool) -> None:
        assert "category" in lines_df.columns
        assert get_max_partition_size(lines_df) < N_SALES / 3
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(facts, "sales", check_skew_and_abort)
    with pytest.raises(InterruptedError):
        all_queries()[query](spark, one_regular)
