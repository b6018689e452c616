"""Tests that the cube's per-buyer rows are distributed across partitions, using synthetic data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.grouping import partial_cube
from tallystar.reports.rollups import sales_cube
from tallystar.warehouse import facts
from tallystar.warehouse.star import load_star
from tests.comparing import assert_matches_sql, assert_rows_equal, physical_plan
from tests.invented import make_df, write_sales_data
from tests.test_hot_keys import get_max_partition_size


def test_buyer_attribute_join_keeps_partitions_small(
    spark, tmp_path, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    monkeypatch.setattr(facts, "_MOST_LINES_PER_TASK", 50)
    data_dir = write_sales_data(
        tmp_path, [(n, 1, date(2010, 3, 1), 1, "2") for n in range(600)]
    )
    star = load_star(spark, data_dir)
    max_partition_sizes = []
    original_with_buyer = star.with_buyer

    def spy_with_buyer(df: DataFrame, *attributes: str) -> DataFrame:
        enriched_df = original_with_buyer(df, *attributes)
        max_partition_sizes.append(get_max_partition_size(enriched_df))
        return enriched_df

    monkeypatch.setattr(star, "with_buyer", spy_with_buyer)
    assert_matches_sql(sales_cube(star), data_dir, "sales_cube")
    assert max(max_partition_sizes) < 400


def test_partial_cube_adds_no_shuffle_and_distinguishes_nulls_from_subtotals(spark):
    df = make_df(
        spark,
        "buyer long, year int, n long",
        [(1, 2009, 2), (1, None, 3), (2, 2009, 4)],
    )
    cube_df = partial_cube(df.repartition(3, "buyer"), ["buyer"], {"year": 8}).agg(
        F.sum("n")
    )
    yearly_totals = [(1, 2009, 0, 2), (1, None, 0, 3), (2, 2009, 0, 4)]
    assert_rows_equal(cube_df, [*yearly_totals, (1, None, 8, 5), (2, None, 8, 4)])
    assert physical_plan(cube_df).count("Exchange") == 1
