"""End-to-end job tests covering stored output, failure recovery and reruns."""

import re
from datetime import date, datetime

import pytest
from tallystar.plans import queries
from tallystar.reports import customers, products
from tallystar.sources.tables import Table
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.invented import append_table_file, write_sales_data

DAY = date(2010, 3, 1)


def test_refresh_resumes_after_failure_between_table_writes(
    spark, odd_dir, root, despite_stops
):
    stages = despite_stops(
        lambda: queries.warehouse_refresh(spark, odd_dir, root), after=True
    )
    assert_matches_sql(stages, odd_dir, "warehouse_refresh")


def test_refresh_continues_from_previous_run(spark, tmp_path, root):
    data_dir = write_sales_data(tmp_path, [(1, 1, DAY, 2, "5")])
    for month in (8, 9):
        append_table_file(
            data_dir, "invoice_lines", [(0, 1, month, 0, datetime(2011, month, 1))]
        )
        stats = queries.warehouse_refresh(spark, data_dir, root).where(
            "table_name = 'fact_sales'"
        )
    expected = [("built", 2, 50), ("appended", 2, 50), ("refreshed", 3, 95)]
    assert_rows_equal(stats.drop("table_name"), expected)
