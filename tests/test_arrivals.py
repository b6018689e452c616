"""Tests for incremental jobs on synthetic late-arriving files with old timestamps."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallystar.plans.queries import warehouse_refresh
from tallystar.sources.arrivals import SourceModifiedError
from tallystar.sources.queries import archive_invoices
from tallystar.sources.readers import table_path
from tallystar.sources.tables import Table
from tallystar.warehouse.queries import (
    fact_incremental_refresh,
    monthly_summary_restatement,
)
from tests.comparing import assert_rows_equal
from tests.invented import append_table_file, write_sales_data

DAY = date(2010, 3, 1)
NEWEST = datetime(2011, 11, 1)
OLD = datetime(2010, 3, 2)


@pytest.fixture
def folder(tmp_path) -> str:
    initial_tables = {
        "invoices": [(0, 1, DAY, NEWEST)],
        "invoice_lines": [(0, 1, 1, 0, NEWEST)],
    }
    return write_sales_data(
        tmp_path / "the shop", [(1, 1, DAY, 1, "5")], **initial_tables
    )


def write_late_arrivals(data_dir: str) -> None:
    append_table_file(
        data_dir, "invoices", [(1, 1, DAY, NEWEST), (2, 1, date(2010, 4, 1), OLD)]
    )
    append_table_file(
        data_dir, "invoice_lines", [(1, 1, 2, 0, NEWEST), (2, 1, 4, 0, OLD)]
    )


@pytest.mark.parametrize("after", [False, True])
def test_archive_ingests_late_file_exactly_once(
    spark, folder, root, despite_stops, after
):
    archive_invoices(spark, folder, root)
    write_late_arrivals(folder)
    despite_stops(lambda: archive_invoices(spark, folder, root), after)
    assert_rows_equal(
        archive_invoices(spark, folder, root).select("invoice_id"), [(0,), (1,), (2,)]
    )


def test_incremental_fact_refresh_ingests_late_file_exactly_once(
    spark, folder, root, despite_stops
):
    fact_incremental_refresh(spark, folder, root)
    write_late_arrivals(folder)
    despite_stops(lambda: fact_incremental_refresh(spark, folder, root), after=True)
    fact_df = fact_incremental_refresh(spark, folder, root)
    assert_rows_equal(fact_df.select("quantity", "batch"), [(1, 2), (2, 3), (4, 3)])


def test_warehouse_refresh_ingests_late_file_exactly_once(
    spark, folder, root, despite_stops
):
    warehouse_refresh(spark, folder, root)
    write_late_arrivals(folder)
    despite_stops(lambda: warehouse_refresh(spark, folder, root))
    fact_stats_df = warehouse_refresh(spark, folder, root).where(
        "table_name = 'fact_sales'"
    )
    expected = [("built", 1, 5), ("appended", 1, 5), ("refreshed", 3, 35)]
    assert_rows_equal(fact_stats_df.drop("table_name"), expected)


def test_summary_recomputes_only_months_affected_by_new_files(spark, folder, root):
    table = Table(spark, f"{root}/monthly_summary")
    monthly_summary_restatement(spark, folder, root)
    march_folders = table.folders()
    assert_rows_equal(
        monthly_summary_restatement(spark, folder, root).select("status"),
        [("unchanged",)],
    )
    assert table.folders() == march_folders

    append_table_file(folder, "invoices", [(2, 1, date(2010, 4, 1), OLD)])
    append_table_file(folder, "invoice_lines", [(2, 1, 4, 0, OLD)])
    summary_df = monthly_summary_restatement(spark, folder, root).select(
        "month", "revenue", "status"
    )
    assert_rows_equal(summary_df, [(3, 5, "unchanged"), (4, 20, "new")])
    assert set(march_folders) < set(table.folders())


def test_source_file_modified_in_place_raises(spark, folder, root):
    archive_invoices(spark, folder, root)
    (source_file,) = Path(table_path(folder, "invoices")).iterdir()
    pq.write_table(pq.read_table(source_file).take([0] * 500), source_file)
    with pytest.raises(SourceModifiedError):
        archive_invoices(spark, folder, root)
