"""Tests for streaming jobs with out-of-order data, multiple micro-batches, failures and restarts."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from tallystar.sources.readers import read_table, stream_table
from tallystar.streaming import queries
from tallystar.streaming.dimensions import build_product_pipeline
from tallystar.streaming.leaderboard import build_leaderboard_pipeline
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.invented import (
    write_data_folder,
    append_table_file,
    generate_edge_case_tables,
)

NOON = datetime(2010, 1, 31, 12)
STREAMED_TABLES = {
    "stream_fact_sales": ["invoice_lines"],
    "stream_daily_revenue": ["invoice_lines"],
    "stream_invoice_line_match": ["invoice_lines", "invoices"],
    "stream_customer_bands": ["invoices"],
    "stream_product_upserts": ["product_changes"],
    "stream_weekly_top_products": ["invoice_lines"],
    "stream_mart_averages": ["mart_sales"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_batch_boundaries_and_restarts_do_not_affect_result(
    spark, tmp_path, root, despite_stops, name
):
    tables = generate_edge_case_tables()
    initial, *remaining = (
        {t: tables[t][part::3] for t in STREAMED_TABLES[name]} for part in range(3)
    )
    data_dir = write_data_folder(tmp_path, **{**tables, **initial})

    def run_stream():
        return getattr(queries, name)(spark, data_dir, root)

    run_stream()
    for batch, fail_after_commit in zip(remaining, (True, False), strict=True):
        for table, rows in batch.items():
            append_table_file(data_dir, table, rows)
        despite_stops(run_stream, fail_after_commit)
    assert_matches_sql(run_stream(), data_dir, name)


def test_sales_return_promotes_product_from_outside_top_k(spark, tmp_path, root):
    products = [(product, f"p{product}") for product in (1, 2)]
    lines = [(1, 1, 5, 1, NOON), (1, 2, 3, 1, NOON)]
    data_dir = write_data_folder(tmp_path, products=products, invoice_lines=lines)
    stream = stream_table(spark, data_dir, "invoice_lines")
    pipeline = build_leaderboard_pipeline(
        stream, read_table(spark, data_dir, "products"), root, k=1
    )
    query = replace(pipeline, max_folders=1).start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_rows_equal(pipeline.read(), [(2010, 5, 1, "p1", 5, 1)])
        append_table_file(data_dir, "invoice_lines", [(2, 1, -4, 1, NOON)])
        query.processAllAvailable()
        assert_rows_equal(pipeline.read(), [(2010, 5, 2, "p2", 3, 1)])
    finally:
        query.stop()
    assert [len(table.folders()) for table in pipeline.growing] == [1]


def test_out_of_order_update_does_not_undo_delete(spark, tmp_path, root):
    products = [(1, "a.b"), (2, "c.d")]
    deletion = [(1, 1, "D", None, NOON)]
    data_dir = write_data_folder(tmp_path, products=products, product_changes=deletion)
    append_table_file(
        data_dir, "product_changes", [(2, 1, "U", "x.y", NOON - timedelta(1))]
    )
    changes = stream_table(spark, data_dir, "product_changes", files_per_batch=1)
    pipeline = build_product_pipeline(
        changes, read_table(spark, data_dir, "products"), root
    )
    assert_rows_equal(pipeline.catch_up(), [(2, "c", "d", None, None)])


def test_pending_line_matches_invoice_arriving_next_month(spark, tmp_path, root):
    data_dir = write_data_folder(tmp_path, invoice_lines=[(1, 1, 1, 1, NOON)])
    columns = ["matched", "customer_id"]
    assert_rows_equal(
        queries.stream_invoice_line_match(spark, data_dir, root)[columns],
        [(False, None)],
    )
    append_table_file(data_dir, "invoices", [(1, 9, None, NOON + timedelta(hours=24))])
    assert_rows_equal(
        queries.stream_invoice_line_match(spark, data_dir, root)[columns], [(True, 9)]
    )
