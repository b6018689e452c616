"""Entry points for the streaming jobs that read from a data directory.

Each job processes the files that have arrived since its last run with the same ``root``, then
stops and returns its output table. To run one continuously, call ``start`` on its pipeline instead.
"""

from pyspark.sql import DataFrame, SparkSession

from tallystar.sources.readers import (
    read_invoicing,
    read_mart,
    read_table,
    stream_table,
)
from tallystar.sources.scratch import resolve_workspace
from tallystar.streaming.dimensions import (
    build_customer_pipeline,
    build_product_pipeline,
)
from tallystar.streaming.facts import (
    build_daily_revenue_pipeline,
    build_fact_pipeline,
    build_mart_cube_pipeline,
)
from tallystar.streaming.leaderboard import build_leaderboard_pipeline
from tallystar.streaming.matching import build_matching_pipeline


def stream_fact_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load new invoice lines into the fact table, deduplicating identical purchases."""
    lines = stream_table(spark, data_dir, "invoice_lines")
    folder = resolve_workspace(spark, root, "live_fact")
    return build_fact_pipeline(
        lines, read_invoicing(spark, data_dir), folder
    ).catch_up()


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update revenue by invoice date and category, correcting past dates as late lines arrive."""
    lines = stream_table(spark, data_dir, "invoice_lines")
    folder = resolve_workspace(spark, root, "live_daily_revenue")
    return build_daily_revenue_pipeline(
        lines, read_invoicing(spark, data_dir), folder
    ).catch_up()


def stream_invoice_line_match(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Join the line and invoice streams, flagging lines with no invoice in the time window."""
    lines = stream_table(spark, data_dir, "invoice_lines")
    invoices = stream_table(spark, data_dir, "invoices")
    return build_matching_pipeline(
        lines, invoices, resolve_workspace(spark, root, "live_matches")
    ).catch_up()


def stream_customer_bands(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the customer dimension from new invoices, recomputing the buyers' age bands."""
    invoices = stream_table(spark, data_dir, "invoices")
    folder = resolve_workspace(spark, root, "live_customers")
    return build_customer_pipeline(
        invoices, read_table(spark, data_dir, "customers"), folder
    ).catch_up()


def stream_product_upserts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the product dimension from change events that may arrive out of order."""
    changes = stream_table(spark, data_dir, "product_changes")
    folder = resolve_workspace(spark, root, "live_products")
    return build_product_pipeline(
        changes, read_table(spark, data_dir, "products"), folder
    ).catch_up()


def stream_weekly_top_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the weekly leaderboard of the top three products by units sold, including ties."""
    lines = stream_table(spark, data_dir, "invoice_lines")
    folder = resolve_workspace(spark, root, "live_leaderboard")
    return build_leaderboard_pipeline(
        lines, read_table(spark, data_dir, "products"), folder
    ).catch_up()


def stream_mart_averages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the mart's average-sale cube for all years from new sales."""
    sales = stream_table(spark, data_dir, "mart_sales")
    folder = resolve_workspace(spark, root, "live_mart_cube")
    return build_mart_cube_pipeline(
        sales, read_mart(spark, data_dir), folder
    ).catch_up()
