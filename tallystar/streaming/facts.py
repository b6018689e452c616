"""Streaming pipelines for the fact table and running totals.

Joins run inside each micro-batch, where adaptive query execution can handle skewed keys. History
is kept in the output tables rather than in streaming state, which would grow without bound.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import year_and_month
from tallystar.functions.money import net_amount
from tallystar.operators.grouping import cube
from tallystar.reports import mart as mart_reports
from tallystar.sources.readers import Invoicing, Mart
from tallystar.sources.tables import Table, partition_by_columns
from tallystar.sources.upserts import upsert_totals, cached
from tallystar.streaming.feed import StreamingPipeline
from tallystar.warehouse.facts import FACT_COLUMNS, billed_lines, fact_table
from tallystar.warehouse.incremental import add_new_sales, prune_sources_to_batch


def _with_static_sources(
    static_sources: Invoicing, handler: Callable[[Invoicing, int], None]
) -> Callable[[DataFrame, int], None]:
    """Wrap ``handler`` to receive each cached batch of lines with the static rows it needs."""
    n_invoices = static_sources.invoices.count()

    def apply_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(lines):
            handler(
                prune_sources_to_batch(
                    replace(static_sources, invoice_lines=lines), n_invoices
                ),
                batch_id,
            )

    return apply_batch


def build_fact_pipeline(
    lines: DataFrame, static_sources: Invoicing, folder: str
) -> StreamingPipeline:
    """Build a pipeline that appends deduplicated sales from ``lines`` to the fact table."""
    fact = fact_table(lines.sparkSession, f"{folder}/fact_sales")
    apply_batch = _with_static_sources(static_sources, partial(add_new_sales, fact))
    return StreamingPipeline(
        lines, folder, apply_batch, lambda: fact.read().select(*FACT_COLUMNS), [fact]
    )


def build_daily_revenue_pipeline(
    lines: DataFrame, static_sources: Invoicing, folder: str, late_after_days: int = 7
) -> StreamingPipeline:
    """Build a pipeline that sums revenue and counts late lines by invoice date and category."""
    table = Table(
        lines.sparkSession, f"{folder}/daily_revenue", year_and_month("invoice_date")
    )
    is_late = F.datediff(F.to_date("loaded_at"), "sale_date") > late_after_days

    def upsert_daily_totals(sources: Invoicing, batch_id: int) -> None:
        deltas = (
            billed_lines(sources, of_product=["category"])
            .groupBy(F.col("sale_date").alias("invoice_date"), "category")
            .agg(
                F.count("*").alias("n_lines"),
                F.count_if(is_late).alias("n_late"),
                F.sum(net_amount()).alias("revenue"),
            )
        )
        upsert_totals(table, deltas, ["invoice_date", "category"], batch_id)

    return StreamingPipeline(
        lines,
        folder,
        _with_static_sources(static_sources, upsert_daily_totals),
        table.read,
    )


def build_mart_cube_pipeline(
    sales: DataFrame, static_sources: Mart, folder: str
) -> StreamingPipeline:
    """Build a pipeline for the mart's average-sale cube, stored as additive sums and counts."""
    table = Table(sales.sparkSession, f"{folder}/cube", partition_by_columns("year"))
    keys = [*mart_reports.CUBE_KEYS, "grouping_id"]

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = mart_reports.totals(
            replace(static_sources, sales=batch_df), *mart_reports.CUBE_KEYS
        )
        deltas = cube(batch_totals, mart_reports.CUBE_KEYS, mart_reports.MEASURES)
        upsert_totals(table, deltas, keys, batch_id)

    def read_averages() -> DataFrame:
        return mart_reports.with_average(table.read()).select(
            *keys, "n_sales", "avg_revenue"
        )

    return StreamingPipeline(sales, folder, apply_batch, read_averages)
