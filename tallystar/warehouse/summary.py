"""Sales summary table by month and category, restated for late-arriving data."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import in_months, year_and_month
from tallystar.operators.joins import (
    is_broadcastable_batch,
    null_safe_join,
    broadcast_semi_join,
)
from tallystar.sources.readers import Invoicing
from tallystar.sources.scratch import materialize
from tallystar.sources.tables import Table, partition_by_columns
from tallystar.warehouse.star import DerivedStar

_SUMMARY_KEY = ("year", "month", "category")


def summarise_months(sources: Invoicing) -> DataFrame:
    """Aggregate sales count and revenue by month and category."""
    totals = DerivedStar(sources).category_totals("year", "month")
    return totals.select(*_SUMMARY_KEY, "n_sales", "revenue")


def summary_table(spark: SparkSession, path: str) -> Table:
    """Return the summary table, partitioned by year and month."""
    return Table(spark, path, partition_by_columns("year", "month"))


def filter_sources_by_months(
    sources: Invoicing, months: Collection[tuple[int, int]]
) -> Invoicing:
    """Filter invoices to ``months``, and filter lines to match if the result is broadcastable."""
    invoices = sources.invoices.where(in_months("invoice_date", months))
    lines = sources.invoice_lines
    if is_broadcastable_batch(invoices, lines.count()):
        lines = broadcast_semi_join(lines, invoices, "invoice_id")
    return replace(sources, invoices=invoices, invoice_lines=lines)


def recompute_affected_months(
    summary: Table, sources: Invoicing, arrivals: Invoicing, batch: int | None = None
) -> Table:
    """Recompute the months affected by ``arrivals`` from ``sources``, which must include the new rows.

    Adding the new rows to the stored totals would double-count late-arriving duplicates.
    """
    amended_ids = arrivals.invoice_lines.select("invoice_id").distinct()
    affected_invoices = sources.invoices.join(amended_ids, "invoice_id").unionByName(
        arrivals.invoices
    )
    month_columns = year_and_month("invoice_date")
    months = materialize(
        affected_invoices.withColumns(month_columns)
        .select(*month_columns)
        .dropna()
        .distinct()
    )
    totals = summarise_months(filter_sources_by_months(sources, months.collect()))
    return summary.replace_partitions(totals, summary.partitions_of(months), batch)


def diff_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each row of ``after`` with its previous totals and a change ``status``."""
    previous = before.withColumnsRenamed(
        {"n_sales": "previous_n_sales", "revenue": "previous_revenue"}
    )
    is_unchanged = F.equal_null("n_sales", "previous_n_sales") & F.equal_null(
        "revenue", "previous_revenue"
    )
    status = (
        F.when(F.isnull("previous_n_sales"), "new")
        .when(is_unchanged, "unchanged")
        .otherwise("restated")
    )
    return null_safe_join(after, previous, _SUMMARY_KEY, "left").withColumn(
        "status", status
    )
