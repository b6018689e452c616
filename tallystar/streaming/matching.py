"""An interval join between a stream of invoice lines and a stream of invoices.

Spark's built-in stream-stream join requires watermarks. It would drop late-arriving files, delay
the last unmatched lines until newer rows arrive, and send all lines of an invoice to one task.
This job instead joins each micro-batch to the monthly partitions that overlap its time window.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import year_and_month
from tallystar.operators.grouping import union_with_label
from tallystar.operators.joins import (
    is_broadcastable_batch,
    lookup_join,
    broadcast_semi_join,
)
from tallystar.sources.schemas import SCHEMAS
from tallystar.sources.tables import Table, partition_by_columns
from tallystar.streaming.feed import StreamingPipeline

_LINE_COLUMNS = SCHEMAS["invoice_lines"].names
_INVOICE_COLUMNS = SCHEMAS["invoices"].names


def match_lines(
    lines: DataFrame, invoices: DataFrame, max_lead: timedelta, max_lag: timedelta
) -> DataFrame:
    """Join lines to their invoices and flag those within the time window as ``matched``.

    A line matches if it was loaded at most ``max_lead`` before or ``max_lag`` after its invoice.
    Only matched lines get the invoice's customer and date.
    """
    headers = invoices.withColumnRenamed("loaded_at", "invoice_at")
    in_window = F.col("loaded_at").between(
        F.col("invoice_at") - max_lead, F.col("invoice_at") + max_lag
    )
    return lookup_join(lines, headers, "invoice_id", "left").select(
        *_LINE_COLUMNS,
        in_window.eqNullSafe(True).alias("matched"),
        *(
            F.when(in_window, F.col(name)).alias(name)
            for name in ("customer_id", "invoice_date")
        ),
    )


def build_matching_pipeline(
    lines: DataFrame,
    invoices: DataFrame,
    folder: str,
    max_lead: timedelta = timedelta(hours=24),
    max_lag: timedelta = timedelta(hours=168),
) -> StreamingPipeline:
    """Build a pipeline that stores every line and retries unmatched ones as invoices arrive."""
    monthly_layout = year_and_month("loaded_at")
    invoices_table = Table(lines.sparkSession, f"{folder}/invoices", monthly_layout)
    lines_table = Table(
        lines.sparkSession,
        f"{folder}/lines",
        {**partition_by_columns("matched"), **monthly_layout},
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if lines_table.holds(batch_id):
            return
        new_invoices = batch_df.where(F.col("kind") == "invoice").select(
            *_INVOICE_COLUMNS
        )
        pending_lines = batch_df.where(F.col("kind") == "line").select(*_LINE_COLUMNS)
        retry_partitions = set()
        if lines_table.exists():
            retry_dates = _load_dates_in_window(
                new_invoices, max_lead, max_lag
            ).withColumn("matched", F.lit(False))
            retry_partitions = lines_table.partitions_of(retry_dates)
            pending_lines = pending_lines.unionByName(
                lines_table.read(retry_partitions).select(*_LINE_COLUMNS)
            )
        invoices_table.append(new_invoices, batch_id)
        candidates = invoices_table.read(
            invoices_table.partitions_of(
                _load_dates_in_window(pending_lines, max_lag, max_lead)
            )
        )
        if is_broadcastable_batch(pending_lines, candidates.count()):
            candidates = broadcast_semi_join(candidates, pending_lines, "invoice_id")
        lines_table.replace_partitions(
            match_lines(pending_lines, candidates, max_lead, max_lag),
            retry_partitions,
            batch_id,
        )

    combined_stream = union_with_label({"line": lines, "invoice": invoices}, "kind")
    return StreamingPipeline(
        combined_stream,
        folder,
        apply_batch,
        lines_table.read,
        growing=[invoices_table, lines_table],
    )


def _load_dates_in_window(
    df: DataFrame, before: timedelta, after: timedelta
) -> DataFrame:
    """Return the dates within the window around any row's load time, as ``loaded_at``."""
    start_date = F.to_date(F.col("loaded_at") - before)
    end_date = F.to_date(F.col("loaded_at") + after)
    date_ranges = df.select(
        start_date.alias("first"), end_date.alias("last")
    ).distinct()
    return date_ranges.select(F.explode(F.sequence("first", "last")).alias("loaded_at"))
