"""Incremental batch loading of the sales fact table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.joins import (
    is_broadcastable_batch,
    lookup_join,
    null_safe_join,
    broadcast_semi_join,
)
from tallystar.sources.readers import Invoicing
from tallystar.sources.scratch import materialize, release
from tallystar.sources.tables import Table
from tallystar.sources.upserts import cached
from tallystar.warehouse import facts


def prune_sources_to_batch(
    sources: Invoicing, n_invoices: int | None = None
) -> Invoicing:
    """Filter the sources to the rows referenced by a small batch of invoice lines.

    Each batch then scans the large tables without shuffling them. If the batch is too large to
    broadcast, the sources are returned unchanged. Pass ``n_invoices`` to avoid a count per batch.
    """
    lines = sources.invoice_lines
    if not is_broadcastable_batch(
        lines, sources.invoices.count() if n_invoices is None else n_invoices
    ):
        return sources
    invoices = broadcast_semi_join(sources.invoices, lines, "invoice_id")
    return Invoicing(
        customers=broadcast_semi_join(sources.customers, invoices, "customer_id"),
        products=broadcast_semi_join(sources.products, lines, "product_id"),
        prices=broadcast_semi_join(sources.prices, lines, "price_id"),
        invoices=invoices,
        invoice_lines=lines,
    )


def add_new_sales(fact: Table, sources: Invoicing, batch: int) -> None:
    """Append the sales in ``sources`` that are not yet in the fact table, tagged with ``batch``.

    Deduplicating against the fact table catches duplicates however late they arrive. Only the
    batch's month partitions are read, and they are first filtered to the matching keys, which
    avoids shuffling stored rows when the batch is small.
    """
    if fact.holds(batch):
        return
    sales = facts.sales_fact(sources).withColumn("batch", F.lit(batch))
    if not fact.exists():
        fact.replace(sales, batch, clustered=True)
        return
    with cached(sales):
        duplicates = null_safe_join(
            fact.read(fact.partitions_of(sales)), sales, facts.FACT_KEY, "left_semi"
        )
        fact.append(
            null_safe_join(sales, duplicates, facts.FACT_KEY, "left_anti"), batch
        )


class IncrementalFact:
    """Incremental fact loader for lines and invoices that may arrive in different batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.fact = facts.fact_table(spark, f"{root}/fact_sales")
        self.invoices = Table(spark, f"{root}/arrived_invoices")
        self.waiting_lines = Table(spark, f"{root}/waiting_lines")

    def apply(self, arrivals: Invoicing, batch: int) -> "IncrementalFact":
        """Process a batch containing the master data and newly arrived invoices and lines.

        Batches must be applied in ascending order. Retrying a partially applied batch completes
        it. Pending lines are overwritten last because earlier steps need their previous state.
        """
        if self.waiting_lines.holds(batch):
            return self
        invoices = self.invoices.append(arrivals.invoices, batch).read()
        lines = arrivals.invoice_lines.where(F.isnotnull("invoice_id"))
        if self.waiting_lines.exists():
            lines = lines.unionByName(self.waiting_lines.read())
        batch_sources = prune_sources_to_batch(
            replace(arrivals, invoices=invoices, invoice_lines=lines)
        )
        add_new_sales(self.fact, batch_sources, batch)
        self._keep_waiting(lines, batch_sources.invoices, batch)
        return self

    def _keep_waiting(self, lines: DataFrame, invoices: DataFrame, batch: int) -> None:
        """Store lines with no matching invoice yet. If there are few, only IDs are shuffled."""
        invoice_ids = lines.select("invoice_id").distinct()
        # Spark would push an anti join below the distinct and shuffle one ID per line.
        joined = invoice_ids.join(
            invoices.withColumn("known", F.lit(True)), "invoice_id", "left"
        )
        unmatched_ids = materialize(
            joined.where(F.isnull("known")).select("invoice_id")
        )
        self.waiting_lines.replace(
            lookup_join(lines, unmatched_ids, "invoice_id", "left_semi"), batch
        )
        release(unmatched_ids)
