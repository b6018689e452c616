"""Jobs that build or update individual warehouse tables from a data directory.

Each job writes its tables under ``root`` and returns rows read back from storage. Jobs with a
``cutoff`` run an initial load of the rows loaded before it, then process the rest incrementally.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallystar.functions.ages import AGE_BANDS
from tallystar.session import run_concurrently
from tallystar.sources.arrivals import process_invoicing_batches
from tallystar.sources.readers import (
    DEFAULT_CUTOFF,
    Invoicing,
    loaded_between,
    read_invoicing,
    read_table,
    read_tables,
)
from tallystar.sources.scratch import resolve_workspace
from tallystar.sources.tables import overwrite_table
from tallystar.sources.upserts import KeyedTable
from tallystar.warehouse import dimensions, facts, history, merges, places, summary
from tallystar.warehouse.incremental import IncrementalFact
from tallystar.warehouse.star import load_star

DEFAULT_BATCH_CUTOFFS = (DEFAULT_CUTOFF, datetime(2011, 10, 1))


def dim_customer(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the customer dimension: each buyer's sex and age band as of their latest invoice."""
    customers, invoices = read_tables(spark, data_dir, "customers", "invoices")
    return overwrite_table(
        dimensions.customer_dimension(customers, invoices), root, "dim_customer"
    )


def dim_product(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the product dimension, parsing name, category and subcategory from the designation."""
    products = read_table(spark, data_dir, "products")
    return overwrite_table(dimensions.product_dimension(products), root, "dim_product")


def dim_location(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the location dimension, parsing postal code, city and country from customer addresses."""
    customers = read_table(spark, data_dir, "customers")
    return overwrite_table(
        dimensions.location_dimension(customers), root, "dim_location"
    )


def dim_date(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the date dimension, covering every day from the first to the last invoice date."""
    invoices = read_table(spark, data_dir, "invoices")
    return overwrite_table(dimensions.date_dimension(invoices), root, "dim_date")


def fact_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the deduplicated sales fact table with dimension keys, net amount and buyer age."""
    sales = facts.sales_fact(read_invoicing(spark, data_dir))
    table = facts.fact_table(spark, resolve_workspace(spark, root, "fact_sales"))
    return table.replace(sales, clustered=True).read()


def fact_sales_all_lines(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the fact table at invoice line grain, preserving legitimate repeat purchases."""
    lines = facts.line_grain_fact(read_invoicing(spark, data_dir))
    table = facts.fact_table(
        spark, resolve_workspace(spark, root, "fact_sales_all_lines")
    )
    return table.replace(lines, clustered=True).read()


def fact_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoffs: Sequence[datetime] = DEFAULT_BATCH_CUTOFFS,
) -> DataFrame:
    """Load the fact table incrementally and return each row with the batch that inserted it."""
    workspace = resolve_workspace(spark, root, "incremental_fact")
    loader = IncrementalFact(spark, workspace)
    process_invoicing_batches(spark, data_dir, workspace, cutoffs, loader.apply)
    return loader.fact.read()


def dim_customer_merge(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Merge new invoices into the customer dimension and report new buyers and age band changes."""
    customers, invoices = read_tables(spark, data_dir, "customers", "invoices")
    dimension = KeyedTable(spark, resolve_workspace(spark, root, "merged_customers"))
    initial = invoices.where(loaded_between(before=cutoff))
    incremental = invoices.where(loaded_between(since=cutoff))
    before = merges.merge_invoices(dimension, customers, initial).read()
    after = merges.merge_invoices(dimension, customers, incremental).read()
    return merges.detect_age_band_changes(before, after)


def dim_product_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the change log into the product dimension and report the action for each product."""
    products, changes = read_tables(spark, data_dir, "products", "product_changes")
    dimension = KeyedTable(spark, resolve_workspace(spark, root, "merged_products"))
    dimension.create(dimensions.product_dimension(products))
    return merges.merge_product_changes(dimension, changes)


def dim_product_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write every version of each product with its validity period (SCD Type 2)."""
    products, changes = read_tables(spark, data_dir, "products", "product_changes")
    return overwrite_table(
        history.product_history(products, changes), root, "dim_product_history"
    )


def monthly_summary_restatement(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Refresh the monthly summary and report which totals were restated by late-arriving rows."""
    workspace = resolve_workspace(spark, root, "monthly_summary")
    table = summary.summary_table(spark, workspace)
    snapshots = [table.read()] if table.exists() else []

    def process_batch(arrivals: Invoicing, batch: int) -> None:
        if batch == 0:
            snapshots.append(table.create(summary.summarise_months(arrivals)).read())
        elif not table.holds(batch):
            summary.recompute_affected_months(
                table, read_invoicing(spark, data_dir), arrivals, batch
            )

    process_invoicing_batches(spark, data_dir, workspace, [cutoff], process_batch)
    return summary.diff_summaries(snapshots[0], table.read())


def dim_place(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the place dimension, merging spelling variants, and the customer-to-place mapping."""
    locations = dimensions.location_dimension(read_table(spark, data_dir, "customers"))
    all_places, customer_places = places.place_dimension(locations)
    stored_places, _ = run_concurrently(
        spark,
        lambda: overwrite_table(all_places, root, "dim_place"),
        lambda: overwrite_table(customer_places, root, "customer_places"),
    )
    return stored_places
