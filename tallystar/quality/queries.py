"""Data quality jobs over a data directory. Jobs that persist results write them under ``root``."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.grouping import union_with_label
from tallystar.quality import (
    addresses,
    anomalies,
    areas,
    audits,
    hierarchies,
    integrity,
)
from tallystar.quality.repair import enforce_strict_hierarchy
from tallystar.session import run_concurrently
from tallystar.sources.readers import (
    DEFAULT_CUTOFF,
    INVOICING_TABLES,
    MART_TABLES,
    read_invoicing,
    read_table,
    read_tables,
)
from tallystar.sources.scratch import resolve_workspace
from tallystar.sources.tables import overwrite_table
from tallystar.warehouse.dimensions import location_dimension, product_dimension
from tallystar.warehouse.star import DerivedDimensions, DerivedStar, load_dimensions


def _load_warehouse_and_mart_tables(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    names = INVOICING_TABLES + MART_TABLES
    return dict(zip(names, read_tables(spark, data_dir, *names), strict=True))


def level_dependency_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover functional dependencies in each dimension, whether declared or not."""
    tables = load_dimensions(spark, data_dir).by_name()
    dependencies = {
        name: hierarchies.discover_functional_dependencies(df)
        for name, df in tables.items()
    }
    return union_with_label(dependencies, "dimension")


def hierarchy_repair(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write repaired product and location dimensions in which every value has a single parent."""
    customers, products = read_tables(spark, data_dir, "customers", "products")
    dimensions = {
        hierarchies.PRODUCT: product_dimension(products),
        hierarchies.LOCATION: location_dimension(customers),
    }

    def repair_dimension(hierarchy: hierarchies.Hierarchy) -> tuple[str, DataFrame]:
        repaired_df = enforce_strict_hierarchy(
            dimensions[hierarchy], hierarchy.levels[1:]
        )
        stored_df = overwrite_table(
            repaired_df, root, f"{hierarchy.dimension}_repaired"
        )
        output_columns = ("id", "low_value", "middle_value", "top_value", "changed")
        return hierarchy.dimension, stored_df.toDF(*output_columns)

    results = run_concurrently(
        spark, *(partial(repair_dimension, hierarchy) for hierarchy in dimensions)
    )
    return union_with_label(dict(results), "dimension")


def address_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each customer's correct postal code, city and country from the valid addresses."""
    return addresses.repair_addresses(read_table(spark, data_dir, "customers"))


def postal_city_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overlapping postal codes and cities into the smallest areas that contain both."""
    return areas.cluster_postal_city_pairs(
        location_dimension(read_table(spark, data_dir, "customers"))
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the dimensions, the invoice lines and both fact tables."""
    sources = read_invoicing(spark, data_dir)
    return integrity.find_grain_violations(
        {
            **DerivedStar(sources).tables(),
            "invoice_lines": sources.invoice_lines,
            "mart_sales": read_table(spark, data_dir, "mart_sales"),
        }
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null and unmatched foreign keys whose rows an inner join would drop."""
    return integrity.find_orphan_keys(_load_warehouse_and_mart_tables(spark, data_dir))


def fact_line_reconciliation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reconcile invoice lines by year and quarantine those dropped from the fact table."""
    outcomes, dropped = integrity.reconcile_lines(read_invoicing(spark, data_dir))
    overwrite_table(dropped, root, "dropped_lines")
    return outcomes


def stale_dimension_loss(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Measure the sales a fact table refresh would drop using dimensions as of ``cutoff``."""
    sources = read_invoicing(spark, data_dir)
    snapshot = sources.loaded(before=cutoff)
    stale_dims = DerivedDimensions(
        snapshot.customers, snapshot.products, snapshot.invoices
    )
    return integrity.measure_stale_dimension_loss(
        DerivedStar(sources).sales, stale_dims
    )


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoices entered under different invoice ids."""
    return audits.find_duplicate_invoices(
        *read_tables(spark, data_dir, "invoices", "invoice_lines")
    )


def price_in_force_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines not billed at their product's effective price on the invoice date."""
    tables = read_tables(spark, data_dir, "prices", "invoices", "invoice_lines")
    return audits.find_mispriced_lines(*tables)


def price_outliers(spark: SparkSession, data_dir: str, factor: int = 20) -> DataFrame:
    """Find prices far above their product's typical price, with the revenue they inflated."""
    return anomalies.find_inflated_prices(read_invoicing(spark, data_dir), factor)


def unbacked_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who returned more units of a product than they had purchased to date."""
    return anomalies.find_excess_returns(read_invoicing(spark, data_dir))


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile invoice and line load delays to show how long monthly figures keep changing."""
    return anomalies.compute_load_delays(
        *read_tables(spark, data_dir, "invoices", "invoice_lines")
    )
