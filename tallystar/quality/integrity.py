"""Checks for duplicate keys, orphan foreign keys and sales silently dropped by inner joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.money import net_amount, zero_if_null
from tallystar.functions.text import composite_key
from tallystar.operators.grouping import (
    count_by,
    union_all,
    union_with_label,
    sum_columns,
)
from tallystar.operators.joins import lookup_join
from tallystar.operators.keys import repeated_keys
from tallystar.operators.series import replicate_rows
from tallystar.sources.readers import Invoicing
from tallystar.sources.scratch import materialize
from tallystar.warehouse import facts
from tallystar.warehouse.star import Dimensions

# The columns expected to uniquely identify a row in each table.
GRAINS = {
    "dim_customer": ("id",),
    "dim_date": ("id",),
    "invoice_lines": ("invoice_id", "product_id"),
    "fact_sales": ("customer_id", "product_id", "date_id"),
    "mart_sales": ("customer_id", "product_id", "time_id"),
}

# Each entry is (referencing table, foreign key column, referenced table).
FOREIGN_KEYS = (
    ("invoices", "customer_id", "customers"),
    ("invoice_lines", "invoice_id", "invoices"),
    ("invoice_lines", "product_id", "products"),
    ("invoice_lines", "price_id", "prices"),
    ("mart_sales", "customer_id", "mart_customers"),
    ("mart_sales", "product_id", "mart_products"),
    ("mart_sales", "time_id", "mart_time"),
)


def find_grain_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each duplicate ``GRAINS`` key value as a string, with its row count."""
    duplicates = {
        name: repeated_keys(tables[name], key).select(
            composite_key(*key).alias("key_value"), "n_rows"
        )
        for name, key in GRAINS.items()
    }
    return union_with_label(duplicates, "table_name")


def find_orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each null or unmatched ``FOREIGN_KEYS`` value, with its row count."""
    return union_all(
        count_by(tables[name], column)
        .join(tables[target], column, "left_anti")
        .select(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("missing_id"),
            "n_rows",
        )
        for name, column, target in FOREIGN_KEYS
    )


def _with_drop_reasons(sources: Invoicing) -> DataFrame:
    """Enrich each line with purchase attributes and its first drop ``reason``, if any."""

    def select_with_match_flag(table: DataFrame, flag: str, *columns: str) -> DataFrame:
        return table.select(*columns, F.lit(True).alias(flag))

    customers = select_with_match_flag(sources.customers, "has_customer", "customer_id")
    products = select_with_match_flag(sources.products, "has_product", "product_id")
    prices = select_with_match_flag(
        sources.prices, "has_price", "price_id", "unit_price", "discount_pct"
    )
    invoices = select_with_match_flag(
        sources.invoices, "has_invoice", "invoice_id", "customer_id", "invoice_date"
    )
    invoices = lookup_join(invoices, customers, "customer_id", "left")
    lines = sources.invoice_lines
    for table, join_key in (
        (products, "product_id"),
        (prices, "price_id"),
        (invoices, "invoice_id"),
    ):
        lines = lookup_join(lines, table, join_key, "left")
    reason = (
        F.when(F.isnull("has_invoice"), "no_invoice")
        .when(F.isnull("invoice_date"), "no_date")
        .when(F.isnull("has_customer"), "no_customer")
        .when(F.isnull("has_product"), "no_product")
        .when(F.isnull("has_price"), "no_price")
    )
    lines = lines.withColumns(
        {"reason": reason, "invoice_date": F.to_date("invoice_date")}
    )
    return lines.withColumnRenamed("invoice_date", "sale_date")


def reconcile_lines(sources: Invoicing) -> tuple[DataFrame, DataFrame]:
    """Return line counts, quantities and amounts by year and outcome, plus the dropped lines.

    The ``outcome`` is ``kept``, ``collapsed`` (deduplicated) or a drop reason. One pass yields both
    results, because each distinct dropped line keeps its own group while the rest are aggregated.
    """
    reason = F.col("reason")
    n = F.col("n")
    n_duplicates = F.col("n_rows") - 1
    dropped_line = F.when(reason.isNotNull(), F.struct(*sources.invoice_lines.columns))
    first_outcome = F.struct(
        F.coalesce(reason, F.lit("kept")).alias("outcome"), F.lit(1).alias("n")
    )
    duplicate_outcome = F.struct(
        F.coalesce(reason, F.lit("collapsed")).alias("outcome"), n_duplicates.alias("n")
    )
    outcome_totals = materialize(
        count_by(
            _with_drop_reasons(sources),
            *facts.PURCHASE_COLUMNS,
            reason,
            dropped_line.alias("line")
        )
        .select("*", F.inline(F.array(first_outcome, duplicate_outcome)))
        .where(n > 0)
        .groupBy(F.year("sale_date").alias("year"), "outcome", "line")
        .agg(
            F.sum(n).alias("n_lines"),
            F.sum(F.col("quantity") * n).alias("total_quantity"),
            F.sum(net_amount() * n).alias("amount"),
        )
    )
    dropped = replicate_rows(
        outcome_totals.where(F.isnotnull("line")), "n_lines", "copy"
    )
    return (
        outcome_totals.groupBy("year", "outcome").agg(
            *sum_columns("n_lines", "total_quantity", "amount")
        ),
        dropped.select("line.*", "outcome"),
    )


def measure_stale_dimension_loss(sales: DataFrame, stale_dims: Dimensions) -> DataFrame:
    """Return monthly counts and revenue of sales with no customer or date in ``stale_dims``."""
    in_calendar = F.col("sale_date").between(
        stale_dims.span["first"], stale_dims.span["last"]
    )
    customers = stale_dims.dim_customer.select(
        F.col("id").alias("customer_id"), F.lit(True).alias("known")
    )
    missing_customer = F.isnull("known")
    missing_date = ~in_calendar.eqNullSafe(True)
    is_unmatched = missing_customer | missing_date
    return (
        lookup_join(sales, customers, "customer_id", "left")
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("n_sales"),
            F.count_if(missing_customer).alias("n_missing_customer"),
            F.count_if(missing_date).alias("n_missing_date"),
            F.count_if(is_unmatched).alias("n_lost"),
            zero_if_null(F.sum(F.when(is_unmatched, F.col("net_amount")))).alias(
                "lost_revenue"
            ),
        )
    )
