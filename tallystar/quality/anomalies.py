"""Detect anomalous rows that conform to the schema but distort reports."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.money import net_amount, zero_if_null
from tallystar.operators.grouping import union_with_label, sum_columns
from tallystar.operators.joins import lookup_join
from tallystar.operators.ranking import exact_percentiles
from tallystar.sources.readers import Invoicing
from tallystar.sources.scratch import materialize
from tallystar.warehouse.facts import PURCHASE_COLUMNS, billed_lines, sale_headers


def find_inflated_prices(sources: Invoicing, factor: int) -> DataFrame:
    """Find prices at least ``factor`` times their product's median, with the amount overbilled.

    A misplaced decimal point in one price can outweigh a real trend in a whole category.
    ``usual_price`` is the lower median of the product's positive prices. ``n_sales`` and
    ``excess_amount`` count each fact row once, under its lowest inflated ``price_id``.
    """
    valid_prices = sources.prices.where(
        F.isnotnull("product_id") & (F.col("unit_price") > 0)
    )
    medians = exact_percentiles(
        valid_prices, ["product_id"], "unit_price", [50]
    ).select("product_id", F.col("p50").alias("usual_price"))
    price = F.col("unit_price")
    median_price = F.col("usual_price")
    inflated = materialize(
        lookup_join(valid_prices, medians, "product_id").where(
            price >= median_price * factor
        )
    )
    lines = lookup_join(sources.invoice_lines, inflated, "price_id", "left_semi")
    sales_by_price = (
        billed_lines(replace(sources, prices=inflated, invoice_lines=lines))
        .groupBy(*PURCHASE_COLUMNS)
        .agg(F.min("price_id").alias("price_id"))
        .groupBy("price_id")
        .agg(F.count("*").alias("n_sales"), *sum_columns("quantity"))
    )
    return inflated.join(sales_by_price, "price_id", "left").select(
        "price_id",
        "product_id",
        price,
        median_price,
        zero_if_null("n_sales").alias("n_sales"),
        net_amount(unit_price=price - median_price).alias("excess_amount"),
    )


def deduplicate_lines(invoice_lines: DataFrame) -> DataFrame:
    """Deduplicate invoice lines, keeping the earliest ``loaded_at``."""
    dedup_cols = [name for name in invoice_lines.columns if name != "loaded_at"]
    return invoice_lines.groupBy(*dedup_cols).agg(F.min("loaded_at").alias("loaded_at"))


def find_excess_returns(sources: Invoicing) -> DataFrame:
    """Find customer-product pairs whose cumulative returns ever exceeded the units sold.

    Lines are deduplicated, and units count whether or not their price is known. ``first_day`` is
    the first day with a negative closing balance, and ``units_short`` is the largest shortfall.
    Lines are pre-aggregated by day, so the date range bounds the size of each window partition.
    """
    lines = lookup_join(
        deduplicate_lines(sources.invoice_lines), sale_headers(sources), "invoice_id"
    )
    group_keys = ["customer_id", "product_id"]
    balance = F.sum("quantity").over(
        Window.partitionBy(*group_keys).orderBy("sale_date")
    )
    shortfalls = (
        lines.groupBy(*group_keys, "sale_date")
        .agg(*sum_columns("quantity"))
        .withColumn("balance", balance)
        .where(F.col("balance") < 0)
        .groupBy(*group_keys)
        .agg(
            F.min("sale_date").alias("first_day"),
            (-F.min("balance")).alias("units_short"),
        )
    )
    return lookup_join(shortfalls, sources.products, "product_id", "left_semi")


def compute_load_delays(invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Compute percentiles of the days from invoice date to load date, by table and invoice year.

    Only a line's first load counts, since later duplicates do not affect any metric.
    """
    dated_invoices = invoices.where(F.isnotnull("invoice_date"))
    lines = lookup_join(
        deduplicate_lines(invoice_lines), dated_invoices.drop("loaded_at"), "invoice_id"
    )
    delays = union_with_label(
        {"invoices": dated_invoices, "invoice_lines": lines}, "table_name"
    ).select(
        "table_name",
        F.year("invoice_date").alias("year"),
        F.datediff(F.to_date("loaded_at"), F.to_date("invoice_date")).alias("days"),
    )
    percentiles = exact_percentiles(
        delays, ["table_name", "year"], "days", (50, 95, 99, 100)
    )
    return percentiles.withColumnRenamed("n", "n_rows")
