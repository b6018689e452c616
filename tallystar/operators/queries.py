"""Common queries on the source tables, each built around one relational operator."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import day_key
from tallystar.functions.money import gross_amount, safe_divide
from tallystar.operators import grouping, joins, ranking, series
from tallystar.sources.readers import read_mart, read_table, read_tables
from tallystar.warehouse.dimensions import date_dimension, invoice_activity


def trading_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day from the first to the last invoice date."""
    return series.date_spine(read_table(spark, data_dir, "invoices"), "invoice_date")


def sale_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the buyer, product, units and amount of each mart sale."""
    return read_table(spark, data_dir, "mart_sales").select(
        F.col("customer_id").alias("buyer_id"),
        "product_id",
        F.col("quantity").alias("units"),
        gross_amount().alias("amount"),
    )


def sales_of_years(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2009, 2010)
) -> DataFrame:
    """Filter mart sales to the given years."""
    sales, time_dim = read_tables(spark, data_dir, "mart_sales", "mart_time")
    return joins.lookup_join(sales, time_dim, "time_id").where(
        F.col("year").isin(*years)
    )


def invoices_between(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2009, 1, 1),
    last_day: date = date(2010, 12, 31),
) -> DataFrame:
    """Filter invoices to an inclusive date range."""
    invoices = read_table(spark, data_dir, "invoices")
    return invoices.where(
        F.col("invoice_date").cast("date").between(first_day, last_day)
    )


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate invoice lines after dropping their load timestamp."""
    return read_table(spark, data_dir, "invoice_lines").drop("loaded_at").distinct()


def invoices_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join invoices to their customer details."""
    return joins.lookup_join(
        *read_tables(spark, data_dir, "invoices", "customers"), "customer_id"
    )


def described_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich mart sales with year, region, product name and category."""
    mart = read_mart(spark, data_dir)
    return joins.join_star(mart.sales, mart.dimensions())


def invoices_on_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join invoices to the date dimension on a key derived from the invoice date."""
    invoices = read_table(spark, data_dir, "invoices")
    keyed_invoices = invoices.select(
        "invoice_id", day_key("invoice_date").alias("date_id")
    )
    date_dim = date_dimension(invoices).withColumnRenamed("id", "date_id")
    return joins.lookup_join(keyed_invoices, date_dim, "date_id")


def last_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest invoice date, or null if there is none."""
    customers, invoices = read_tables(spark, data_dir, "customers", "invoices")
    with_activity = customers.join(invoice_activity(invoices), "customer_id", "left")
    return with_activity.select("customer_id", "last_invoice_date")


def invoiced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that appear on at least one invoice line."""
    products, lines = read_tables(spark, data_dir, "products", "invoice_lines")
    return products.join(
        lines.select("product_id").distinct(), "product_id", "left_semi"
    )


def invoice_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest invoice dates."""
    return read_table(spark, data_dir, "invoices").agg(
        F.min("invoice_date").alias("first_day"),
        F.max("invoice_date").alias("last_day"),
    )


def units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum invoice line quantities by product id."""
    lines = read_table(spark, data_dir, "invoice_lines")
    return lines.groupBy("product_id").agg(*grouping.sum_columns("quantity"))


def average_sale_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average mart sale amount per customer id."""
    avg_amount = safe_divide(F.sum(gross_amount()), F.count(gross_amount())).alias(
        "avg_amount"
    )
    return (
        read_table(spark, data_dir, "mart_sales").groupBy("customer_id").agg(avg_amount)
    )


def units_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mart units by category, product name and year, with subtotals in that order."""
    sales = described_sales(spark, data_dir)
    return grouping.rollup(sales, ["category", "name", "year"], ["quantity"])


def units_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum mart units by every combination of year, region and category."""
    sales = described_sales(spark, data_dir)
    return grouping.cube(sales, ["year", "region", "category"], ["quantity"])


def product_unit_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank invoiced product ids by total units."""
    return ranking.with_rank(units_by_product(spark, data_dir), [], "quantity")


def _aggregate_customer_revenue(
    spark: SparkSession, data_dir: str, *keys: str
) -> DataFrame:
    grouped_sales = described_sales(spark, data_dir).groupBy(*keys, "customer_id")
    return grouped_sales.agg(F.sum(gross_amount()).alias("revenue"))


def customer_ranks_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank mart customers by revenue within each year."""
    return ranking.with_rank(
        _aggregate_customer_revenue(spark, data_dir, "year"), ["year"], "revenue"
    )


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` mart customers by revenue, including ties."""
    return ranking.top_with_ties(
        _aggregate_customer_revenue(spark, data_dir), "revenue", k
    )


def best_customer_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top mart customer by revenue in each region, including ties."""
    return ranking.top_per_group(
        _aggregate_customer_revenue(spark, data_dir, "region"), ["region"], "revenue"
    )


def invoices_in_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort invoices by date and id, with null dates last."""
    invoices = read_table(spark, data_dir, "invoices")
    return invoices.orderBy(F.asc_nulls_last("invoice_date"), "invoice_id")
