"""Data mart reports.

Reports take the pre-aggregated sums and counts from ``totals``, at any sufficiently fine grain.
This lets several reports share one scan of the sales and ensures that an average is always a sum
divided by a count, never an average of averages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.money import gross_amount, zero_if_null, safe_divide
from tallystar.operators.grouping import cube, rollup, sum_columns
from tallystar.operators.joins import join_star, null_safe_join
from tallystar.operators.ranking import top_per_group, with_rank
from tallystar.sources.readers import Mart
from tallystar.warehouse.star import Star

REPORT_YEARS = (2009, 2010)
CUBE_KEYS = ("year", "region", "category")
PRODUCT_KEYS = ("year", "category", "name")
MEASURES = ("n_sales", "n_priced", "revenue")


def sales(mart: Mart) -> DataFrame:
    """Inner join sales to the date, product and customer dimensions and add ``amount``."""
    return join_star(mart.sales, mart.dimensions()).withColumn("amount", gross_amount())


def totals(mart: Mart, *keys: str) -> DataFrame:
    """Aggregate ``n_sales``, ``n_priced`` (non-null amounts) and ``revenue`` by ``keys``."""
    measures = [
        F.count("*").alias("n_sales"),
        F.count("amount").alias("n_priced"),
        F.sum("amount").alias("revenue"),
    ]
    return sales(mart).groupBy(*keys).agg(*measures)


def with_average(aggregates: DataFrame) -> DataFrame:
    """Add ``avg_revenue``, the average amount of each group's priced sales."""
    return aggregates.withColumn("avg_revenue", safe_divide("revenue", "n_priced"))


def avg_sale_rollup(
    aggregates: DataFrame, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Return the average sale amount rolled up by year, region and category, in that order."""
    subtotals = rollup(
        aggregates.where(F.col("year").isin(*years)), CUBE_KEYS, MEASURES
    )
    return with_average(subtotals).select(*CUBE_KEYS, "avg_revenue")


def avg_sale_cube(
    aggregates: DataFrame, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Return the average sale amount for every grouping set of year, region and category."""
    subtotals = cube(aggregates.where(F.col("year").isin(*years)), CUBE_KEYS, MEASURES)
    return with_average(subtotals).select(*CUBE_KEYS, "avg_revenue")


def ranked_rollup(aggregates: DataFrame) -> DataFrame:
    """Rank product names, category subtotals and totals together by revenue within each year."""
    ranked = with_rank(
        rollup(aggregates, PRODUCT_KEYS, ["revenue"]), ["year"], "revenue"
    )
    return ranked.select(*PRODUCT_KEYS, F.col("rank").cast("int"))


def top_products_by_revenue(
    aggregates: DataFrame, within: Sequence[str] = ("year",)
) -> DataFrame:
    """Return the product names with the highest revenue in each group, excluding subtotals."""
    product_revenue = aggregates.groupBy(*PRODUCT_KEYS).agg(*sum_columns("revenue"))
    return top_per_group(product_revenue, within, "revenue").drop("rank")


def standard_reports(aggregates: DataFrame) -> dict[str, DataFrame]:
    """Return the four standard mart reports, keyed by name."""
    return {
        "avg_sale_rollup": avg_sale_rollup(aggregates),
        "avg_sale_cube": avg_sale_cube(aggregates),
        "ranked_rollup": ranked_rollup(aggregates),
        "best_product_per_year": top_products_by_revenue(aggregates),
    }


def drill_across(star: Star, mart: Mart) -> DataFrame:
    """Compare warehouse and mart sale counts and pre-discount revenue by year and category."""
    join_keys = ("year", "category")
    product_totals = star.sales.groupBy("product_id", "year").agg(
        F.count("*").alias("warehouse_n_sales"),
        F.sum(gross_amount()).alias("warehouse_gross"),
    )
    warehouse_totals = (
        star.with_product(product_totals, "category")
        .groupBy(*join_keys)
        .agg(*sum_columns("warehouse_n_sales", "warehouse_gross"))
    )
    return null_safe_join(
        warehouse_totals, totals(mart, *join_keys), join_keys, "full"
    ).select(
        *join_keys,
        zero_if_null("warehouse_n_sales").alias("warehouse_n_sales"),
        zero_if_null("n_sales").alias("mart_n_sales"),
        "warehouse_gross",
        F.col("revenue").alias("mart_gross"),
        (zero_if_null("warehouse_gross") - zero_if_null("revenue")).alias("difference"),
    )
