"""Report entry points that read from a data directory. Output tables are written under ``root``.

Each report derives only the part of the star schema that it needs. To run many reports, build the
star schema once and pass ``StarStore.read()`` to the underlying report functions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallystar.quality import hierarchies
from tallystar.reports import (
    customers,
    estimates,
    mart,
    products,
    rollups,
    trends,
    variance,
)
from tallystar.reports.mart import CUBE_KEYS, PRODUCT_KEYS, REPORT_YEARS
from tallystar.sources.readers import read_invoicing, read_mart, read_table
from tallystar.sources.tables import partition_by_columns, overwrite_table
from tallystar.warehouse.facts import with_sale_columns, billed_lines
from tallystar.warehouse.star import DerivedStar, load_star


def avg_sale_rollup(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Roll up the mart's average sale by year, region and category, in that order."""
    return mart.avg_sale_rollup(
        mart.totals(read_mart(spark, data_dir), *CUBE_KEYS), years
    )


def avg_sale_cube(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Compute the mart's average sale for every combination of year, region and category."""
    return mart.avg_sale_cube(
        mart.totals(read_mart(spark, data_dir), *CUBE_KEYS), years
    )


def ranked_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the mart's product names and their subtotals together by revenue within each year."""
    return mart.ranked_rollup(mart.totals(read_mart(spark, data_dir), *PRODUCT_KEYS))


def best_product_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's top product name by revenue per year, including ties."""
    return mart.top_products_by_revenue(
        mart.totals(read_mart(spark, data_dir), *PRODUCT_KEYS)
    )


def best_product_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's top product name by revenue per year and category, including ties."""
    product_totals = mart.totals(read_mart(spark, data_dir), *PRODUCT_KEYS)
    return mart.top_products_by_revenue(product_totals, within=("year", "category"))


def drill_across_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare warehouse and mart revenue before discount by year and category."""
    return mart.drill_across(load_star(spark, data_dir), read_mart(spark, data_dir))


def product_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by category, subcategory, name and product."""
    return rollups.hierarchy_rollup(load_star(spark, data_dir), hierarchies.PRODUCT)


def customer_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by sex, age band and customer."""
    return rollups.hierarchy_rollup(load_star(spark, data_dir), hierarchies.CUSTOMER)


def location_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by country, city, postal code and address."""
    return rollups.hierarchy_rollup(load_star(spark, data_dir), hierarchies.LOCATION)


def date_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by year, quarter, month, week and day."""
    return rollups.hierarchy_rollup(load_star(spark, data_dir), hierarchies.CALENDAR)


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals for every member of all four hierarchies in one table."""
    return rollups.rollup_all_hierarchies(load_star(spark, data_dir))


def sales_cube(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a cube over all four dimensions with exact buyer counts, partitioned by grouping ID."""
    cube = rollups.sales_cube(load_star(spark, data_dir))
    return overwrite_table(
        cube, root, "sales_cube", partition_by_columns("grouping_id")
    )


def category_month_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue to one row per year and category and one column per month."""
    return rollups.category_month_crosstab(load_star(spark, data_dir))


def revenue_share_of_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down from categories to products, with revenue shares and ranks among siblings."""
    return rollups.share_of_parent(load_star(spark, data_dir))


def invoice_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact medians and upper percentiles of invoice value by year and country."""
    sources = read_invoicing(spark, data_dir)
    return rollups.invoice_value_percentiles(
        with_sale_columns(billed_lines(sources)), DerivedStar(sources)
    )


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and year-to-date revenue per category, with MoM and YoY growth."""
    return trends.monthly_growth(load_star(spark, data_dir))


def daily_revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per country, with trailing 7-day and 28-day moving averages."""
    return trends.moving_averages(load_star(spark, data_dir))


def weekday_revenue_profile(
    spark: SparkSession, data_dir: str, language: str = "fr"
) -> DataFrame:
    """Compute average daily revenue by quarter and weekday, including days with no sales."""
    return trends.weekday_profile(load_star(spark, data_dir), language)


def top_products_per_segment(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return the top ``k`` products per year, country and age band, including ties."""
    return products.top_per_segment(load_star(spark, data_dir), k)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and classify them as A, B or C by cumulative share."""
    return products.abc_classes(load_star(spark, data_dir))


def product_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's selling days and longest sales gap, to identify slow movers."""
    return products.sales_gaps(load_star(spark, data_dir))


def revenue_by_category_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue by product category at the time of sale with revenue by stored category."""
    changes = read_table(spark, data_dir, "product_changes")
    return products.revenue_by_historical_category(load_star(spark, data_dir), changes)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(load_star(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by month of first purchase."""
    return customers.cohort_retention(load_star(spark, data_dir))


def rolling_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new buyers per day and distinct buyers over the trailing 1, 30 and 365 days."""
    return customers.rolling_buyers(load_star(spark, data_dir))


def age_at_sale_versus_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue booked under an age band other than the buyer's band at the time of sale."""
    return customers.age_band_drift(load_star(spark, data_dir))


def price_volume_discount_bridge(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Compute each category's volume, price, discount and range effects between two years."""
    return variance.price_volume_bridge(load_star(spark, data_dir), *years)


def revenue_change_slices(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Find the product, customer and location slices driving revenue change between two years."""
    return variance.explain_change(load_star(spark, data_dir), *years)


def approx_buyers_rollup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a distinct-buyer sketch per category and month, then roll up the sketches."""
    sketches = estimates.buyer_sketches(load_star(spark, data_dir))
    return estimates.buyers_rollup(overwrite_table(sketches, root, "buyer_sketches"))


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and upper percentiles of the mart's sale amounts, with subtotals."""
    return estimates.sale_quantiles(read_mart(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's most invoiced products, with memory use independent of the product count."""
    return estimates.heavy_products(read_table(spark, data_dir, "invoice_lines"))


def sampled_avg_sale(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a weighted, stratified sample of the mart and estimate average sales from it."""
    sample = estimates.mart_sample(read_mart(spark, data_dir))
    return estimates.sample_averages(overwrite_table(sample, root, "mart_sample"))
