"""Product reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.money import zero_if_null, safe_divide
from tallystar.operators.grouping import sum_columns
from tallystar.operators.joins import as_of_join
from tallystar.operators.ranking import top_per_group, with_rank_and_sums
from tallystar.sources.scratch import materialize
from tallystar.warehouse.history import daily_product_versions
from tallystar.warehouse.star import Star


def top_per_segment(star: Star, k: int = 3) -> DataFrame:
    """Return the products ranked 1 to ``k`` by revenue in each year, country and age band."""
    segment_keys = ["year", "country", "age_band"]
    priced_sales = star.sales.where(F.isnotnull("net_amount"))
    product_revenue = (
        star.with_buyer(priced_sales, "country", "age_band")
        .groupBy(*segment_keys, "product_id")
        .agg(F.sum("net_amount").alias("revenue"))
    )
    top_products = star.with_product(
        top_per_group(product_revenue, segment_keys, "revenue", k), "name"
    )
    return top_products.select(
        *segment_keys, F.col("product_id").alias("id"), "name", "revenue", "rank"
    )


def abc_classes(star: Star, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Assign ABC classes to positive-revenue products by the revenue share ranked above them."""
    product_revenue = star.totals(F.col("product_id").alias("id")).select(
        "id", "revenue"
    )
    ranked = with_rank_and_sums(
        materialize(product_revenue.where(F.col("revenue") > 0)), [], "revenue"
    )
    revenue_above = F.col("sum_above")
    total_revenue = F.col("sum_total")
    abc_class = (
        F.when(revenue_above * 100 < total_revenue * a_percent, "A")
        .when(revenue_above * 100 < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "id",
        "revenue",
        "rank",
        safe_divide(revenue_above + F.col("sum_tied"), total_revenue).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def sales_gaps(star: Star) -> DataFrame:
    """Return each product's number of selling days and longest run of days without a sale.

    Each product gets a sentinel row representing the day after the calendar ends. Every gap then
    ends just before one of the product's rows, including trailing gaps and those of unsold
    products.
    """
    selling_days = star.sales.select(
        F.col("product_id").alias("id"), "sale_date"
    ).distinct()
    days_with_sentinels = selling_days.unionByName(
        star.dim_product.select("id"), allowMissingColumns=True
    )
    product_window = Window.partitionBy("id").orderBy(F.asc_nulls_last("sale_date"))
    gaps = (
        days_with_sentinels.withColumn(
            "previous_sale", F.lag("sale_date").over(product_window)
        )
        .withColumn("start", F.coalesce(F.col("previous_sale") + 1, star.span["first"]))
        .withColumn(
            "length",
            F.datediff(F.coalesce("sale_date", star.span["last"] + 1), "start"),
        )
    )
    longest_gap_start = F.min_by("start", F.struct(-F.col("length"), "start"))
    return gaps.groupBy("id").agg(
        F.count("sale_date").alias("n_selling_days"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        zero_if_null(F.max("length")).alias("longest_gap"),
        F.when(F.max("length") > 0, longest_gap_start).alias("gap_start"),
    )


def revenue_by_historical_category(star: Star, changes: DataFrame) -> DataFrame:
    """Aggregate revenue by stored category and category as of the start of the sale date.

    The stored category applies until a product's first change. ``listed`` is false for sales made
    while the product was deleted from the catalogue.
    """
    product_versions = daily_product_versions(changes, "sale_date").select(
        "product_id", "sale_date", "listed", F.col("category").alias("new_category")
    )
    daily_totals = star.totals("product_id", "sale_date", "year")
    product_totals = (
        as_of_join(daily_totals, product_versions, "product_id", "sale_date")
        .groupBy("product_id", "year", "listed", "new_category")
        .agg(*sum_columns("n_sales", "revenue"))
    )
    category_as_sold = F.when(F.isnull("listed"), F.col("category")).otherwise(
        F.col("new_category")
    )
    return (
        star.with_product(product_totals, "category")
        .groupBy(
            "year",
            "category",
            category_as_sold.alias("category_as_sold"),
            F.coalesce("listed", F.lit(True)).alias("listed"),
        )
        .agg(*sum_columns("n_sales", "revenue"))
    )
