"""Estimates from sketches and samples, for metrics that are expensive to compute exactly."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.money import GROSS_TYPE, HUNDREDTH, gross_amount, safe_divide
from tallystar.operators.grouping import grouping_id, sum_columns
from tallystar.operators.sampling import stratified_sample
from tallystar.reports.mart import CUBE_KEYS, sales
from tallystar.sources.readers import Mart
from tallystar.warehouse.star import Star

# 2**14 registers give a standard error of 0.8% in at most 16 kB.
_HLL_PRECISION = 14
# Keeps the quantile rank error below 0.1% with high probability.
_KLL_SIZE = 4_000
# The error in a product's count is at most 3.5 / 10,000 of the total line count.
_MAX_TRACKED_PRODUCTS = 10_000
_MERGE_BUCKETS = 256


def _lane() -> Column:
    """Return a salt key for two-stage merging, so no task receives every partition's sketch."""
    return F.pmod(F.spark_partition_id(), _MERGE_BUCKETS).alias("lane")


def buyer_sketches(star: Star) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of buyers per category, year and month."""
    return (
        star.sales_with("category")
        .groupBy("category", "year", "month", _lane())
        .agg(
            F.count("*").alias("n_sales"),
            F.hll_sketch_agg("customer_id", _HLL_PRECISION).alias("buyers"),
        )
        .groupBy("category", "year", "month")
        .agg(*sum_columns("n_sales"), F.hll_union_agg("buyers").alias("buyers"))
    )


def buyers_rollup(sketches: DataFrame) -> DataFrame:
    """Roll up the sketches to estimate distinct buyers by category, year, quarter and month."""
    return (
        sketches.withColumn("quarter", F.ceil(F.col("month") / 3).cast("int"))
        .rollup("category", "year", "quarter", "month")
        .agg(
            grouping_id(),
            *sum_columns("n_sales"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def sale_quantiles(
    mart: Mart, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the mart's sale amounts, rolled up by year, region and category.

    Each amount is added to one KLL sketch as integer cents, and subtotals merge those sketches.
    """
    cents = (F.col("amount") * 100).cast("long")

    def estimate_percentile(percentile: int) -> Column:
        quantile_cents = F.kll_sketch_get_quantile_bigint(
            "sketch", F.lit(percentile / 100)
        )
        return (quantile_cents * F.lit(HUNDREDTH)).cast(GROSS_TYPE)

    return (
        sales(mart)
        .where(F.isnotnull("amount"))
        .groupBy(*CUBE_KEYS, _lane())
        .agg(F.kll_sketch_agg_bigint(cents, _KLL_SIZE).alias("sketch"))
        .rollup(*CUBE_KEYS)
        .agg(grouping_id(), F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"))
        .withColumn("n_sales", F.kll_sketch_get_n_bigint("sketch"))
        .withColumns(
            {
                f"p{percentile}": estimate_percentile(percentile)
                for percentile in percentiles
            }
        )
        .drop("sketch")
    )


def heavy_products(invoice_lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find products with at least ``min_share`` of a year's lines, using a frequent-items sketch.

    The threshold is 90% of ``min_share``. That margin exceeds the sketch's error bound, so there
    are no false negatives.
    """
    threshold = min_share * 0.9
    max_tracked = max(_MAX_TRACKED_PRODUCTS, math.ceil(50 / min_share))
    sketch = F.expr(f"approx_top_k_accumulate(product_id, {max_tracked})")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {max_tracked})")
    top_products = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / threshold)})")
    return (
        invoice_lines.where(F.isnotnull("product_id"))
        .groupBy(F.year("loaded_at").alias("year"), _lane())
        .agg(sketch.alias("sketch"), F.count("*").alias("year_lines"))
        .groupBy("year")
        .agg(merged_sketch.alias("sketch"), *sum_columns("year_lines"))
        .select(
            "year",
            F.inline(top_products).alias("product_id", "approx_lines"),
            "year_lines",
        )
        .where(F.col("approx_lines") >= F.col("year_lines") * threshold)
    )


def mart_sample(
    mart: Mart, percent: int = 1, min_rows: int = 100, seed: int = 0
) -> DataFrame:
    """Return a weighted sample of priced sales, stratified by year, region and category.

    Samples ``percent`` of each stratum but at least ``min_rows``, so small strata are kept whole.
    """
    priced_sales = sales(mart).where(F.isnotnull("amount"))
    return stratified_sample(
        priced_sales.select(*CUBE_KEYS, *mart.sales.columns),
        CUBE_KEYS,
        lambda n: F.greatest(F.lit(min_rows), F.ceil(n * percent / 100)),
        seed,
    )


def sample_averages(sample: DataFrame) -> DataFrame:
    """Estimate each stratum's average sale amount from its sample."""
    strata = sample.groupBy(*CUBE_KEYS, F.col("n_population").alias("n_sales"))
    return strata.agg(
        F.count("*").alias("n_sampled"),
        safe_divide(F.sum(gross_amount()), F.count("*")).alias("approx_avg"),
    )
