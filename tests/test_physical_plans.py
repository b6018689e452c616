"""Tests for physical plan properties that determine how the jobs scale on a large cluster."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallystar.operators.joins import lookup_join
from tallystar.quality.addresses import repair_addresses
from tallystar.quality.repair import enforce_strict_hierarchy
from tallystar.reports import mart, queries
from tallystar.sources.readers import DEFAULT_CUTOFF, read_invoicing, read_mart
from tallystar.warehouse import summary
from tallystar.warehouse.dimensions import customer_dimension, location_dimension
from tallystar.warehouse.facts import sales_fact
from tallystar.warehouse.places import place_dimension
from tests.comparing import physical_plan


@pytest.fixture(autouse=True)
def full_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


@pytest.fixture
def as_if_huge(configure):
    """Disable auto-broadcast and lower the AQE thresholds so small tables trigger skew joins."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            # AQE splits a skewed partition by map task, so each stage must keep several tasks.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


@pytest.mark.parametrize("kind", ["long", "string"])
def test_lookup_join_splits_hot_key_when_plain_join_does_not(spark, as_if_huge, kind):
    key = F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(0).cast(kind)
    skewed_df = spark.range(0, 40_000, numPartitions=8).withColumn("k", key)
    key_counts = skewed_df.groupBy("k").count()

    def uses_skew_join(joined_df) -> bool:
        totals = joined_df.groupBy("k").agg(F.sum(F.col("id") * F.col("count")))
        totals.collect()
        return "skew=true" in physical_plan(totals)

    assert uses_skew_join(lookup_join(skewed_df, key_counts, "k"))
    assert not uses_skew_join(skewed_df.join(key_counts, "k"))


@pytest.mark.parametrize("hot_key", [None, "invoice_id", "product_id", "price_id"])
def test_sales_fact_uses_skew_join_only_for_hot_key(
    spark, medium_dir, as_if_huge, hot_key
):
    sources = read_invoicing(spark, medium_dir)
    lines = sources.invoice_lines.dropna().repartition(8)
    if hot_key:
        keep_original_key = F.pmod(F.xxhash64("*"), 4) == 0
        skewed_key = F.when(keep_original_key, F.col(hot_key)).otherwise(
            lines.first()[hot_key]
        )
        lines = lines.withColumn(hot_key, skewed_key)
    revenue = sales_fact(replace(sources, invoice_lines=lines)).agg(F.sum("net_amount"))
    revenue.collect()
    skew_join_keys = re.findall(r"Join\(skew=true\) \[~(\w+)#", physical_plan(revenue))
    assert skew_join_keys == ([hot_key] if hot_key else [])


def test_year_and_month_filters_are_pushed_down_as_date_ranges(
    spark, medium_dir, as_if_huge
):
    def format_range_filter(start: str, end_exclusive: str) -> str:
        return f"GreaterThanOrEqual(invoice_date,{start}), LessThan(invoice_date,{end_exclusive})"

    bridge = queries.price_volume_discount_bridge(spark, medium_dir)
    assert format_range_filter("2009-01-01", "2011-01-01") in physical_plan(bridge)

    month_sources = summary.filter_sources_by_months(
        read_invoicing(spark, medium_dir), [(2010, 3)]
    )
    plan = physical_plan(summary.summarise_months(month_sources))
    assert format_range_filter("2010-03-01", "2010-04-01") in plan
    pre_shuffle_plan = plan[: plan.index("invoice_lines.parquet")].rpartition(
        "Exchange"
    )[2]
    assert "LeftSemi" in pre_shuffle_plan


@pytest.mark.parametrize("hot_key", ["customer_id", "product_id"])
def test_mart_uses_skew_join_for_hot_customer_or_product(
    spark, medium_dir, as_if_huge, hot_key
):
    tables = read_mart(spark, medium_dir)
    sales = tables.sales.dropna().repartition(8)
    keep_original_key = F.pmod(F.xxhash64("*"), 4) == 0
    skewed_key = F.when(keep_original_key, F.col(hot_key)).otherwise(
        sales.first()[hot_key]
    )
    totals = mart.totals(
        replace(tables, sales=sales.withColumn(hot_key, skewed_key)), *mart.CUBE_KEYS
    )
    totals.collect()
    assert re.findall(r"Join\(skew=true\) \[~(\w+)#", physical_plan(totals)) == [
        hot_key
    ]


@pytest.mark.parametrize(
    "job",
    [
        repair_addresses,
        lambda customers: place_dimension(location_dimension(customers))[1],
        lambda customers: enforce_strict_hierarchy(
            location_dimension(customers), ["postal_code", "city"]
        ),
    ],
)
def test_address_jobs_use_skew_join_for_hot_location(spark, as_if_huge, job):
    postal_code = F.when(F.col("id") % 4 == 0, 1000 + F.col("id") % 400).otherwise(1000)
    customers = spark.range(0, 40_000, numPartitions=8).select(
        F.col("id").alias("customer_id"),
        F.format_string("s,%d,Lun,Ys", postal_code).alias("address"),
    )
    result = job(customers)
    result.collect()
    assert "skew=true" in physical_plan(result)


def test_sales_are_aggregated_by_day_before_shuffling_by_customer(
    spark, small_dir, as_if_huge
):
    plan = physical_plan(queries.rolling_active_buyers(spark, small_dir))
    shuffle_inputs = re.findall(
        r"hashpartitioning\(customer_id#\w+, \d+\).*\n(.*)", plan
    )
    assert len(shuffle_inputs) == 1
    assert re.search(
        r"Aggregate\(keys=\[customer_id#\w+, sale_date#\w+\]", shuffle_inputs[0]
    )


def test_cube_expands_once_and_pushes_down_year_filter(spark, small_dir):
    plan = physical_plan(queries.avg_sale_cube(spark, small_dir))
    assert plan.count("mart_sales.parquet") == plan.count("Expand") == 1
    assert "In(year, [2009,2010])" in plan


def test_best_product_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = physical_plan(queries.best_product_per_year(spark, small_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_customer_dimension_uses_single_filtered_invoice_scan(spark, small_dir):
    sources = read_invoicing(spark, small_dir).loaded(before=DEFAULT_CUTOFF)
    plan = physical_plan(customer_dimension(sources.customers, sources.invoices))
    assert plan.count("invoices.parquet") == 1
    assert re.search(r"DataFilters: \[.*loaded_at#\d+ < 2011-07-01", plan)
