"""Hierarchy rollups and aggregations across dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.money import safe_divide
from tallystar.operators.grouping import (
    grouping_id,
    partial_cube,
    rollup,
    union_with_label,
    sum_columns,
)
from tallystar.operators.joins import repartition_for_lookup
from tallystar.operators.ranking import exact_percentiles, with_rank_and_sums
from tallystar.quality.hierarchies import HIERARCHIES, Hierarchy
from tallystar.sources.scratch import materialize
from tallystar.warehouse.star import MEASURES, Dimensions, Star, totals

# The fact table's foreign key for each dimension.
FACT_KEYS = {
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_location": "location_id",
    "dim_date": "date_id",
}
CUBE_AXES = ("year", "country", "category", "age_band")


def hierarchy_rollup(star: Star, hierarchy: Hierarchy) -> DataFrame:
    """Aggregate sales, units and revenue at every level of a hierarchy.

    Rows are grouped by their full path from the root, so totals reconcile even when a value has
    two parents, such as a week that spans two months.
    """
    return _roll_up(star.sales, star, hierarchy)


def _roll_up(
    sales: DataFrame, dimensions: Dimensions, hierarchy: Hierarchy
) -> DataFrame:
    member_totals = totals(sales, F.col(FACT_KEYS[hierarchy.dimension]).alias("id"))
    joined = member_totals.join(dimensions.dimension(hierarchy.dimension), "id")
    return joined.rollup(*reversed(hierarchy.levels)).agg(
        grouping_id(), *sum_columns(*MEASURES)
    )


def rollup_all_hierarchies(star: Star) -> DataFrame:
    """Union the rollups of all four hierarchies, with a ``level`` and ``path`` for each member.

    The path is a JSON array of level values from the root down; it is empty for the ``all`` level.
    """
    sales = materialize(
        star.sales.select(*FACT_KEYS.values(), "quantity", "net_amount")
    )

    def build_rollup(hierarchy: Hierarchy) -> DataFrame:
        levels = hierarchy.levels[::-1]
        depth = len(levels) - F.bit_count("grouping_id")
        values = F.array(*(F.col(level).cast("string") for level in levels))
        return _roll_up(sales, star, hierarchy).select(
            F.get(F.lit(["all", *levels]), depth).alias("level"),
            F.to_json(F.slice(values, 1, depth)).alias("path"),
            *MEASURES,
        )

    return union_with_label(
        {hierarchy.dimension: build_rollup(hierarchy) for hierarchy in HIERARCHIES},
        "dimension",
    )


def sales_cube(star: Star) -> DataFrame:
    """Cube sales, revenue and exact distinct buyer counts by year, country, category and age band.

    Each buyer has one country and one age band, so buyer counts are additive across those two.
    Distinct counts are therefore needed for only the four grouping sets of year and category, not
    all sixteen. Totals are repartitioned by customer before being expanded into those four sets.
    """
    non_additive_keys = ["year", "category"]
    additive_keys = ["country", "age_band"]
    measures = ["n_sales", "n_priced", "revenue"]

    def get_grouping_bits(keys: list[str]) -> dict[str, int]:
        return {key: 2 ** CUBE_AXES[::-1].index(key) for key in keys}

    base_totals = (
        star.sales_with("category")
        .groupBy("customer_id", *non_additive_keys)
        .agg(
            F.count("*").alias("n_sales"),
            F.count("net_amount").alias("n_priced"),
            F.sum("net_amount").alias("revenue"),
        )
        .repartition(star.n_tasks, "customer_id")
    )
    per_buyer = partial_cube(
        base_totals, ["customer_id"], get_grouping_bits(non_additive_keys)
    ).agg(*sum_columns(*measures))
    buyer_counts = (
        star.with_buyer(
            repartition_for_lookup(per_buyer, "customer_id", star.n_tasks),
            *additive_keys,
        )
        .groupBy(F.col("left_out").alias("bits"), *CUBE_AXES)
        .agg(F.count("*").alias("n_buyers"), *sum_columns(*measures))
    )
    cube = (
        partial_cube(
            buyer_counts, ["bits", *non_additive_keys], get_grouping_bits(additive_keys)
        )
        .agg(*sum_columns("n_buyers", *measures))
        .withColumn("grouping_id", F.col("bits") + F.col("left_out"))
    )
    avg_sale = safe_divide("revenue", "n_priced").alias("avg_sale")
    return cube.select(
        *CUBE_AXES, "grouping_id", "n_sales", "n_buyers", "revenue", avg_sale
    )


def category_month_crosstab(star: Star) -> DataFrame:
    """Pivot revenue to one row per year and category, with monthly columns and a yearly total."""
    monthly_totals = star.category_totals("year", "month")
    month_columns = [
        F.sum(F.when(F.col("month") == month, F.col("revenue"))).alias(f"m{month:02d}")
        for month in range(1, 13)
    ]
    return monthly_totals.groupBy("year", "category").agg(
        *month_columns, F.sum("revenue").alias("total")
    )


def share_of_parent(star: Star) -> DataFrame:
    """Compute revenue shares and rank among siblings for categories, subcategories and products."""
    levels = ["category", "subcategory", "id"]
    product_totals = star.totals(F.col("product_id").alias("id")).where(
        F.isnotnull("revenue")
    )
    members = materialize(
        rollup(
            product_totals.join(star.dim_product, "id"), levels, ["revenue"]
        ).withColumn("depth", len(levels) - F.bit_count("grouping_id"))
    )
    depth = F.col("depth")
    grand_total = members.where(depth == 0).select("revenue").scalar()
    parent_keys = {
        "parent_category": F.when(depth > 1, F.col("category")),
        "parent_subcategory": F.when(depth > 2, F.col("subcategory")),
    }
    children = members.where(depth > 0).withColumns(parent_keys)
    return with_rank_and_sums(children, ["depth", *parent_keys], "revenue").select(
        "depth",
        *levels,
        "revenue",
        safe_divide("revenue", "sum_total").alias("share_of_parent"),
        safe_divide("revenue", grand_total).alias("share_of_total"),
        F.col("rank").cast("int"),
    )


def invoice_value_percentiles(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute the exact median, 90th and 99th percentiles of invoice value by year and country.

    ``lines`` holds billed lines with ``net_amount``. The result also has yearly and overall rows.
    """
    invoices = lines.groupBy("invoice_id", "customer_id", "year").agg(
        *sum_columns("net_amount")
    )
    expanded = dimensions.with_buyer(invoices, "country").select(
        "*", F.explode(F.lit([0b00, 0b01, 0b11])).alias("grouping_id")
    )
    masked_keys = {
        key: F.when(F.col("grouping_id").bitwiseAND(bit) == 0, F.col(key))
        for key, bit in (("year", 0b10), ("country", 0b01))
    }
    keys = [*masked_keys, "grouping_id"]
    percentiles = exact_percentiles(
        expanded.withColumns(masked_keys), keys, "net_amount", (50, 90, 99)
    )
    return percentiles.withColumnRenamed("n", "n_invoices")
