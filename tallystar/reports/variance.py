"""Revenue variance analysis between two years."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.money import (
    NET_TYPE,
    divide_to_cents,
    gross_amount,
    zero_if_null,
    safe_divide,
)
from tallystar.operators.grouping import sum_columns
from tallystar.reports.slicing import (
    LEVELS,
    describe,
    holds,
    select_slices,
    with_levels,
)
from tallystar.sources.scratch import materialize, replace_materialized
from tallystar.warehouse.star import Star


def _sum_for_year(year: int, value: Column) -> Column:
    return F.sum(F.when(F.col("year") == year, value))


def price_volume_bridge(star: Star, base_year: int, year: int) -> DataFrame:
    """Decompose each category's revenue change into four effects that sum to it exactly.

    Products sold in both years contribute the change in units at the base-year price (volume), the
    remaining change in gross revenue (price) and the change in discounts. Products sold in only one
    year make up the range effect. Returns are excluded.
    """
    is_priced_sale = (F.col("quantity") > 0) & F.isnotnull("net_amount")
    sales = star.sales_in(base_year, year).where(is_priced_sale)
    measures = {
        "units": F.col("quantity"),
        "gross": gross_amount(),
        "net": F.col("net_amount"),
    }
    product_totals = sales.groupBy("product_id").agg(
        *(
            _sum_for_year(base_year, value).alias(f"old_{name}")
            for name, value in measures.items()
        ),
        *(
            _sum_for_year(year, value).alias(f"new_{name}")
            for name, value in measures.items()
        ),
    )
    units_delta, gross_delta, net_delta = (
        F.col(f"new_{name}") - F.col(f"old_{name}") for name in measures
    )
    volume_effect = divide_to_cents(
        units_delta * F.col("old_gross"), F.col("old_units")
    )
    bridge = {
        f"revenue_{base_year}": F.col("old_net"),
        "volume_effect": volume_effect,
        "price_effect": gross_delta - volume_effect,
        "discount_effect": net_delta - gross_delta,
        "range_effect": F.when(
            net_delta.isNull(), zero_if_null("new_net") - zero_if_null("old_net")
        ),
        f"revenue_{year}": F.col("new_net"),
    }
    return (
        star.with_product(product_totals, "category")
        .groupBy("category")
        .agg(
            *(
                zero_if_null(F.sum(expr)).cast(NET_TYPE).alias(name)
                for name, expr in bridge.items()
            )
        )
    )


def explain_change(
    star: Star, base_year: int, year: int, max_slices: int = 8, tolerance: float = 0.1
) -> DataFrame:
    """A short list of slices, and a last row for everything else, whose changes add up exactly.

    A slice narrows the sales to any level of the product, customer and location hierarchies.
    Slices are picked one by one. Each time the winner is the one that strays furthest, in money,
    from the trend of all sales not yet explained, after allowing it ``tolerance`` of its base
    revenue; the allowance lets a narrow cause beat a wide slice that merely contains it. A sale
    counts only under the first slice that holds it, so no cause is listed twice.
    """
    pair_totals = materialize(
        star.sales_in(base_year, year)
        .groupBy("product_id", "customer_id")
        .agg(
            zero_if_null(_sum_for_year(base_year, F.col("net_amount"))).alias("old"),
            zero_if_null(_sum_for_year(year, F.col("net_amount"))).alias("new"),
        )
    )
    cells = replace_materialized(pair_totals, with_levels(pair_totals, star))
    slices = [*select_slices(cells, max_slices, tolerance), {}]
    rank = F.coalesce(
        *(
            F.when(holds(slice_), position)
            for position, slice_ in enumerate(slices, start=1)
        )
    )

    def lookup_by_rank(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("rank") - 1)

    change = F.col("new") - F.col("old")
    return (
        cells.groupBy(rank.alias("rank"))
        .agg(*sum_columns("old", "new"))
        .select(
            "rank",
            lookup_by_rank([describe(slice_) for slice_ in slices]).alias("slice"),
            *(
                lookup_by_rank([slice_.get(level) for slice_ in slices])
                .cast(cells.schema[level].dataType)
                .alias(level)
                for level in LEVELS
            ),
            F.col("old").alias(f"revenue_{base_year}"),
            F.col("new").alias(f"revenue_{year}"),
            change.alias("change"),
            safe_divide(change, F.abs("old")).alias("growth"),
            safe_divide(change, cells.agg(F.sum(change)).scalar()).alias(
                "share_of_change"
            ),
        )
        .orderBy("rank")
    )
