"""Linear regression of quantity sold on discount."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.money import safe_divide
from tallystar.operators.grouping import sum_columns
from tallystar.warehouse.star import Star


def fit_discount_regressions(star: Star) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per category, with ``r_squared``.

    Moments are summed as integers, with discounts in basis points. This avoids floating-point
    cancellation and detects zero variance in discount or quantity exactly.
    """
    x = (F.col("discount_pct") * 100).cast("long")
    y = F.col("quantity").cast("long")
    terms = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    product_moments = (
        star.sales.where((y > 0) & x.isNotNull())
        .groupBy("product_id")
        .agg(
            *(
                F.sum(term.cast("decimal(28,0)")).alias(name)
                for name, term in terms.items()
            )
        )
    )
    moments = (
        star.with_product(product_moments, "category")
        .groupBy("category")
        .agg(*sum_columns(*terms))
    )

    def scaled_covariance(left: str, right: str) -> Column:
        return F.col("n") * F.col(left + right) - F.col(left) * F.col(right)

    intercept_numerator = F.col("y") * F.col("xx") - F.col("x") * F.col("xy")
    slope = safe_divide(scaled_covariance("x", "y"), scaled_covariance("x", "x"))
    return moments.select(
        "category",
        F.col("n").cast("long").alias("n_sales"),
        (slope * 100).alias("slope"),
        safe_divide(intercept_numerator, scaled_covariance("x", "x")).alias(
            "intercept"
        ),
        (
            slope
            * safe_divide(scaled_covariance("x", "y"), scaled_covariance("y", "y"))
        ).alias("r_squared"),
    )
