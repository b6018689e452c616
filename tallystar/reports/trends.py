"""Revenue time series. Windows run over days or months, so the calendar bounds partition size."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallystar.functions.dates import day_name, month_index, month_start
from tallystar.functions.money import zero_if_null, safe_divide
from tallystar.operators.series import fill_gaps
from tallystar.warehouse.star import Star


def _growth_rate(lag_periods: int, window: WindowSpec) -> Column:
    prior_revenue = F.lag("revenue", lag_periods).over(window)
    return safe_divide(F.col("revenue") - prior_revenue, F.abs(prior_revenue))


def monthly_growth(star: Star) -> DataFrame:
    """Compute monthly and year-to-date revenue per category, with MoM and YoY growth."""
    monthly_totals = star.category_totals(month_index("sale_date").alias("period"))
    monthly_series = fill_gaps(
        monthly_totals.select("category", "period", "revenue"),
        ["category"],
        "period",
        month_index(star.span["first"]),
        month_index(star.span["last"]),
    ).withColumns(
        {"year": F.year(month_start("period")), "month": F.month(month_start("period"))}
    )
    category_window = Window.partitionBy("category").orderBy("period")
    ytd_window = Window.partitionBy("category", "year").orderBy("period")
    return monthly_series.select(
        "category",
        "year",
        "month",
        "revenue",
        F.sum("revenue").over(ytd_window).alias("revenue_ytd"),
        _growth_rate(1, category_window).alias("month_growth"),
        _growth_rate(12, category_window).alias("year_growth"),
    )


def moving_averages(star: Star, window_sizes: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Compute daily revenue per country, with a trailing average for each window size in days."""
    daily_totals = (
        star.with_buyer(star.sales, "country")
        .groupBy("country", "sale_date")
        .agg(F.sum("net_amount").alias("revenue"))
    )
    daily_series = fill_gaps(
        daily_totals, ["country"], "sale_date", star.span["first"], star.span["last"]
    )

    def moving_average(n_days: int) -> Column:
        window = (
            Window.partitionBy("country")
            .orderBy("sale_date")
            .rowsBetween(1 - n_days, 0)
        )
        return safe_divide(F.sum("revenue").over(window), F.count("*").over(window))

    return daily_series.withColumns(
        {f"avg_{n_days}d": moving_average(n_days) for n_days in window_sizes}
    )


def weekday_profile(star: Star, language: str = "fr") -> DataFrame:
    """Compute average daily revenue by quarter and weekday, including days with no sales."""
    daily_totals = star.calendar.join(star.totals("sale_date"), "sale_date", "left")
    return (
        daily_totals.groupBy(
            "year", "quarter", day_name("sale_date", language).alias("day_name")
        )
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(F.isnull("n_sales")).alias("n_idle_days"),
            zero_if_null(F.sum("revenue")).alias("revenue"),
        )
        .withColumn("avg_daily_revenue", safe_divide("revenue", "n_days"))
    )
