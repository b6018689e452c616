"""Daily demand forecasts per category, based on weekday, month, closure days and recent level."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallystar.functions.money import zero_if_null
from tallystar.operators.grouping import sum_columns
from tallystar.operators.joins import lookup_join
from tallystar.operators.series import fill_gaps
from tallystar.sources.scratch import materialize
from tallystar.warehouse.star import Star

BASELINE_DAYS = 365
# Pseudo-count added to observed and expected units to shrink low-volume factors toward 1.
_PRIOR_UNITS = 100.0


def forecast_demand(star: Star, first_day: date, last_day: date) -> DataFrame:
    """Forecast daily units per category for a period, training only on earlier dates.

    Weekday and monthly seasonality and annual closure days are estimated from total sales, then
    scaled by each category's share, monthly seasonality and level over the last year. The output
    also includes actual units and a constant baseline, the last year's daily mean.
    """
    sale_date = F.col("sale_date")
    is_training = sale_date < first_day
    in_last_year = is_training & (sale_date >= first_day - timedelta(BASELINE_DAYS))
    daily_sales = materialize(
        star.category_totals("sale_date")
        .where(sale_date <= last_day)
        .select(
            "category", "sale_date", "n_sales", F.col("total_quantity").alias("units")
        )
    )
    start_date = F.least(daily_sales.agg(F.min(sale_date)).scalar(), F.lit(first_day))
    series = fill_gaps(
        daily_sales, ["category"], "sale_date", start_date, F.lit(last_day)
    )
    seasonality = _estimate_seasonality(
        series.groupBy("sale_date").agg(*sum_columns("n_sales", "units")), is_training
    )

    by_category = Window.partitionBy("category")
    share = F.try_divide(
        _total("units", is_training, by_category),
        _total("expected", is_training, by_category),
    )
    forecasts = (
        lookup_join(series, seasonality, "sale_date")
        .withColumn("expected", F.col("expected") * F.greatest(share, F.lit(0.0)))
        .withColumn(
            "expected",
            _apply_seasonal_factor(is_training, "category", F.month(sale_date)),
        )
        .withColumn("forecast_units", _apply_seasonal_factor(in_last_year, "category"))
        .withColumn(
            "baseline_units", _total("units", in_last_year, by_category) / BASELINE_DAYS
        )
        .withColumn("past_sales", _total("n_sales", is_training, by_category))
    )
    return forecasts.where(~is_training & (F.col("past_sales") > 0)).select(
        "category",
        "sale_date",
        F.col("units").alias("actual_units"),
        "baseline_units",
        "forecast_units",
    )


def _total(column: str, date_filter: Column, window: WindowSpec) -> Column:
    return zero_if_null(F.sum(F.when(date_filter, F.col(column))).over(window))


def _apply_seasonal_factor(
    date_filter: Column, *partition_cols: Column | str
) -> Column:
    """Scale ``expected`` by its group's smoothed observed/expected ratio within ``date_filter``."""
    window = Window.partitionBy(*partition_cols)
    observed_units = (
        F.greatest(_total("units", date_filter, window), F.lit(0)) + _PRIOR_UNITS
    )
    expected_units = _total("expected", date_filter, window) + _PRIOR_UNITS
    return F.col("expected") * observed_units / expected_units


def _estimate_seasonality(daily_totals: DataFrame, is_training: Column) -> DataFrame:
    """Estimate total ``expected`` units per day. Dates with no sales in any past year are closures."""
    sale_date = F.col("sale_date")
    by_month_day = Window.partitionBy(F.month(sale_date), F.dayofmonth(sale_date))
    is_closed = (F.count_if(is_training).over(by_month_day) > 1) & (
        _total("n_sales", is_training, by_month_day) == 0
    )
    open_day_mean = F.avg(F.when(is_training & ~F.col("closed"), F.col("units")))
    weekday_mean = F.greatest(
        open_day_mean.over(Window.partitionBy(F.weekday(sale_date))), F.lit(0.0)
    )
    return (
        daily_totals.withColumn("closed", is_closed)
        .withColumn("expected", F.when(F.col("closed"), 0.0).otherwise(weekday_mean))
        .select(
            "sale_date",
            _apply_seasonal_factor(is_training, F.month(sale_date)).alias("expected"),
        )
    )
