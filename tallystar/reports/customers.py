"""Customer reports.

Sales are aggregated to one row per buyer and day or month before applying window functions, so
window partition sizes are bounded by the calendar even when sales are skewed toward one account.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.ages import age_band
from tallystar.functions.dates import month_index, month_start
from tallystar.functions.money import NET_TYPE, zero_if_null, safe_divide
from tallystar.operators.grouping import sum_columns
from tallystar.operators.ranking import cumulative_distribution
from tallystar.operators.series import fill_gaps
from tallystar.sources.scratch import materialize
from tallystar.warehouse.star import Star, totals


def recency_frequency_monetary(star: Star) -> DataFrame:
    """Return each buyer's days since last purchase, number of purchase days and total spend."""
    buyers = (
        star.totals("customer_id", "sale_date")
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_sale"),
            F.count("*").alias("frequency"),
            zero_if_null(F.sum("revenue")).alias("monetary"),
        )
    )
    recency = F.datediff(star.span["last"], "last_sale").alias("recency")
    return buyers.select("customer_id", recency, "frequency", "monetary")


def rfm_scores(star: Star, n_buckets: int = 5) -> DataFrame:
    """Score each buyer's recency, frequency and spend by the share of buyers ranked below them."""
    buyers = materialize(recency_frequency_monetary(star))
    metrics = {
        "r_score": -F.col("recency"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    scored = buyers.withColumns(
        {score_col: metric.cast(NET_TYPE) for score_col, metric in metrics.items()}
    )
    distribution = cumulative_distribution(
        scored.unpivot([], list(metrics), "score", "merit"), ["score"], "merit"
    )
    bucket = 1 + F.call_function("div", F.col("n_before") * n_buckets, F.col("n_total"))
    thresholds = (
        distribution.groupBy("score", bucket.cast("int").alias("grade"))
        .agg(F.min("merit").alias("merit"))
        .collect()
    )
    # Scores are non-decreasing in the metric, so only each bucket's lower bound is needed.
    for score_col in metrics:
        eligible_scores = [
            F.when(F.col(score_col) >= threshold.merit, threshold.grade)
            for threshold in thresholds
            if threshold.score == score_col
        ]
        scored = scored.withColumn(
            score_col, F.array_max(F.array(F.lit(1), *eligible_scores))
        )
    return scored


def cohort_retention(star: Star) -> DataFrame:
    """Return monthly active buyers, retention and revenue by first-purchase month cohort."""
    monthly_activity = star.totals(
        "customer_id", month_index("sale_date").alias("period")
    )
    cohort_totals = (
        monthly_activity.withColumn(
            "cohort", F.min("period").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", "period")
        .agg(F.count("*").alias("n_active"), *sum_columns("revenue"))
    )
    last_month = month_index(star.span["last"])
    cohort_months = fill_gaps(
        cohort_totals, ["cohort"], "period", F.col("cohort"), last_month
    )
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort"))
    return cohort_months.withColumn("cohort_size", cohort_size).select(
        month_start("cohort").alias("cohort_month"),
        (F.col("period") - F.col("cohort")).alias("months_since"),
        "cohort_size",
        "n_active",
        safe_divide("n_active", "cohort_size").alias("retention"),
        "revenue",
    )


def rolling_buyers(
    star: Star, window_days: tuple[int, ...] = (1, 30, 365)
) -> DataFrame:
    """Return daily counts of new buyers and exact distinct buyers in each trailing window.

    A buyer is active from each purchase until their next purchase or until the window length has
    elapsed, whichever is first. A buyer's intervals never overlap, so a running sum of start and
    end events gives the distinct counts without exploding each sale into every window.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("sale_date")
    purchase_days = (
        star.sales.select("customer_id", "sale_date")
        .distinct()
        .withColumn("is_first", F.lag("sale_date").over(customer_window).isNull())
        .withColumn("next_visit", F.lead("sale_date").over(customer_window))
    )
    end_dates = [
        F.least(F.col("sale_date") + n_days, "next_visit") for n_days in window_days
    ]
    is_start = F.col("event") == 0
    events = (
        purchase_days.select(
            "is_first",
            F.posexplode(F.array("sale_date", *end_dates)).alias("event", "day"),
        )
        .groupBy(F.col("day").alias("sale_date"))
        .agg(
            F.count_if(is_start & F.col("is_first")).alias("new_buyers"),
            *(
                (F.count_if(is_start) - F.count_if(F.col("event") == end_index)).alias(
                    f"step_{n_days}"
                )
                for end_index, n_days in enumerate(window_days, start=1)
            ),
        )
    )
    cumulative_window = Window.orderBy("sale_date")
    daily_events = star.calendar.join(events, "sale_date", "left")
    return daily_events.select(
        "sale_date",
        zero_if_null("new_buyers").alias("new_buyers"),
        *(
            F.sum(zero_if_null(f"step_{n_days}"))
            .over(cumulative_window)
            .alias(f"buyers_{n_days}d")
            for n_days in window_days
        ),
    )


def age_band_drift(star: Star) -> DataFrame:
    """Aggregate yearly sales by the buyer's current age band and age band at the time of sale."""
    band_at_sale = age_band("age", unknown="unknown").alias("band_at_sale")
    buyer_totals = totals(star.aged_sales, "customer_id", "year", band_at_sale)
    return (
        star.with_buyer(buyer_totals, "age_band")
        .groupBy("year", "age_band", "band_at_sale")
        .agg(F.count("*").alias("n_customers"), *sum_columns("n_sales", "revenue"))
    )
