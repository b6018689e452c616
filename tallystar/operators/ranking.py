"""Ranking, top-k selection and exact percentiles.

Rows are ranked by descending measure with nulls first. Ties share a rank and leave a gap, as in
SQL ``RANK``.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.operators.grouping import count_by, sum_columns
from tallystar.operators.joins import null_safe_join
from tallystar.operators.ordered import Ordered
from tallystar.sources.scratch import materialize


def window_rank(measure: str, keys: Sequence[str] = ()) -> Column:
    """Return a plain window rank for groups known to be small. Otherwise use ``with_rank``."""
    return F.rank().over(Window.partitionBy(*keys).orderBy(F.desc_nulls_first(measure)))


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, measures: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact cumulative distribution, with one row per group and distinct value.

    ``n`` counts the rows with the value, ``n_before`` those with a lower value and ``n_total`` all
    rows in the group. Each of ``measures`` is summed in the same three ways. Equal values are
    pre-aggregated, so neither a large group nor a frequent value ends up in a single task.
    """
    value_counts = df.groupBy(*keys, value_col).agg(
        F.count("*").alias("n"), *sum_columns(*measures)
    )
    return Ordered.by(value_counts, keys, value_col).with_sums("n", *measures).rows()


def with_rank_and_sums(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Add each row's ``rank`` within its group, along with sums of ``measure``.

    ``sum_above`` covers higher-ranked rows, ``sum_tied`` rows of the same rank including the row
    itself, and ``sum_total`` the whole group. Groups may be of any size. ``df`` is scanned twice,
    so it should be materialized.
    """
    df = df.withColumn("_descending", -F.col(measure))
    ranks = cumulative_distribution(df, keys, "_descending", [measure]).select(
        *keys,
        "_descending",
        (F.col("n_before") + 1).alias("rank"),
        F.col(f"{measure}_before").alias("sum_above"),
        F.col(measure).alias("sum_tied"),
        F.col(f"{measure}_total").alias("sum_total"),
    )
    return null_safe_join(df, ranks, [*keys, "_descending"]).drop("_descending")


def with_rank(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Add each row's ``rank`` within its group, or its global rank if ``keys`` is empty."""
    return with_rank_and_sums(materialize(df), keys, measure).select(
        *df.columns, "rank"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], measure: str, k: int = 1
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank``, including ties.

    Spark also applies the limit within each partition, so only the local top rows are shuffled.
    """
    return df.withColumn("rank", window_rank(measure, keys)).where(F.col("rank") <= k)


def top_with_ties(df: DataFrame, measure: str, k: int) -> DataFrame:
    """Return the global top ``k`` rows by ``measure``, including ties."""
    df = materialize(df)
    top_values = df.select(measure).orderBy(F.desc_nulls_first(measure)).limit(k)
    return null_safe_join(df, top_values, measure, "left_semi")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute each group's non-null count ``n`` and ``p<percent>`` for percents from 1 to 100.

    Uses the nearest-rank method: the value at rank ``ceiling(n * percent / 100)``, without
    interpolation. Only the slices that contain a requested rank are sorted.
    """

    def contains_percentile(percent: int) -> Column:
        scaled_offset = F.col("n_total") * percent - F.col("n_before") * 100
        return (scaled_offset > 0) & (scaled_offset <= F.col("n") * 100)

    value_counts = count_by(
        df.where(F.isnotnull(value_col)), *keys, value_col, name="n"
    )
    slice_filter = reduce(or_, map(contains_percentile, percents))
    distribution = (
        Ordered.by(value_counts, keys, value_col)
        .with_sums("n", slices=slice_filter)
        .rows()
    )
    return distribution.groupBy(*keys).agg(
        F.max("n_total").alias("n"),
        *(
            F.min(F.when(contains_percentile(p), F.col(value_col))).alias(f"p{p}")
            for p in percents
        ),
    )
