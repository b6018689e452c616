"""Gap-free sequences of days, months or numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.money import zero_if_null


def date_bounds(df: DataFrame, date_col: str) -> Column:
    """Return the min (``first``) and max (``last``) of ``date_col`` as a scalar subquery."""
    return df.agg(
        F.struct(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    ).scalar()


def date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day from the min to the max of ``date_col``; empty if it has no values."""
    bounds = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    return bounds.select(
        F.explode(F.sequence(F.to_date("first"), F.to_date("last"))).alias(date_col)
    )


def fill_gaps(
    df: DataFrame, keys: Sequence[str], period_col: str, first: Column, last: Column
) -> DataFrame:
    """Return a row per group and period from ``first`` to ``last``, zero-filling missing values.

    ``df`` must have at most one row per group and period, all within the bounds. ``period_col`` is
    a date or integer column. All other columns except ``keys`` are treated as measures.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    start = F.when(F.lag(period_col).over(window).isNull(), first).otherwise(
        F.col(period_col)
    )
    end = F.coalesce(F.lead(period_col).over(window) - 1, last)
    exploded = df.withColumns({"_start": start, "_end": end}).withColumn(
        "_period", F.explode(F.sequence("_start", "_end"))
    )
    measures = [name for name in df.columns if name not in (*keys, period_col)]
    is_original = F.col("_period") == F.col(period_col)
    return exploded.select(
        *keys,
        F.col("_period").alias(period_col),
        *(
            zero_if_null(F.when(is_original, F.col(name))).alias(name)
            for name in measures
        ),
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_explode(df: DataFrame) -> DataFrame:
    """Spread even a small input across all shuffle partitions, since exploding will multiply it."""
    return df.repartition(get_shuffle_partitions(df))


def replicate_rows(
    df: DataFrame, count_col: str, index_col: str, block: int = 10_000
) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Counts must be positive. Copies beyond a row's first ``block`` are generated in blocks spread
    across all partitions. ``df`` is scanned twice, so it should be materialized.
    """
    extra_starts = F.sequence(
        F.lit(block + 1).cast("long"), F.col(count_col), F.lit(block)
    )
    extra_blocks = df.where(F.col(count_col) > block).withColumn(
        "_start", F.explode(extra_starts)
    )
    blocks = df.withColumn("_start", F.lit(1).cast("long")).unionByName(
        repartition_for_explode(extra_blocks)
    )
    indices = F.sequence(
        "_start", F.least(F.col("_start") + (block - 1), F.col(count_col))
    )
    return blocks.withColumn(index_col, F.explode(indices)).drop("_start")
