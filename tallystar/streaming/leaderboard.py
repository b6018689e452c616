"""A streaming weekly leaderboard of products by units sold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import week_from_jan1
from tallystar.operators.grouping import sum_columns
from tallystar.operators.joins import lookup_join, null_safe_join
from tallystar.operators.ranking import top_per_group
from tallystar.sources.tables import Table, partition_by_columns
from tallystar.streaming.feed import StreamingPipeline
from tallystar.warehouse.dimensions import product_dimension

_WEEK_KEY = ("year", "week")


def build_leaderboard_pipeline(
    lines: DataFrame, products: DataFrame, folder: str, k: int = 3
) -> StreamingPipeline:
    """Build a pipeline that ranks the top ``k`` products by units per load week, including ties.

    Returns can drop a product out of the top ``k``, so units are stored for all products. Each
    batch appends its partial sums, and only the affected weeks are re-aggregated and re-ranked.
    """
    weekly_units = Table(
        lines.sparkSession, f"{folder}/weekly_units", partition_by_columns(*_WEEK_KEY)
    )
    leaderboard = Table(lines.sparkSession, f"{folder}/leaderboard")
    product_names = product_dimension(products).select("id", "name")
    load_date = F.to_date("loaded_at")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_units = batch_df.where(F.isnotnull("quantity")).select(
            F.year(load_date).alias("year"),
            week_from_jan1(load_date).alias("week"),
            F.col("product_id").alias("id"),
            F.col("quantity").alias("total_quantity"),
        )
        weekly_units.append(
            lookup_join(
                _aggregate_weekly_units(batch_units), product_names, "id", "left_semi"
            ),
            batch_id,
        )
        totals = _aggregate_weekly_units(
            weekly_units.read(weekly_units.partitions_of(batch_units))
        )
        top_products = lookup_join(
            top_per_group(totals, _WEEK_KEY, "total_quantity", k), product_names, "id"
        )
        top_products = top_products.select(
            *_WEEK_KEY, "id", "name", "total_quantity", "rank"
        )
        if leaderboard.exists():
            affected_weeks = batch_units.select(*_WEEK_KEY).distinct()
            top_products = top_products.unionByName(
                null_safe_join(
                    leaderboard.read(), affected_weeks, _WEEK_KEY, "left_anti"
                )
            )
        leaderboard.replace(top_products, batch_id)

    return StreamingPipeline(
        lines, folder, apply_batch, leaderboard.read, growing=[weekly_units]
    )


def _aggregate_weekly_units(df: DataFrame) -> DataFrame:
    return df.groupBy(*_WEEK_KEY, "id").agg(*sum_columns("total_quantity"))
