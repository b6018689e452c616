"""Level-wise frequent itemset mining, extending itemsets by one product at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.grouping import count_by, union_all, sum_columns
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize, release, replace_materialized


def find_frequent_itemsets(
    invoice_lines: DataFrame, support_denominator: int = 1000, min_baskets: int = 5
) -> DataFrame:
    """Find all itemsets with support >= ``1 / support_denominator`` and count >= ``min_baskets``.

    Each frequent itemset is a ``prefix`` with, for each basket containing it, a ``tail`` of higher
    product IDs that could extend it. Tails only contain products that are frequent together with
    the parent prefix, so they shrink quickly. Even the initial tails are bounded for any basket
    size: the number of frequent products is at most ``support_denominator`` times the mean basket
    size.
    """
    basket_items = materialize(
        invoice_lines.select("invoice_id", "product_id").dropna().distinct()
    )
    n_baskets = basket_items.select("invoice_id").distinct().count()
    is_frequent = F.col("n") >= max(min_baskets, -(-n_baskets // support_denominator))
    empty_prefix = F.array().cast("array<long>").alias("prefix")

    level = materialize(
        count_by(basket_items, empty_prefix, "product_id", name="n").where(is_frequent)
    )
    tails = (
        lookup_join(basket_items, level, "product_id", "left_semi")
        .groupBy("invoice_id")
        .agg(F.sort_array(F.collect_list("product_id")).alias("tail"))
        .select(empty_prefix, "tail", F.lit(1).alias("n"))
    )
    levels, materialized = [level], basket_items
    while not level.isEmpty():
        tails = materialized = replace_materialized(
            materialized, _extend_prefixes(tails)
        )
        candidates = tails.select("prefix", F.explode("tail").alias("product_id"), "n")
        level = materialize(
            candidates.groupBy("prefix", "product_id")
            .agg(*sum_columns("n"))
            .where(is_frequent)
        )
        levels.append(level)
        tails = _filter_frequent(tails, level)
    release(materialized)

    itemset = F.array_append("prefix", F.col("product_id"))
    return union_all(levels).select(
        F.array_join(itemset.cast("array<string>"), ",").alias("product_ids"),
        F.array_size(itemset).alias("set_size"),
        F.col("n").alias("n_baskets"),
        (F.col("n") / max(n_baskets, 1)).alias("support"),
    )


def _extend_prefixes(tails: DataFrame) -> DataFrame:
    """Extend each prefix with each product in its tail, merging duplicates by summing ``n``."""
    return (
        tails.select("*", F.posexplode("tail").alias("place", "product_id"))
        .where(F.col("place") + 1 < F.array_size("tail"))
        .groupBy(
            F.array_append("prefix", F.col("product_id")).alias("prefix"),
            F.slice("tail", F.col("place") + 2, F.array_size("tail")).alias("tail"),
        )
        .agg(*sum_columns("n"))
    )


def _filter_frequent(tails: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    extensions = frequent_itemsets.groupBy("prefix").agg(
        F.collect_list("product_id").alias("frequent")
    )
    return lookup_join(
        tails, extensions.where(F.array_size("frequent") > 1), "prefix"
    ).select(
        "prefix", F.sort_array(F.array_intersect("tail", "frequent")).alias("tail"), "n"
    )
