"""Pairs of products that are bought together, with confidence and lift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.mining.baskets import (
    Baskets,
    split_into_tiles,
    links,
    explode_tiles,
    with_shared_wide_count,
)
from tallystar.operators.grouping import count_by, union_all, sum_columns
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize


def pair_affinity(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Return exact counts, confidence and lift for pairs in at least ``min_baskets`` baskets."""
    n_baskets = baskets.tiles.agg(F.count_distinct("invoice_id")).scalar()
    product_counts = count_by(explode_tiles(baskets.tiles), "product_id", name="n")
    product_counts = materialize(product_counts.where(F.col("n") >= min_baskets))
    pairs = _count_shared_baskets(baskets, product_counts, min_baskets).where(
        F.col("n_both") >= min_baskets
    )
    for side in ("a", "b"):
        pairs = lookup_join(pairs, product_counts.toDF(side, f"n_{side}"), side)
    n_both = F.col("n_both")
    n_a = F.col("n_a")
    n_b = F.col("n_b")
    return pairs.select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        n_both,
        n_a,
        n_b,
        (n_both / n_a).alias("confidence_a_to_b"),
        (n_both / n_b).alias("confidence_b_to_a"),
        (n_both / n_a * n_baskets / n_b).alias("lift"),
    )


def _count_shared_baskets(
    baskets: Baskets, frequent_products: DataFrame, min_baskets: int
) -> DataFrame:
    """Count the shared baskets (``n_both``) of every pair that could reach ``min_baskets``."""
    cooccurrences = links(
        _prune_infrequent_products(baskets.ordinary, frequent_products)
    )
    if baskets.wide is None:
        return count_by(cooccurrences, "a", "b", name="n_both")
    candidates = _wide_basket_candidate_pairs(baskets.wide, min_baskets)
    combined = union_all(
        [cooccurrences.withColumn("n", F.lit(1)), candidates.withColumn("n", F.lit(0))]
    )
    pairs = with_shared_wide_count(
        combined.groupBy("a", "b").agg(*sum_columns("n")), baskets.wide
    )
    return pairs.select("a", "b", (F.col("n") + F.col("n_wide")).alias("n_both"))


def _prune_infrequent_products(
    tiles: DataFrame, frequent_products: DataFrame
) -> DataFrame:
    """Remove infrequent products from split baskets, which generate large numbers of pairs."""
    split_tiles = tiles.where("is_split")
    if split_tiles.isEmpty():
        return tiles
    pruned = split_into_tiles(
        lookup_join(explode_tiles(split_tiles), frequent_products, "product_id"),
        "product_id",
    )
    return tiles.where(~F.col("is_split")).unionByName(pruned)


def _wide_basket_candidate_pairs(wide_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the pairs that could be frequent without co-occurring in any ordinary basket.

    Such a pair only needs to be generated from its smallest shared basket. A wide basket is therefore
    expanded only for products that also appear in at least ``min_baskets - 1`` larger baskets.
    """
    size_window = Window.partitionBy("product_id").orderBy(F.desc("size"), "invoice_id")
    size_rank = F.row_number().over(size_window)
    top_ranked = wide_items.withColumn("place", size_rank).where(
        F.col("place") < min_baskets
    )
    candidate_items = wide_items.join(
        top_ranked, ["invoice_id", "product_id"], "left_anti"
    )
    return links(split_into_tiles(candidate_items, "product_id"))
