"""Product centrality in the co-purchase graph, where edges connect products that share a basket."""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.money import zero_if_null
from tallystar.mining.baskets import (
    Baskets,
    basket_sizes,
    split_into_tiles,
    links,
    explode_tiles,
    with_shared_wide_count,
)
from tallystar.operators.grouping import count_by, union_all, sum_columns
from tallystar.operators.joins import lookup_join
from tallystar.session import run_concurrently
from tallystar.sources.scratch import materialize, replace_materialized
from tallystar.sources.upserts import cached

# A block with this many basket items needs a few hundred megabytes of task memory.
_MEMBERS_PER_BLOCK = 8_000_000


def centrality(
    baskets: Baskets, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each connected product's degree and its PageRank, weighted by shared baskets."""
    degrees, scores = run_concurrently(
        baskets.tiles.sparkSession,
        lambda: materialize(_count_neighbours(baskets)),
        lambda: _page_rank(baskets.tiles, iterations, damping),
    )
    return degrees.join(scores, "product_id").select(
        "product_id", "n_neighbours", "score"
    )


def _page_rank(tiles: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank without building the edge list, in time linear in the invoice lines.

    Each product contributes its score divided by its weighted degree to each of its baskets, and
    receives each basket's total minus its own contribution. Baskets are hash-partitioned into
    blocks once and cached, so an iteration shuffles one value to and from each block containing
    the product. Only split baskets, which may not fit in a task, are joined on every iteration.
    """
    n_items, has_split_baskets = tiles.agg(
        zero_if_null(F.sum(F.size("items"))), F.max("is_split")
    ).first()
    n_cores = tiles.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(n_cores, ceil(n_items / _MEMBERS_PER_BLOCK))
    # Use more partitions than blocks to reduce hash collisions.
    n_partitions = 4 * n_blocks
    block_id = (
        F.pmod(F.xxhash64("invoice_id"), F.lit(n_blocks)).cast("int").alias("block")
    )
    unsplit_tiles = tiles.where(~F.col("is_split")).select(block_id, "items")
    split_tiles = tiles.where("is_split")
    with cached(
        unsplit_tiles.repartition(n_partitions, "block").sortWithinPartitions("block")
    ) as blocks:
        products = materialize(_linked_products(blocks, split_tiles))
        uniform_score = 1 / max(products.count(), 1)
        scores = replace_materialized(
            products, products.withColumn("score", F.lit(uniform_score))
        )
        contribution = F.col("score") / F.col("weight")
        next_score = (1 - damping) * uniform_score + damping * (
            F.col("pot") - F.col("n_baskets") * contribution
        )
        for _ in range(iterations):
            contributions = scores.select(
                "product_id", contribution.alias("pot"), "blocks"
            )
            outgoing = contributions.select(
                F.explode("blocks").alias("block"), "product_id", "pot"
            )
            incoming = (
                blocks.groupBy("block")
                .cogroup(outgoing.repartition(n_partitions, "block").groupBy("block"))
                .applyInArrow(
                    _make_block_contribution_fn(), "product_id long, pot double"
                )
            )
            if has_split_baskets:
                incoming = incoming.unionByName(
                    _split_basket_contributions(
                        split_tiles, contributions.drop("blocks")
                    )
                )
            updated = scores.join(
                incoming.groupBy("product_id").agg(*sum_columns("pot")), "product_id"
            )
            scores = replace_materialized(
                scores, updated.withColumn("score", next_score).drop("pot")
            )
    return scores


def _linked_products(blocks: DataFrame, split_tiles: DataFrame) -> DataFrame:
    """Return each connected product's basket count, total edge ``weight`` and ``blocks``."""
    unsplit_tiles = blocks.withColumn("size", F.array_size("items"))
    return (
        explode_tiles(
            union_all(
                [
                    unsplit_tiles,
                    lookup_join(split_tiles, basket_sizes(split_tiles), "invoice_id"),
                ]
            )
        )
        .groupBy("product_id", "block")
        .agg(F.count("*").alias("n_baskets"), F.sum(F.col("size") - 1).alias("weight"))
        .groupBy("product_id")
        .agg(
            *sum_columns("n_baskets", "weight"),
            F.sort_array(F.collect_list("block")).alias("blocks"),
        )
        .where(F.col("weight") > 0)
    )


def _make_block_contribution_fn() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-block contribution UDF as a closure, so executors don't need this package."""

    def sum_contributions(baskets: pa.Table, contributions: pa.Table) -> pa.Table:
        product_ids = contributions["product_id"]
        n_products = contributions.num_rows
        sizes = pc.list_value_length(baskets["items"]).to_numpy()
        # Isolated products have no contribution, so map them to a trailing sentinel index.
        indices = (
            pc.index_in(pc.list_flatten(baskets["items"]), product_ids)
            .fill_null(n_products)
            .to_numpy()
        )
        outgoing = np.append(contributions["pot"].to_numpy(), 0.0)[indices]
        basket_totals = np.add.reduceat(outgoing, np.cumsum(sizes) - sizes)
        incoming = np.bincount(
            indices, np.repeat(basket_totals, sizes), n_products + 1
        )[:n_products]
        return pa.table({"product_id": product_ids.cast(pa.int64()), "pot": incoming})

    return sum_contributions


def _split_basket_contributions(
    split_tiles: DataFrame, contributions: DataFrame
) -> DataFrame:
    basket_totals = (
        lookup_join(explode_tiles(split_tiles), contributions, "product_id")
        .groupBy("invoice_id")
        .agg(*sum_columns("pot"))
    )
    return explode_tiles(lookup_join(split_tiles, basket_totals, "invoice_id")).select(
        "product_id", "pot"
    )


def _count_neighbours(baskets: Baskets) -> DataFrame:
    """Count each product's neighbours, by equivalence class in wide baskets and pairwise otherwise."""
    edges = links(baskets.ordinary).distinct()
    if baskets.wide is None:
        return _degrees(edges)
    ordinary_degrees = _degrees(
        with_shared_wide_count(edges, baskets.wide).where(F.col("n_wide") == 0)
    )
    partial_degrees = ordinary_degrees.unionByName(_count_wide_neighbours(baskets.wide))
    return partial_degrees.groupBy("product_id").agg(*sum_columns("n_neighbours"))


def _degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("product_id"))
    return count_by(endpoints, "product_id", name="n_neighbours")


def _count_wide_neighbours(wide_items: DataFrame) -> DataFrame:
    """Count the other products that share a wide basket with each product.

    Products in the same set of wide baskets form an equivalence class (``kind``), identified by a
    128-bit digest of those baskets. Pairs are generated between classes rather than products.
    """
    digest = [F.bit_xor(F.xxhash64(F.lit(seed), "invoice_id")) for seed in range(2)]
    product_classes = materialize(
        wide_items.groupBy("product_id").agg(F.concat_ws(" ", *digest).alias("kind"))
    )
    basket_classes = (
        lookup_join(wide_items, product_classes, "product_id")
        .select("invoice_id", "kind")
        .distinct()
    )
    class_edges = links(split_into_tiles(basket_classes, "kind"))
    symmetric_edges = (
        class_edges.union(class_edges.select("b", "a")).distinct().toDF("kind", "other")
    )
    class_sizes = count_by(product_classes, "kind", name="n")
    inter_class_counts = lookup_join(
        symmetric_edges, class_sizes.withColumnRenamed("kind", "other"), "other"
    ).select("kind", "n")
    intra_class_counts = class_sizes.withColumn("n", F.col("n") - 1)
    class_degrees = (
        intra_class_counts.union(inter_class_counts)
        .groupBy("kind")
        .agg(F.sum("n").alias("n_neighbours"))
    )
    return lookup_join(product_classes, class_degrees, "kind").select(
        "product_id", "n_neighbours"
    )
