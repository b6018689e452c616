"""Baskets and the product pairs that co-occur in them.

A basket is the set of products on one invoice. It is stored as *tiles*: arrays of at most a few
hundred ``items``, so that no single row or task holds an entire large basket.

A basket of n products generates O(n^2) pairs, so one invoice covering much of the catalogue would
dominate the job. Wide baskets are therefore not expanded, however many there are. Their
co-occurrences are looked up for candidate pairs only, which keeps all counts exact.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.money import zero_if_null
from tallystar.operators.grouping import count_by
from tallystar.operators.joins import lookup_join
from tallystar.operators.series import repartition_for_explode
from tallystar.sources.scratch import materialize, replace_materialized

TILE_SIZE = 256
WIDE_BASKET_THRESHOLD = 750


@dataclass(frozen=True)
class Baskets:
    """The ``tiles`` of all baskets, the tiles of ``ordinary`` ones and the items of ``wide`` ones.

    ``wide`` has one row per ``invoice_id`` and ``product_id``, along with the basket's ``size``.
    It is None if there are no wide baskets.
    """

    tiles: DataFrame
    ordinary: DataFrame
    wide: DataFrame | None

    @classmethod
    def of(
        cls,
        invoice_lines: DataFrame,
        tile_size: int = TILE_SIZE,
        wide_threshold: int = WIDE_BASKET_THRESHOLD,
    ) -> "Baskets":
        """Build baskets from invoice lines. The size parameters affect performance, not results."""
        tiles = split_into_tiles(invoice_lines, "product_id", tile_size)
        unsplit_tiles = tiles.where(~F.col("is_split"))
        split_tiles = tiles.where("is_split")
        wide_sizes = basket_sizes(split_tiles).where(F.col("size") >= wide_threshold)
        if wide_sizes.isEmpty():
            return cls(tiles, tiles, None)
        ordinary = unsplit_tiles.unionByName(
            lookup_join(split_tiles, wide_sizes, "invoice_id", "left_anti")
        )
        wide_items = explode_tiles(
            lookup_join(split_tiles, wide_sizes, "invoice_id")
        ).drop("tile", "is_split")
        return cls(tiles, ordinary, materialize(wide_items))


def split_into_tiles(
    lines: DataFrame, item_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Collect each invoice's distinct items into one sorted array, or several if ``is_split``."""
    lines = lines.select("invoice_id", item_col).dropna()
    large_invoices = materialize(
        count_by(lines, "invoice_id").where(F.col("n_rows") > tile_size)
    )
    tile_id = F.pmod(F.xxhash64(item_col), F.ceil(F.col("n_rows") / tile_size))
    return replace_materialized(
        large_invoices,
        lookup_join(lines, large_invoices, "invoice_id", "left")
        .groupBy("invoice_id", tile_id.alias("tile"))
        .agg(F.sort_array(F.collect_set(item_col)).alias("items"))
        .withColumn("is_split", F.isnotnull("tile")),
    )


def basket_sizes(tiles: DataFrame) -> DataFrame:
    """Return the ``size`` of each invoice's basket."""
    return tiles.groupBy("invoice_id").agg(F.sum(F.array_size("items")).alias("size"))


def explode_tiles(tiles: DataFrame) -> DataFrame:
    """Explode each tile into one row per ``product_id``."""
    return tiles.withColumn("product_id", F.explode("items")).drop("items")


def with_shared_wide_count(pairs: DataFrame, wide_items: DataFrame) -> DataFrame:
    """Add ``n_wide``, the number of wide baskets containing both ``a`` and ``b``, to distinct pairs.

    For each pair, only the baskets of the product with fewer wide baskets are probed for the other.
    """
    pairs = materialize(pairs)
    counts = count_by(wide_items, "product_id")
    candidates = pairs.select("a", "b")
    for side in ("a", "b"):
        candidates = lookup_join(candidates, counts.toDF(side, f"n_{side}"), side)
    ordered_pair = F.when(F.col("n_a") <= F.col("n_b"), F.array("a", "b")).otherwise(
        F.array("b", "a")
    )
    probes = lookup_join(
        candidates.withColumn("product_id", ordered_pair[0]), wide_items, "product_id"
    ).select("a", "b", "invoice_id", ordered_pair[1].alias("product_id"))
    matches = lookup_join(probes, wide_items, ["invoice_id", "product_id"], "left_semi")
    shared_counts = count_by(matches, "a", "b", name="n_wide")
    return pairs.join(shared_counts, ["a", "b"], "left").withColumn(
        "n_wide", zero_if_null("n_wide")
    )


def links(tiles: DataFrame) -> DataFrame:
    """Return co-occurring item pairs with ``a`` < ``b``, one row per basket containing both.

    Each unit of work covers one or two tiles. Tile pairs from split baskets are repartitioned
    across all tasks.
    """
    later_items = F.slice("items", F.col("place") + 2, F.array_size("items"))
    within_tile_pairs = tiles.select(
        "items", F.posexplode("items").alias("place", "a")
    ).select("a", F.explode(later_items).alias("b"))
    split_tiles = tiles.where("is_split")
    earlier_tiles = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tile") - 1))
    probes = split_tiles.where(F.col("tile") > 0).select(
        "invoice_id", F.col("items").alias("others"), earlier_tiles.alias("tile")
    )
    cross_tile_pairs = (
        repartition_for_explode(
            lookup_join(probes, split_tiles, ["invoice_id", "tile"])
        )
        .select("others", F.explode("items").alias("one"))
        .select("one", F.explode("others").alias("other"))
        .select(
            F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
        )
    )
    return within_tile_pairs.unionByName(cross_tile_pairs)
