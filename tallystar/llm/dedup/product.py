"""Set similarity join by block multiplication of the set-by-shingle matrix with its transpose.

Shingles that occur in only one set are dropped, and sets left with fewer shingles than the minimum
overlap are pruned. The rest are partitioned into bounded-size blocks that co-locate likely matches.
A set is compared only with blocks that pass the length and prefix filters, and every pair of sets
belongs to exactly one tile (a pair of blocks).
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.dedup.tiles import LINK_FIELDS, link_tile
from tallystar.operators.components import find_connected_components
from tallystar.operators.grouping import count_by
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize, release, replace_materialized

BLOCK_ROWS = 1024
# A set with more shingles than this counts as multiple rows toward the block size.
_SHINGLES_PER_ROW = 1024
_NO_CLUSTER = -1
_TILE_KEYS = ("left_block", "right_block")


@dataclass(frozen=True)
class BlockedProduct:
    """Links sets with Jaccard similarity >= ``threshold``, in blocks of about ``block_rows`` sets.

    With ``count_links``, all blocks of a near-duplicate cluster must be compared pairwise.
    Otherwise, a cluster is first connected within its blocks, then compared only with outside sets.
    """

    threshold: Fraction
    block_rows: int = BLOCK_ROWS
    count_links: bool = True

    def links(self, sets: DataFrame) -> DataFrame:
        """Compute and materialize the links between similar sets.

        ``sets`` must be materialized, with ``set_id``, ``n_copies``, ``shingles`` and
        ``n_shingles`` columns.
        """
        matrix = materialize(self._matrix(sets))
        members = materialize(self._gathered(matrix))
        if not self.count_links:
            members = self._with_crowds(members, matrix)
        blocks = self._salted(members).select(
            "set_id", "crowd", _assign_block(0).alias("block")
        )
        matrix = replace_materialized(matrix, matrix.join(blocks, "set_id"))
        cluster_links = members.where(F.col("crowd") != _NO_CLUSTER).select(
            "set_id", "crowd", F.lit(1)
        )
        links = materialize(self._multiply(self._tiles(matrix)).union(cluster_links))
        release(matrix, members)
        return links

    def _least_shared(self, size_col: str) -> Column:
        """Return the minimum overlap for a match, which is also a matching set's minimum size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        scaled = F.col(size_col).cast("long") * numerator + denominator - 1
        return F.call_function("div", scaled, F.lit(denominator)).cast("int")

    def _matrix(self, sets: DataFrame) -> DataFrame:
        """Return each set's ``shared`` shingles, rarest first, and its ``prefix`` for filtering."""
        sizes = sets.select("set_id", "n_copies", "n_shingles")
        entries = sets.select("set_id", F.explode("shingles").alias("shingle"))
        shared_shingles = count_by(entries, "shingle", name="n_sets").where(
            F.col("n_sets") > 1
        )
        sorted_shingles = F.sort_array(F.collect_list(F.struct("n_sets", "shingle")))[
            "shingle"
        ]
        overlap_slack = F.size("shared") - self._least_shared("n_shingles")
        return (
            lookup_join(entries, shared_shingles, "shingle")
            .groupBy("set_id")
            .agg(sorted_shingles.alias("shared"))
            .join(sizes, "set_id")
            .where(overlap_slack >= 0)
            .withColumn("prefix", F.slice("shared", 1, overlap_slack + 1))
        )

    def _gathered(self, matrix: DataFrame) -> DataFrame:
        """Return candidate sets with their ``leader``, the lowest ID sharing a prefix shingle."""
        row_weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_ROW).alias("room")
        entries = matrix.select(
            "set_id", row_weight, F.explode("prefix").alias("shingle")
        )
        leaders = (
            entries.groupBy("shingle")
            .agg(F.min("set_id").alias("leader"), F.count("*").alias("n_sets"))
            .where(F.col("n_sets") > 1)
        )
        return (
            lookup_join(entries, leaders, "shingle")
            .groupBy("set_id", "room")
            .agg(
                F.min("leader").alias("leader"),
                F.lit(_NO_CLUSTER).cast("long").alias("crowd"),
            )
        )

    def _salted(self, members: DataFrame) -> DataFrame:
        n_blocks = F.ceil(F.sum("room") / self.block_rows).alias("n_blocks")
        return lookup_join(members, members.groupBy("leader").agg(n_blocks), "leader")

    def _with_crowds(self, members: DataFrame, matrix: DataFrame) -> DataFrame:
        """Assign a cluster ID (``crowd``) and dedicated blocks to components that fill a block.

        Each large leader group is hashed into blocks with two seeds, and each block is self-joined.
        """
        large_groups = self._salted(members).where(F.col("n_blocks") > 1)
        if large_groups.isEmpty():
            return members
        partitioned = matrix.join(large_groups, "set_id").withColumn(
            "left_block", F.explode(F.array(_assign_block(1), _assign_block(2)))
        )
        tiles = partitioned.withColumns(
            {"right_block": F.col("left_block"), "on_left": F.lit(True)}
        )
        links = materialize(self._multiply(tiles))
        roots = find_connected_components(links, "set_id", "linked_to")
        large_components = count_by(roots, "root").where(
            F.col("n_rows") >= self.block_rows
        )
        non_root_nodes = lookup_join(
            roots, large_components, "root", "left_semi"
        ).select("node", "root")
        clusters = non_root_nodes.union(large_components.select("root", "root")).toDF(
            "set_id", "root"
        )
        updates = {
            "crowd": F.coalesce("root", "crowd"),
            "leader": F.coalesce(F.bitwise_not("root"), "leader"),
        }
        reassigned = materialize(
            members.join(clusters, "set_id", "left").withColumns(updates).drop("root")
        )
        release(members, links, roots)
        return reassigned

    def _tiles(self, matrix: DataFrame) -> DataFrame:
        """Replicate each set to every tile in which it may have a new match."""
        entries = matrix.withColumn("shingle", F.explode("prefix"))
        inverted_index = entries.groupBy(
            "shingle",
            F.col("block").alias("other"),
            F.col("crowd").alias("other_crowd"),
        ).agg(
            F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest")
        )
        probe_keys = inverted_index.select(
            "shingle", F.col("other_crowd").alias("crowd")
        ).distinct()
        candidate_blocks = lookup_join(inverted_index, probe_keys, "shingle").where(
            (F.col("crowd") == _NO_CLUSTER) | (F.col("crowd") != F.col("other_crowd"))
        )
        set_block_pairs = (
            lookup_join(entries, candidate_blocks, ["shingle", "crowd"])
            .where(F.col("largest") >= self._least_shared("n_shingles"))
            .where(F.col("n_shingles") >= self._least_shared("smallest"))
            .select("set_id", "other")
            .distinct()
        )
        tile_columns = {
            "left_block": F.least("block", "other"),
            "right_block": F.greatest("block", "other"),
            "on_left": F.col("block") <= F.col("other"),
        }
        return matrix.join(set_block_pairs, "set_id").withColumns(tile_columns)

    def _multiply(self, tiles: DataFrame) -> DataFrame:
        rows = tiles.select(
            *_TILE_KEYS, "on_left", "set_id", "n_copies", "n_shingles", "shared"
        )
        return rows.groupBy(*_TILE_KEYS).applyInArrow(
            lambda tile: link_tile(tile, self.threshold), LINK_FIELDS
        )


def _assign_block(seed: int) -> Column:
    """Hash a set to one of its leader's ``n_blocks``. Each ``seed`` partitions sets differently."""
    salt = F.pmod(F.xxhash64("set_id", F.lit(seed)), F.col("n_blocks"))
    return F.xxhash64("leader", salt, F.lit(seed))
