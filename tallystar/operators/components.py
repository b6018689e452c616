"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
shortens paths geometrically and uses only min aggregations and joins, so a node's adjacency list
is never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize, replace_materialized


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the output.
    """
    oriented_edges = edges.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    oriented_edges = materialize(oriented_edges.distinct())
    while not _has_converged(oriented_edges):
        oriented_edges = replace_materialized(
            oriented_edges, _small_star(_large_star(oriented_edges))
        )
    return oriented_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    larger_endpoint = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _min_neighbours(edges), "node")
    return joined.select(
        larger_endpoint.alias("node"), F.col("least").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("n_links"), F.max("points").alias("points")
    )
    return degrees.where((F.col("points") == 1) & (F.col("n_links") > 1)).isEmpty()
