"""Cluster overlapping postal codes and cities into areas that roll up cleanly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.components import find_connected_components
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize


def cluster_postal_city_pairs(locations: DataFrame) -> DataFrame:
    """Return each (postal code, city) pair with the id and size of its cluster.

    Pairs that share a postal code or a city, directly or transitively, form a cluster. Each
    postal code and city is represented by its minimum customer id, so most pairs become
    self-loops and the connected components search runs on a small graph.
    """
    pairs = materialize(
        locations.dropna(subset=["postal_code", "city"])
        .groupBy("postal_code", "city")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    )
    edges = pairs
    for level in ("postal_code", "city"):
        min_ids = pairs.groupBy(level).agg(F.min("first_id").alias(f"first_of_{level}"))
        edges = lookup_join(edges, min_ids, level)
    roots = find_connected_components(edges, "first_of_postal_code", "first_of_city")
    clustered = materialize(
        lookup_join(
            edges,
            roots.withColumnRenamed("node", "first_of_city"),
            "first_of_city",
            "left",
        ).withColumn("cluster_id", F.coalesce("root", "first_of_city"))
    )
    # Exactly one pair per postal code, and per city, has its minimum id, giving distinct counts.
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        F.count_if(F.col("first_id") == F.col("first_of_postal_code")).alias(
            "n_postal_codes"
        ),
        F.count_if(F.col("first_id") == F.col("first_of_city")).alias("n_cities"),
        F.sum("n").alias("n_customers"),
    )
    return lookup_join(
        clustered.select("postal_code", "city", "cluster_id"),
        cluster_sizes,
        "cluster_id",
    )
