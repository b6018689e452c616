"""Market basket analysis queries over the invoice lines in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.mining.affinity import pair_affinity
from tallystar.mining.baskets import Baskets
from tallystar.mining.itemsets import find_frequent_itemsets
from tallystar.mining.network import centrality
from tallystar.sources.readers import read_table


def product_pair_affinity(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur on invoices, with their confidence and lift."""
    return pair_affinity(
        Baskets.of(read_table(spark, data_dir, "invoice_lines")), min_baskets
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent product itemsets of any size, treating each invoice as a basket."""
    return find_frequent_itemsets(read_table(spark, data_dir, "invoice_lines"))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph, to identify anchor products."""
    return centrality(Baskets.of(read_table(spark, data_dir, "invoice_lines")))
