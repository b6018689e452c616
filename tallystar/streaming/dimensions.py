"""Streaming pipelines for the customer and product dimensions.

Both are stateful aggregations with a small amount of state per key. They do not depend on input
order, and each micro-batch emits only the keys that it updated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.operators.joins import latest_per_key
from tallystar.sources.upserts import KeyedTable
from tallystar.streaming.feed import StreamingPipeline
from tallystar.warehouse import dimensions
from tallystar.warehouse.merges import CHANGE_ORDER, is_deletion


def _upsert(
    dimension: KeyedTable,
    updates: DataFrame,
    batch_id: int,
    deleted: Column | None = None,
) -> None:
    if dimension.holds(batch_id):
        # A replayed batch is already committed, but must be consumed for the state to advance.
        updates.write.format("noop").mode("append").save()
    else:
        dimension.upsert(updates, deleted, batch_id)


def build_customer_pipeline(
    invoices: DataFrame, customers: DataFrame, folder: str
) -> StreamingPipeline:
    """Build a pipeline that upserts buyers and their invoice activity into the dimension."""
    dimension = KeyedTable(invoices.sparkSession, f"{folder}/dim_customer")

    def apply_batch(activity: DataFrame, batch_id: int) -> None:
        # Shuffle to consume the whole batch, as the state store requires; the join may exit early.
        buyers = dimensions.buyers_with_age_band(
            customers, activity.repartition("customer_id")
        )
        _upsert(dimension, buyers, batch_id)

    return StreamingPipeline(
        dimensions.invoice_activity(invoices), folder, apply_batch, dimension.read
    )


def build_product_pipeline(
    changes: DataFrame, products: DataFrame, folder: str
) -> StreamingPipeline:
    """Build a pipeline that applies a CDC stream to a dimension initialized from ``products``.

    Deletes are retained in the streaming state, so an older change arriving later is ignored.
    """
    initial_snapshot = dimensions.product_dimension(products)
    dimension = KeyedTable(changes.sparkSession, f"{folder}/dim_product")
    dimension.create(
        initial_snapshot.withColumn("last_change_id", F.lit(None).cast("long"))
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = batch_df.select(
            F.col("product_id").alias("id"),
            *dimensions.parse_product_attributes(),
            F.col("change_id").alias("last_change_id"),
            "operation",
        )
        _upsert(dimension, updates, batch_id, deleted=is_deletion())

    latest_changes = latest_per_key(changes, "product_id", CHANGE_ORDER)
    return StreamingPipeline(latest_changes, folder, apply_batch, dimension.read)
