"""Upserts of new invoices and product changes into the dimension tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.operators.joins import latest_per_key
from tallystar.operators.keys import require_unique
from tallystar.sources.scratch import materialize
from tallystar.sources.upserts import KeyedTable
from tallystar.warehouse.dimensions import (
    PRODUCT_ATTRIBUTES,
    buyers_with_age_band,
    invoice_activity,
    parse_product_attributes,
)

# Sort columns that determine the order in which a product's changes apply.
CHANGE_ORDER = ("changed_at", "change_id")


def is_deletion() -> Column:
    """Return whether a change log row is a delete. Other rows set the product's designation."""
    return F.col("operation") == "D"


def merge_invoices(
    dimension: KeyedTable, customers: DataFrame, invoices: DataFrame
) -> KeyedTable:
    """Upsert the buyers in ``invoices`` into the customer dimension, creating it if needed.

    The dimension stores ``last_invoice_date``, so earlier invoices are never reread and backdated
    invoices have no effect. Duplicate IDs raise ``RepeatedKey`` before the table is written.
    """
    activity = invoice_activity(invoices).select("customer_id", "last_invoice_date")
    if dimension.exists():
        activity = _filter_newer_activity(activity, dimension.read())
    buyers = materialize(buyers_with_age_band(customers, activity))
    require_unique(buyers, ["id"], "dim_customer")
    return dimension.upsert(buyers)


def _filter_newer_activity(activity: DataFrame, stored: DataFrame) -> DataFrame:
    stored_dates = stored.select("id", F.col("last_invoice_date").alias("stored_date"))
    is_up_to_date = F.greatest("stored_date", "last_invoice_date").eqNullSafe(
        F.col("stored_date")
    )
    return activity.join(
        stored_dates, (F.col("customer_id") == F.col("id")) & is_up_to_date, "left_anti"
    )


def detect_age_band_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each customer in ``after`` with their ``previous_band`` and merge ``action``."""
    previous = before.select("id", F.col("age_band").alias("previous_band"))
    action = (
        F.when(F.isnull("previous_band"), "inserted")
        .when(F.col("previous_band") != F.col("age_band"), "updated")
        .otherwise("unchanged")
    )
    return after.join(previous, "id", "left").select(
        "id", "sex", "age_band", "previous_band", action.alias("action")
    )


def merge_product_changes(dimension: KeyedTable, changes: DataFrame) -> DataFrame:
    """Merge the latest change for each product into the product dimension.

    Return every product from either input with its post-merge values and an ``action``:
    ``inserted``, ``updated``, ``deleted``, ``unchanged``, or ``ignored`` (a delete for a
    nonexistent product). Only inserts, updates and deletes are written.
    """
    stored = dimension.read().select(
        "id", F.struct(*PRODUCT_ATTRIBUTES).alias("before")
    )
    latest_changes = latest_per_key(changes, "product_id", CHANGE_ORDER)
    before, after = F.col("before"), F.col("after")
    new_attributes = F.when(~is_deletion(), F.struct(*parse_product_attributes()))
    action = (
        F.when(before.isNull() & after.isNull(), "ignored")
        .when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .when(before.eqNullSafe(after), "unchanged")
        .otherwise("updated")
    )
    merged = materialize(
        stored.join(latest_changes.withColumnRenamed("product_id", "id"), "id", "full")
        .withColumn(
            "after", F.when(F.isnull("change_id"), before).otherwise(new_attributes)
        )
        .select("id", "after.*", action.alias("action"))
    )
    changed_rows = merged.where(F.col("action").isin("inserted", "updated", "deleted"))
    dimension.upsert(changed_rows, deleted=F.col("action") == "deleted")
    return merged
