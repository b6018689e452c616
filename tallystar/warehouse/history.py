"""Product history, rebuilt from an initial snapshot and an out-of-order change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.grouping import union_all
from tallystar.operators.joins import latest_per_key
from tallystar.operators.ordered import Ordered
from tallystar.warehouse.dimensions import parse_product_attributes
from tallystar.warehouse.merges import CHANGE_ORDER, is_deletion


def product_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one version per product and period of unchanged attributes.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive; null means unbounded. A delete leaves
    a gap in the history. Products with many changes are split across several tasks.
    """
    attributes = F.struct(*parse_product_attributes())
    initial_states = products.select("product_id", attributes.alias("state"))
    state_changes = latest_per_key(
        changes, ["product_id", "changed_at"], "change_id"
    ).select(
        "product_id",
        F.col("changed_at").alias("valid_from"),
        F.when(~is_deletion(), attributes).alias("state"),
    )
    states = union_all([state_changes, initial_states]).withColumn(
        "present", F.isnotnull("state").cast("int")
    )
    periods = (
        Ordered.by(states, ["product_id"], "valid_from")
        .with_previous("state", "previous_state")
        .where(~F.equal_null("state", "previous_state"))
        .with_next("valid_from", "valid_to")
        .with_sums("present")
    )
    return (
        periods.rows()
        .where(F.isnotnull("state"))
        .select(
            F.col("product_id").alias("id"),
            (F.col("present_before") + 1).cast("int").alias("version"),
            "state.*",
            "valid_from",
            "valid_to",
        )
    )


def daily_product_versions(changes: DataFrame, date_column: str) -> DataFrame:
    """Return each product's ``listed`` flag and attributes by effective date (``date_column``).

    There is one row per product and date on which a new change takes effect. A change made after
    midnight takes effect the next day.
    """
    change_date = F.to_date("changed_at")
    is_midnight = change_date.cast("timestamp_ntz") == F.col("changed_at")
    dated_changes = changes.withColumn(
        date_column, F.when(is_midnight, change_date).otherwise(change_date + 1)
    )
    designation = F.when(~is_deletion(), F.col("designation"))
    return latest_per_key(
        dated_changes, ["product_id", date_column], CHANGE_ORDER
    ).select(
        "product_id",
        date_column,
        (~is_deletion()).alias("listed"),
        *parse_product_attributes(designation)
    )
