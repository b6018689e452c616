"""Place dimension: the per-customer location dimension deduplicated to one row per place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.text import normalize_text
from tallystar.operators.joins import null_safe_join
from tallystar.sources.scratch import materialize

PLACE_COLUMNS = ("country", "city", "postal_code")


def place_dimension(locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the place dimension and a mapping from ``customer_id`` to ``place_id``.

    Spellings that differ only in padding, case or Unicode form map to one place, keyed by its
    lowest customer ID. Normalization runs once per distinct spelling rather than per customer.
    """
    spellings = materialize(
        locations.groupBy(*PLACE_COLUMNS)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n_customers"))
        .withColumn("spelling", F.struct(*PLACE_COLUMNS))
        .withColumns({name: normalize_text(name) for name in PLACE_COLUMNS})
    )
    places = spellings.groupBy(*PLACE_COLUMNS).agg(
        F.min("first_id").alias("place_id"),
        F.sum("n_customers").alias("n_customers"),
        F.count("*").alias("n_spellings"),
    )
    place_ids = null_safe_join(spellings, places, PLACE_COLUMNS).select(
        "spelling.*", "place_id"
    )
    return (
        places.select("place_id", *PLACE_COLUMNS, "n_customers", "n_spellings"),
        null_safe_join(locations, place_ids, PLACE_COLUMNS).select(
            F.col("id").alias("customer_id"), "place_id"
        ),
    )
