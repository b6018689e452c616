"""Modelling jobs over a data directory's tables. Models and results are written under ``root``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.models import repurchase, segments, subcategories
from tallystar.models.age_bands import predict_age_bands
from tallystar.models.discounts import fit_discount_regressions
from tallystar.models.forecast import forecast_demand
from tallystar.models.recommendations import recommend
from tallystar.reports.customers import recency_frequency_monetary
from tallystar.sources.readers import read_invoicing, read_table, read_tables
from tallystar.sources.scratch import materialize
from tallystar.sources.tables import overwrite_table
from tallystar.warehouse.dimensions import product_dimension
from tallystar.warehouse.facts import billed_lines
from tallystar.warehouse.star import DerivedStar, load_star


def customer_segments(
    spark: SparkSession, data_dir: str, root: str | None = None, k: int = 6
) -> DataFrame:
    """Cluster customers into segments and save the model for scoring new customers."""
    rfm = materialize(recency_frequency_monetary(load_star(spark, data_dir)))
    model = overwrite_table(segments.fit_segments(rfm, k), root, "segment_model")
    return segments.assign_segments(rfm, model)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: date = date(2011, 1, 1),
) -> DataFrame:
    """Save each customer's top ten unpurchased products, based on sales before ``cutoff``."""
    lines = billed_lines(read_invoicing(spark, data_dir)).where(
        F.col("sale_date") < cutoff
    )
    return overwrite_table(recommend(lines), root, "recommendations")


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2011, 10, 1),
    last_day: date = date(2011, 12, 31),
) -> DataFrame:
    """Forecast each category's daily units from earlier sales, with actuals for comparison."""
    return forecast_demand(load_star(spark, data_dir), first_day, last_day)


def repurchase_prediction(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first_day: date = date(2011, 7, 1),
    last_day: date = date(2011, 12, 31),
) -> DataFrame:
    """Fit and save a repurchase model, and return probabilities and actual outcomes for a period."""
    customers, invoices = read_tables(spark, data_dir, "customers", "invoices")
    period = (first_day, (last_day - first_day).days + 1)
    model = overwrite_table(
        repurchase.fit_repurchase(customers, invoices, *period),
        root,
        "repurchase_model",
    )
    scored = repurchase.score_repurchase(
        repurchase.build_customer_histories(customers, invoices, *period), model
    )
    return scored.select("customer_id", "probability", "bought_again")


def subcategory_imputation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save the product dimension with missing subcategories imputed, and return all predictions."""
    products = product_dimension(read_table(spark, data_dir, "products"))
    predictions = subcategories.predict_subcategories(products)
    imputed = overwrite_table(
        subcategories.fill_subcategories(predictions), root, "dim_product_imputed"
    )
    original_subcategory = F.when(~F.col("imputed"), F.col("subcategory")).alias(
        "subcategory"
    )
    return imputed.select(
        "id", "category", original_subcategory, "predicted_subcategory"
    )


def age_band_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every buyer's age band from purchases, for use when the birth date is missing."""
    sources = read_invoicing(spark, data_dir)
    return predict_age_bands(DerivedStar(sources), sources.customers)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in units per sale for each percentage point of discount, by category."""
    return fit_discount_regressions(load_star(spark, data_dir))
