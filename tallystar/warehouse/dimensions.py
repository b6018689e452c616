"""The four dimensions of the star schema: customer, product, location and date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions import ColumnOrName, dates, text
from tallystar.functions.ages import age_band, age_years
from tallystar.operators.series import date_spine

CUSTOMER_ATTRIBUTES = ("sex", "age_band")
PRODUCT_ATTRIBUTES = ("name", "category", "subcategory")
COUNTRY_CODE_LENGTH = 3


def invoice_activity(invoices: DataFrame) -> DataFrame:
    """Compute ``last_invoice_date`` and ``n_invoices`` per customer, in batch or streaming mode."""
    return (
        invoices.where(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last_invoice_date"),
            F.count("*").alias("n_invoices"),
        )
    )


def buyers_with_age_band(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Return dimension rows for the known customers in ``activity``, keeping its other columns."""
    return customers.join(activity, "customer_id").select(
        F.col("customer_id").alias("id"),
        "sex",
        age_band(age_years("last_invoice_date", "birth_date")).alias("age_band"),
        *(name for name in activity.columns if name != "customer_id"),
    )


def customer_dimension(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return every invoiced customer with their age band as of their latest invoice."""
    return buyers_with_age_band(customers, invoice_activity(invoices)).select(
        "id", *CUSTOMER_ATTRIBUTES
    )


def parse_product_attributes(designation: ColumnOrName = "designation") -> list[Column]:
    """Parse ``name.category[.subcategory]`` into columns, without cleaning the values.

    An empty field takes the value of the next non-empty one. A designation without a dot is used
    as both the name and the category.
    """
    parts = text.fields(designation, ".")
    name, category, subcategory = (
        F.get(text.non_empty_fields_from(parts, position), 0) for position in (1, 2, 3)
    )
    return [
        name.alias("name"),
        F.when(F.array_size(parts) == 1, name).otherwise(category).alias("category"),
        subcategory.alias("subcategory"),
    ]


def product_dimension(products: DataFrame) -> DataFrame:
    """Return the name, category and subcategory of every product, including unsold ones."""
    return products.select(F.col("product_id").alias("id"), *parse_product_attributes())


def location_dimension(customers: DataFrame) -> DataFrame:
    """Parse each customer's ``street,postal code,city,country`` address, without cleaning it.

    Empty fields are skipped, so later ones shift left. An address without a comma has no street.
    """
    parts = text.fields("address", ",")
    has_street = F.array_size(parts) > 1
    location_parts = F.when(has_street, text.non_empty_fields_from(parts, 2)).otherwise(
        text.non_empty_fields_from(parts, 1)
    )
    postal_code, city, country = (F.get("place", index) for index in range(3))
    return customers.withColumn("place", location_parts).select(
        F.col("customer_id").alias("id"),
        text.abbreviation(country, COUNTRY_CODE_LENGTH).alias("country_code"),
        country.alias("country"),
        city.alias("city"),
        postal_code.alias("postal_code"),
    )


def date_dimension(invoices: DataFrame, language: str = "en") -> DataFrame:
    """Return one row per day from the first to the last invoice, including days with no sales."""
    date_column = "invoice_date"
    return date_spine(invoices, date_column).select(
        dates.day_key(date_column).alias("id"),
        *dates.date_parts(date_column),
        dates.week_from_jan1(date_column).alias("week"),
        dates.day_name(date_column, language).alias("day_name"),
    )
