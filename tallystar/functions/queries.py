"""Row-level queries that demonstrate the column functions on the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions import ages, dates, money, text
from tallystar.operators.joins import lookup_join
from tallystar.sources.readers import read_table, read_tables


def designation_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first two words, first number and second field of each product designation."""
    return read_table(spark, data_dir, "products").select(
        "product_id",
        text.regex_token("designation", "[^ .]+").alias("first_word"),
        text.regex_token("designation", "[^ .]+", occurrence=2).alias("second_word"),
        text.regex_token("designation", "[0-9]+").alias("first_number"),
        text.regex_token("designation", "[^.]+", occurrence=2).alias("second_field"),
    )


def address_comma_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the comma positions in each address. Valid addresses have three, so the fourth is 0."""
    commas = (
        text.nth_position("address", ",", n).alias(f"comma_{n}") for n in range(1, 5)
    )
    return read_table(spark, data_dir, "customers").select("customer_id", *commas)


def region_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a three-letter region code to each data mart customer."""
    customers = read_table(spark, data_dir, "mart_customers")
    return customers.withColumn("region_code", text.abbreviation("region", 3))


def invoice_day_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's date key and the date parsed back from that key."""
    date_keys = read_table(spark, data_dir, "invoices").select(
        "invoice_id", dates.day_key("invoice_date").alias("date_id")
    )
    return date_keys.withColumn("invoice_date", dates.day_key_to_date("date_id"))


def staged_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged quantity as an integer and a string without padding or leading zeros."""
    parsed = text.strict_int("quantity")
    return read_table(spark, data_dir, "staged_lines").select(
        "record_id",
        "quantity",
        parsed.alias("as_number"),
        parsed.cast("string").alias("as_text"),
    )


def invoice_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each invoice's day of year, month, year and quarter."""
    invoices = read_table(spark, data_dir, "invoices")
    return invoices.select("invoice_id", *dates.date_parts("invoice_date"))


def invoice_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's week number counted from 1 January, and its ISO week."""
    return read_table(spark, data_dir, "invoices").select(
        "invoice_id",
        dates.week_from_jan1("invoice_date").alias("week"),
        F.weekofyear("invoice_date").alias("iso_week"),
    )


def invoice_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's weekday name in every supported language."""
    day_names = (
        dates.day_name("invoice_date", language).alias(f"day_name_{language}")
        for language in dates.DAY_NAMES
    )
    return read_table(spark, data_dir, "invoices").select("invoice_id", *day_names)


def invoice_delays(
    spark: SparkSession, data_dir: str, payment_days: int = 30
) -> DataFrame:
    """Compute each invoice's due date and load latency in days."""
    return read_table(spark, data_dir, "invoices").select(
        "invoice_id",
        F.date_add("invoice_date", payment_days).alias("due_date"),
        dates.elapsed_days("loaded_at", "invoice_date").alias("days_to_load"),
    )


def buyer_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's age as of each invoice date."""
    invoices, customers = read_tables(spark, data_dir, "invoices", "customers")
    age = ages.age_years("invoice_date", "birth_date")
    return lookup_join(invoices, customers, "customer_id").select(
        "invoice_id", age.alias("age")
    )


def buyer_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's age band as of each invoice date, or null if the age is unknown."""
    return buyer_ages(spark, data_dir).withColumn(
        "age_band", ages.age_band("age", unknown=None)
    )


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross and net amounts for each invoice line with a matching price."""
    lines, prices = read_tables(spark, data_dir, "invoice_lines", "prices")
    return lookup_join(lines, prices.drop("product_id"), "price_id").select(
        "invoice_id",
        "product_id",
        money.gross_amount().alias("gross_amount"),
        money.net_amount().alias("net_amount"),
    )
