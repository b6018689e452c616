"""Billing audits for duplicate invoices and mispriced invoice lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.money import net_amount
from tallystar.functions.text import composite_key
from tallystar.operators.joins import as_of_join, latest_per_key, lookup_join
from tallystar.operators.keys import repeated_keys
from tallystar.sources.scratch import materialize

_CUSTOMER_DAY_KEY = ("customer_id", "invoice_date")
_LINE_ITEM_COLUMNS = ("product_id", "quantity", "price_id")
_HEX_DIGITS_PER_WORD = 15
_DIGEST_WORDS = 4


def _content_digest() -> dict[str, Column]:
    """Build order-independent digest aggregates that sum 240 bits of each item's SHA-256."""
    starts = range(1, _DIGEST_WORDS * _HEX_DIGITS_PER_WORD, _HEX_DIGITS_PER_WORD)
    words = (
        F.conv(F.substring("sha", start, _HEX_DIGITS_PER_WORD), 16, 10)
        for start in starts
    )
    return {
        f"digest_{i}": F.sum(word.cast("decimal(28,0)")) for i, word in enumerate(words)
    }


def _truncate_invoice_dates(invoices: DataFrame) -> DataFrame:
    return invoices.withColumn("invoice_date", F.col("invoice_date").cast("date"))


def find_duplicate_invoices(invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Return invoices with the same customer, date and set of lines as another invoice.

    Comparing fixed-size digests avoids collecting each invoice's lines or comparing invoices
    pairwise. Only customer-days with multiple invoices are checked.
    """
    dated = (
        _truncate_invoice_dates(invoices)
        .dropna(subset=list(_CUSTOMER_DAY_KEY))
        .select("invoice_id", *_CUSTOMER_DAY_KEY)
    )
    candidates = lookup_join(
        dated, repeated_keys(dated, _CUSTOMER_DAY_KEY), _CUSTOMER_DAY_KEY, "left_semi"
    )
    line_items = lookup_join(
        invoice_lines.select("invoice_id", *_LINE_ITEM_COLUMNS),
        candidates,
        "invoice_id",
    ).distinct()
    digest_aggs = _content_digest()
    invoice_digests = materialize(
        line_items.withColumn("sha", F.sha2(composite_key(*_LINE_ITEM_COLUMNS), 256))
        .groupBy("invoice_id", *_CUSTOMER_DAY_KEY)
        .agg(
            F.count("*").alias("n_lines"),
            *(expr.alias(name) for name, expr in digest_aggs.items()),
        )
    )
    match_keys = [*_CUSTOMER_DAY_KEY, "n_lines", *digest_aggs]
    duplicate_groups = (
        invoice_digests.groupBy(*match_keys)
        .agg(
            F.min("invoice_id").alias("first_invoice_id"),
            F.count("*").alias("n_invoices"),
        )
        .where(F.col("n_invoices") > 1)
    )
    return lookup_join(invoice_digests, duplicate_groups, match_keys).select(
        "invoice_id", *_CUSTOMER_DAY_KEY, "first_invoice_id", "n_invoices", "n_lines"
    )


def _price_validity_periods(prices: DataFrame) -> DataFrame:
    """Return prices that take effect, with an exclusive ``valid_to`` (null if open-ended)."""
    period_keys = ["product_id", "valid_from"]
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    daily_prices = latest_per_key(
        prices.dropna(subset=period_keys), period_keys, "price_id"
    )
    return daily_prices.withColumn(
        "valid_to", F.lead("valid_from").over(product_window)
    )


def find_mispriced_lines(
    prices: DataFrame, invoices: DataFrame, invoice_lines: DataFrame
) -> DataFrame:
    """Return lines not billed at the price effective on the invoice date, with the ``overcharge``.

    The effective price is the one that most recently became valid; the highest id breaks ties.
    Most lines pass a check against the validity period of the price they reference, so only the
    rest need an as-of join.
    """
    join_keys = ["product_id", "invoice_date"]
    day = F.col("invoice_date")
    periods = materialize(_price_validity_periods(prices))
    period_lookup = periods.withColumnRenamed("product_id", "priced")
    invoice_dates = _truncate_invoice_dates(invoices).select(
        "invoice_id", "invoice_date"
    )
    lines = lookup_join(invoice_lines, invoice_dates, "invoice_id").dropna(
        subset=join_keys
    )
    in_period = (day >= F.col("valid_from")) & (
        F.isnull("valid_to") | (day < F.col("valid_to"))
    )
    mispriced = materialize(
        lookup_join(lines, period_lookup, "price_id", "left")
        .where(~(F.equal_null("product_id", "priced") & in_period))
        .select("invoice_id", "invoice_date", *_LINE_ITEM_COLUMNS)
    )
    price_history = periods.select(
        "product_id",
        F.col("valid_from").alias("invoice_date"),
        F.struct("price_id", "unit_price", "discount_pct").alias("due"),
    )
    effective_prices = as_of_join(
        mispriced.select(*join_keys).distinct(), price_history, *join_keys
    )
    billed_prices = prices.select("price_id", "unit_price", "discount_pct")
    overcharge = net_amount() - net_amount(
        "quantity", "due.unit_price", "due.discount_pct"
    )
    return lookup_join(
        lookup_join(mispriced, effective_prices, join_keys),
        billed_prices,
        "price_id",
        "left",
    ).select(
        *mispriced.columns,
        F.col("due.price_id").alias("expected_price_id"),
        overcharge.alias("overcharge"),
    )
