"""Exact monetary arithmetic. Amounts stay decimal; only averages and ratios use floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions import ColumnOrName, as_column

GROSS_TYPE = "decimal(38,2)"
NET_TYPE = "decimal(38,6)"
HUNDREDTH = Decimal("0.01")


def gross_amount(
    quantity: ColumnOrName = "quantity", unit_price: ColumnOrName = "unit_price"
) -> Column:
    """Return quantity times unit price, or null if either is null."""
    return (as_column(quantity) * as_column(unit_price)).cast(GROSS_TYPE)


def net_amount(
    quantity: ColumnOrName = "quantity",
    unit_price: ColumnOrName = "unit_price",
    discount_pct: ColumnOrName = "discount_pct",
) -> Column:
    """Return quantity times unit price less a percentage discount, or null if any input is null."""
    discount_factor = (100 - as_column(discount_pct)) * F.lit(HUNDREDTH)
    return (as_column(quantity) * as_column(unit_price) * discount_factor).cast(
        NET_TYPE
    )


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with zero, preserving the data type."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient, or null if the denominator is zero or either input is null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def divide_to_cents(amount: Column, count: Column) -> Column:
    """Divide a two-decimal amount by a positive count, rounding to cents, half away from zero.

    Uses integer division because a decimal quotient would be rounded twice.
    """
    cents = F.call_function("div", F.abs(amount) * 200 + count, count * 2)
    return F.when(amount < 0, -cents).otherwise(cents) * F.lit(HUNDREDTH)
