"""Age calculation in whole years, and age bands for reporting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions import ColumnOrName, as_column
from tallystar.functions.dates import elapsed_days

DAYS_PER_YEAR = 365.25

# Age band labels, youngest first, and the inclusive lower bound of each band after the first.
AGE_BANDS = ("<30 ans", "30-45 ans", "46-60 ans", ">60 ans")
AGE_BAND_STARTS = (30, 46, 61)


def age_years(as_of_date: ColumnOrName, birth_date: ColumnOrName) -> Column:
    """Compute age as fractional elapsed days / mean year length, truncated toward zero."""
    return (elapsed_days(as_of_date, birth_date) / DAYS_PER_YEAR).cast("int")


def band(
    value: ColumnOrName,
    bounds: Sequence[float],
    labels: Sequence[str],
    unknown: str | None = None,
) -> Column:
    """Return the label of the band containing ``value``, or ``unknown`` if it is null.

    ``bounds`` lists the inclusive lower bound of each band after the first, in ascending order.
    """
    value = as_column(value)
    case_expr = F.when(value.isNull(), F.lit(unknown))
    for label, upper_bound in zip(labels[:-1], bounds, strict=True):
        case_expr = case_expr.when(value < upper_bound, label)
    return case_expr.otherwise(labels[-1])


def age_band(age: ColumnOrName, unknown: str | None = AGE_BANDS[-1]) -> Column:
    """Map an age to its band. By warehouse convention, null ages default to the oldest band."""
    return band(age, AGE_BAND_STARTS, AGE_BANDS, unknown)
