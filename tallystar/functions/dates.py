"""Calendar attributes and date arithmetic, independent of time zone and locale."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

# Weekday names by language, Monday first.
DAY_NAMES = {
    "en": (
        "MONDAY",
        "TUESDAY",
        "WEDNESDAY",
        "THURSDAY",
        "FRIDAY",
        "SATURDAY",
        "SUNDAY",
    ),
    "fr": ("LUNDI", "MARDI", "MERCREDI", "JEUDI", "VENDREDI", "SAMEDI", "DIMANCHE"),
}


def day_key(date: ColumnOrName) -> Column:
    """Build the date key, such as ``5-2009`` for 5 January 2009. A null date yields ``-``."""
    return F.concat_ws("", F.dayofyear(date), F.lit("-"), F.year(date))


def day_key_to_date(key: ColumnOrName) -> Column:
    """Parse a date key back into a date. The key of a null date yields null."""
    day_of_year = F.substring_index(key, "-", 1).try_cast("int")
    year = F.substring_index(key, "-", -1).try_cast("int")
    return F.date_add(F.make_date(year, F.lit(1), F.lit(1)), day_of_year - 1)


def date_parts(date: ColumnOrName) -> list[Column]:
    """Extract the ``day_of_year``, ``month``, ``year`` and ``quarter`` columns."""
    return [
        F.dayofyear(date).alias("day_of_year"),
        F.month(date).alias("month"),
        F.year(date).alias("year"),
        F.quarter(date).alias("quarter"),
    ]


def week_from_jan1(date: ColumnOrName) -> Column:
    """Return the week number, with week 1 starting on 1 January. This is not the ISO week."""
    return ((F.dayofyear(date) + 6) / 7).cast("int")


def day_name(date: ColumnOrName, language: str = "en") -> Column:
    """Return the uppercase weekday, right-padded with spaces to the language's longest name."""
    names = DAY_NAMES[language]
    width = max(map(len, names))
    return F.get(F.lit([name.ljust(width) for name in names]), F.weekday(date))


def month_index(date: ColumnOrName) -> Column:
    """Return the months since the start of year 0, so consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(index: ColumnOrName) -> Column:
    """Return the first day of the month with the given ``month_index``."""
    index = as_column(index)
    return F.make_date(F.floor(index / 12).cast("int"), F.pmod(index, 12) + 1, F.lit(1))


def year_and_month(date: ColumnOrName) -> dict[str, Column]:
    """Return ``year`` and ``month`` expressions for ``withColumns`` or table partitioning."""
    return {"year": F.year(date), "month": F.month(date)}


def in_months(date: ColumnOrName, months: Iterable[tuple[int, int]]) -> Column:
    """Build a filter for the (year, month) pairs, using date ranges to allow data skipping."""
    indices = {12 * year + month - 1 for year, month in months}
    range_starts = sorted(index for index in indices if index - 1 not in indices)
    range_ends = sorted(index for index in indices if index + 1 not in indices)
    date, predicate = as_column(date), F.lit(False)
    for start, end in zip(range_starts, range_ends, strict=True):
        predicate |= (date >= month_start(F.lit(start))) & (
            date < month_start(F.lit(end + 1))
        )
    return predicate


def elapsed_days(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Return the fractional days between two dates or timestamps without time zone."""
    start, end = (as_column(value).cast("timestamp_ntz") for value in (earlier, later))
    return (end - start).cast("long") / SECONDS_PER_DAY


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would shift it by the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
