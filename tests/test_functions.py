"""Edge-case tests for the column functions. The malformed strings are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallystar.functions import ages, dates, money, text
from tests.invented import make_df


@pytest.fixture
def check(spark):
    """Assert that an expression over the column ``x`` maps each input to its expected value."""

    def assert_expression(data_type: str, expression, expected: dict) -> None:
        input_df = make_df(
            spark, f"x {data_type}", [(value,) for value in expected]
        ).repartition(1)
        assert dict(input_df.select("x", expression).collect()) == expected

    return assert_expression


def test_regex_token_counts_matches_from_start_position(check):
    token = text.regex_token("x", "[^,]+", position=3, occurrence=2)
    check(
        "string",
        token,
        {"a,b,c": "c", "a,,b,,c": "c", "abcd,e": "e", "a,b": None, None: None},
    )


def test_nth_position_is_zero_with_too_few_delimiters(check):
    expected = {"a.b.c": 4, "..": 2, "𠮷.𠮷.": 4, "a.b": 0, "": 0, None: None}
    check("string", text.nth_position("x", ".", 2), expected)


def test_abbreviation_counts_code_points(check):
    check(
        "string",
        text.abbreviation("x", 3),
        {"𠮷芦萌国": "𠮷芦萌", "Ys": "Ys", None: None},
    )


def test_normalize_text_changes_only_padding_case_and_unicode_form(check):
    expected = {
        " ME\u0300RA ": "mèra",
        "Mera": "mera",
        "A  B\t": "a  b\t",
        "I": "i",
        "ΟΔΟΣ": "οδος",
        "  ": None,
        None: None,
    }
    check("string", text.normalize_text("x"), expected)


def test_strict_int_accepts_only_plain_integers(check):
    invalid_cases = dict.fromkeys(
        ["1000000000", "+1", "2.0", "1\n", "٣", "-", "", None]
    )
    check(
        "string",
        text.strict_int("x"),
        {" -007 ": -7, "999999999": 999_999_999, **invalid_cases},
    )


def test_strict_date_accepts_only_valid_iso_dates(check):
    invalid_inputs = [
        "2011-02-29",
        "2012-1-05",
        "2012-01-05T00:00",
        "2012-01-05\n",
        "0000-01-01",
        "",
    ]
    expected = {
        " 2012-02-29 ": date(2012, 2, 29),
        None: None,
        **dict.fromkeys(invalid_inputs),
    }
    check("string", text.strict_date("x"), expected)


def test_day_key_is_unpadded_and_round_trips(check):
    keys = {date(1999, 1, 5): "5-1999", date(2000, 12, 31): "366-2000", None: "-"}
    check("date", dates.day_key("x"), keys)
    check("string", dates.day_key_to_date("x"), {key: day for day, key in keys.items()})


def test_weeks_start_on_january_first(check):
    weeks = {
        date(1999, 1, 1): 1,
        date(1999, 1, 7): 1,
        date(1999, 1, 8): 2,
        date(2000, 12, 31): 53,
    }
    check("date", dates.week_from_jan1("x"), {**weeks, None: None})


def test_day_names_are_padded_to_longest_name_in_locale(check):
    friday = date(1999, 1, 1)
    check("date", dates.day_name("x"), {friday: "FRIDAY   ", None: None})
    check(
        "date",
        dates.day_name("x", "fr"),
        {friday + timedelta(3): "LUNDI   ", None: None},
    )


def test_elapsed_days_ignores_dst_transition(check, configure):
    configure({"spark.sql.session.timeZone": "Europe/Paris"})
    days_since_saturday = dates.elapsed_days(
        "x", dates.timestamp_ntz_lit(datetime(2011, 3, 26))
    )
    check(
        "timestamp_ntz",
        days_since_saturday,
        {datetime(2011, 3, 27, 12): 1.5, None: None},
    )
    days_since_dst_gap = dates.elapsed_days(
        "x", dates.timestamp_ntz_lit(datetime(2011, 3, 27, 2, 30))
    )
    check("timestamp_ntz", days_since_dst_gap, {datetime(2011, 3, 28, 2, 30): 1.0})


def test_age_is_truncated_toward_zero_and_banded(check):
    age = ages.age_years(
        F.date_add(F.lit(date(1950, 1, 1)), "x"), F.lit(date(1950, 1, 1))
    )
    check("int", age, {-366: -1, -100: 0, 1460: 3, 1461: 4, None: None})
    bands = {
        -400: "<30 ans",
        10_957: "<30 ans",
        10_958: "30-45 ans",
        16_801: "30-45 ans",
        16_802: "46-60 ans",
        22_280: "46-60 ans",
        22_281: ">60 ans",
        None: ">60 ans",
    }
    check("int", ages.age_band(age), bands)


def test_net_amount_is_exact_for_maximum_inputs(check):
    amount = money.net_amount(F.lit(2**31 - 1), F.lit(Decimal("9999999999.99")), "x")
    expected = {
        Decimal("0.01"): Decimal("21472688986331527311.013647"),
        Decimal(100): 0,
    }
    check("decimal(5,2)", amount, {**expected, None: None})


def test_divide_to_cents_rounds_once_with_ties_away_from_zero(check):
    quotients = {
        "1000000.00": "0.01",
        "-1000000.00": "-0.01",
        "999999.99": "0",
        "-999999.99": "0",
    }
    quotient = money.divide_to_cents(F.col("x"), F.lit(200_000_000))
    check(
        "decimal(38,2)",
        quotient,
        {Decimal(x): Decimal(y) for x, y in quotients.items()},
    )


def test_age_accounts_for_time_of_birth(check):
    age = ages.age_years(dates.timestamp_ntz_lit(datetime(2010, 1, 1)), "x")
    check(
        "timestamp_ntz", age, {datetime(1980, 1, 1): 30, datetime(1980, 1, 1, 23): 29}
    )


def test_in_months_includes_timestamps_through_month_end(check):
    predicate = dates.in_months("x", [(2009, 12), (2010, 1), (2010, 3)])
    in_range = [
        datetime(2009, 12, 1),
        datetime(2010, 1, 31, 23, 59),
        datetime(2010, 3, 15),
    ]
    out_of_range = [
        datetime(2009, 11, 30, 23, 59),
        datetime(2010, 2, 1),
        datetime(2010, 4, 1),
    ]
    check(
        "timestamp_ntz",
        predicate,
        {ts: ts in in_range for ts in in_range + out_of_range},
    )
