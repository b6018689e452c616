"""Tests for reports and data quality checks against hand-computed results on small synthetic datasets."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tallystar.quality import queries as quality
from tallystar.reports import queries as reports
from tests.comparing import assert_rows_equal
from tests.invented import write_data_folder, write_sales_data

DAY = date(2010, 3, 1)
NEXT_DAY = DAY + timedelta(1)
ON_TIME = datetime(2010, 3, 1, 18)
LATE = datetime(2010, 5, 30)


def make_price_row(
    price_id: int, amount: int, product_id: int = 1, since: date | None = DAY
) -> tuple:
    return (price_id, Decimal(amount), Decimal(0), product_id, since)


def test_grand_total_is_ranked_with_null_year_sales(spark, tmp_path):
    sales = [
        (1, 1, 1, 1, Decimal(10)),
        (1, 2, 1, 1, Decimal(4)),
        (1, 1, 2, 1, Decimal(3)),
    ]
    data_dir = write_data_folder(
        tmp_path,
        mart_sales=sales,
        mart_customers=[(1, "North")],
        mart_products=[(1, "pan", "Kitchen"), (2, "pot", "Kitchen")],
        mart_time=[(1, 2009), (2, None)],
    )
    known_year_rows = [
        (None, None, 1),
        ("Kitchen", None, 1),
        ("Kitchen", "pan", 3),
        ("Kitchen", "pot", 4),
    ]
    null_year_rows = [
        (None, None, 1),
        (None, None, 2),
        ("Kitchen", None, 2),
        ("Kitchen", "pan", 2),
    ]
    expected = [(2009, *row) for row in known_year_rows] + [
        (None, *row) for row in null_year_rows
    ]
    assert_rows_equal(reports.ranked_rollup(spark, data_dir), expected)


def test_duplicate_keys_counts_identical_rows_and_treats_nulls_as_equal(
    spark, tmp_path
):
    lines = (
        [(0, 1, 1, 0, LATE)] * 2 + [(0, 1, 2, 0, LATE)] + [(None, 7, 1, 0, LATE)] * 2
    )
    data_dir = write_sales_data(tmp_path, [(5, 1, DAY, 1, "1")], invoice_lines=lines)
    expected = [("invoice_lines", "0|1", 3), ("invoice_lines", "|7", 2)]
    expected += [("fact_sales", "5|1|60-2010", 2)]
    assert_rows_equal(quality.duplicate_keys(spark, data_dir), expected)


def test_duplicate_invoices_ignores_line_order_and_repeated_lines(spark, tmp_path):
    products_by_invoice = {1: [1, 2], 2: [2, 1, 1], 3: [1], 4: [1, 2], 5: [], 6: []}
    invoices = [
        (invoice_id, 9, NEXT_DAY if invoice_id == 4 else DAY, LATE)
        for invoice_id in products_by_invoice
    ]
    lines = [
        (invoice_id, p, None, 1, LATE)
        for invoice_id, products in products_by_invoice.items()
        for p in products
    ]
    data_dir = write_data_folder(tmp_path, invoices=invoices, invoice_lines=lines)
    expected = [(1, 9, DAY, 1, 2, 2), (2, 9, DAY, 1, 2, 2)]
    assert_rows_equal(quality.duplicate_invoices(spark, data_dir), expected)


def test_effective_price_uses_latest_date_then_highest_id(spark, tmp_path):
    prices = [
        make_price_row(1, 10),
        make_price_row(2, 8),
        make_price_row(3, 20, since=NEXT_DAY),
        make_price_row(4, 5, since=None),
    ]
    lines = [(0, 1, 2, price_id, LATE) for price_id in (1, 2, 3, None)] + [
        (0, 2, 2, 1, LATE)
    ]
    data_dir = write_sales_data(
        tmp_path, [(1, 1, DAY, 1, "1")], prices=prices, invoice_lines=lines
    )
    audit_df = quality.price_in_force_audit(spark, data_dir)
    assert_rows_equal(
        audit_df.select("product_id", "price_id", "expected_price_id", "overcharge"),
        [(1, 1, 2, 4), (1, 3, 2, 24), (1, None, 2, None), (2, 1, None, None)],
    )


def test_cohort_retention_includes_months_without_sales(spark, tmp_path):
    january = date(2010, 1, 31)
    march = date(2010, 3, 1)
    sales = [(1, 1, january, 1, "2"), (2, 1, january, 1, "3"), (1, 1, march, None, "1")]
    cohorts_df = reports.cohort_retention(
        spark, write_sales_data(tmp_path, [*sales, (3, 1, march, 1, "7")])
    )
    january_cohort = [(0, 2, 2, 1.0, 5), (1, 2, 0, 0.0, 0), (2, 2, 1, 0.5, 0)]
    assert_rows_equal(
        cohorts_df,
        [
            *((date(2010, 1, 1), *row) for row in january_cohort),
            (march, 0, 1, 1, 1.0, 7),
        ],
    )


def test_buyer_stays_active_for_exactly_thirty_days(spark, tmp_path):
    visits = [(1, 0), (2, 0), (2, 10), (3, 30)]
    sales = [
        (customer, 1, DAY + timedelta(day_offset), 1, "1")
        for customer, day_offset in visits
    ]
    rows = reports.rolling_active_buyers(
        spark, write_sales_data(tmp_path, sales)
    ).collect()
    counts_by_day = {(row[0] - DAY).days: row[1:] for row in rows}
    assert len(counts_by_day) == 31
    expected = [(2, 2, 2, 2), (0, 1, 2, 2), (0, 0, 2, 2), (1, 1, 2, 3)]
    assert [counts_by_day[day_offset] for day_offset in (0, 10, 29, 30)] == expected


def test_tied_values_get_equal_rfm_scores(spark, tmp_path):
    sales = [(1, 1, DAY, 1, "5"), (1, 1, NEXT_DAY, 1, "5"), (2, 1, NEXT_DAY, 1, "10")]
    sales += [(3, 1, DAY, None, "1"), (4, 1, DAY, -1, "2")]
    assert_rows_equal(
        reports.customer_rfm_scores(spark, write_sales_data(tmp_path, sales)),
        [
            (1, 0, 2, 10, 3, 4, 3),
            (2, 0, 1, 10, 3, 1, 3),
            (3, 1, 1, 0, 1, 1, 2),
            (4, 1, 1, -2, 1, 1, 1),
        ],
    )


def test_price_outlier_impact_counts_only_lines_in_fact_table(spark, tmp_path):
    prices = [make_price_row(1, 1), make_price_row(2, 1), make_price_row(3, 100)]
    lines = [(0, 1, 1, 3, ON_TIME), (0, 1, 1, 3, LATE), (99, 1, 1, 3, ON_TIME)]
    data_dir = write_sales_data(
        tmp_path, [(1, 1, DAY, 1, "1")], prices=prices, invoice_lines=lines
    )
    assert_rows_equal(quality.price_outliers(spark, data_dir), [(3, 1, 100, 1, 1, 99)])


def test_duplicate_returns_and_unpriced_purchases_do_not_cause_unbacked_returns(
    spark, tmp_path
):
    customer_days = [
        (customer, day) for customer in (1, 2, 3) for day in (DAY, NEXT_DAY)
    ]
    duplicate_return = [
        (0, 1, 1, 0, ON_TIME),
        (1, 1, -1, 0, ON_TIME),
        (1, 1, -1, 0, LATE),
    ]
    unpriced_purchase = [(2, 1, 2, 404, ON_TIME), (3, 1, -2, 0, ON_TIME)]
    excess_return = [(4, 1, 1, 0, ON_TIME), (5, 1, -3, 0, ON_TIME)]
    lines = duplicate_return + unpriced_purchase + excess_return
    data_dir = write_sales_data(
        tmp_path, [(c, 1, day, 1, "1") for c, day in customer_days], invoice_lines=lines
    )
    assert_rows_equal(quality.unbacked_returns(spark, data_dir), [(3, 1, NEXT_DAY, 2)])


def test_load_delay_ignores_late_duplicate_of_on_time_line(spark, tmp_path):
    lines = [
        (0, 1, 1, 0, ON_TIME),
        (0, 1, 1, 0, LATE),
        (0, 2, 1, 0, ON_TIME + timedelta(2)),
    ]
    data_dir = write_data_folder(
        tmp_path, invoices=[(0, 1, DAY, ON_TIME)], invoice_lines=lines
    )
    expected = [
        ("invoices", 2010, 1, 0, 0, 0, 0),
        ("invoice_lines", 2010, 2, 0, 2, 2, 2),
    ]
    assert_rows_equal(quality.load_delay_profile(spark, data_dir), expected)
