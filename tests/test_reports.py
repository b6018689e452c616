"""Tests for reports, using hand-written sales that a naive implementation would get wrong."""

from datetime import date
from decimal import Decimal

import pytest

from tallystar.operators.queries import invoices_in_date_order
from tallystar.reports import queries, slicing
from tallystar.sources.scratch import materialize
from tallystar.warehouse.star import load_dimensions
from tests.comparing import assert_rows_equal, collect_rows, fetch_sql_rows
from tests.invented import write_data_folder, make_df, write_sales_data

IN_2009 = date(2009, 3, 1)
IN_2010 = date(2010, 3, 1)


def test_rollup_subtotals_avoid_average_of_averages(spark, tmp_path):
    prices = [(1, Decimal(10)), (1, Decimal(20)), (2, Decimal(60)), (2, None)]
    data_dir = write_data_folder(
        tmp_path,
        mart_sales=[(1, product, 1, 1, price) for product, price in prices],
        mart_customers=[(1, "North")],
        mart_products=[(1, "pan", "Kitchen"), (2, "kite", "Toys")],
        mart_time=[(1, 2009)],
    )
    subtotals = queries.avg_sale_rollup(spark, data_dir).where("category IS NULL")
    assert_rows_equal(subtotals.select("avg_revenue"), [(30.0,)] * 3)


def test_product_at_share_boundary_gets_lower_abc_class(spark, tmp_path):
    sales = [
        (1, product, IN_2009, 1, price)
        for product, price in enumerate([40, 40, 15, 5, 0])
    ]
    classes = queries.product_abc_classes(
        spark, write_sales_data(tmp_path, sales)
    ).drop("revenue")
    assert_rows_equal(
        classes,
        [(0, 1, 0.8, "A"), (1, 1, 0.8, "A"), (2, 3, 0.95, "B"), (3, 4, 1.0, "C")],
    )


def test_revenue_change_slices_identify_injected_drivers(spark, tmp_path):
    countries = ["Valdor", "Ostrel", "Ys"]
    categories = ["Toys", "Tools", "Garden"]
    customers = [
        (c, "FM"[c % 2], date(1970, 1, 1), f"s,1,city{c},{countries[c % 3]}")
        for c in range(12)
    ]
    products = [(p, f"p{p}.{categories[p % 3]}.sub{p % 6}") for p in range(12)]

    def get_2010_units(customer: int, product: int) -> int:
        return (
            0 if product == 4 else 30 if (customer % 3, product % 3) == (2, 0) else 11
        )

    pairs = [(c, p) for c in range(12) for p in range(12)]
    sales = [(c, p, IN_2009, 10, "1") for c, p in pairs]
    sales += [(c, p, IN_2010, get_2010_units(c, p), "1") for c, p in pairs]
    data_dir = write_sales_data(tmp_path, sales, customers=customers, products=products)
    assert collect_rows(
        queries.revenue_change_slices(spark, data_dir).select("slice", "change")
    ) == [
        ("category=Toys, country=Ys", 320),
        ("category=Tools, subcategory=sub4, product_id=4", -120),
        ("everything else", 116),
    ]


def test_drivers_are_found_at_any_level_regardless_of_initial_pruning(spark, tmp_path):
    customers = [
        (c, "FM"[c % 2], date(1970, 1, 1), f"s,{c // 4},city{c // 8},land{c // 16}")
        for c in range(32)
    ]
    products = [(p, f"p{p}.cat{p // 2}.sub{p}") for p in range(6)]

    def get_2010_units(customer: int, product: int) -> int:
        in_three_way_slice = customer >= 16 and customer % 2 == 0 and product < 2
        return (
            200
            if customer == 1
            else 40 if customer // 4 == 2 or in_three_way_slice else 10
        )

    pairs = [(c, p) for c in range(32) for p in range(6)]
    sales = [(c, p, IN_2009, 10, "1") for c, p in pairs]
    sales += [(c, p, IN_2010, get_2010_units(c, p), "1") for c, p in pairs]
    data_dir = write_sales_data(tmp_path, sales, customers=customers, products=products)
    expected_drivers = [
        ("customer_id=1", 1140),
        ("country=land0, city=city1, postal_code=2", 720),
        ("category=cat0, sex=F, country=land1", 480),
    ]
    slices = queries.revenue_change_slices(spark, data_dir).select("slice", "change")
    assert collect_rows(slices) == [*expected_drivers, ("everything else", 0)]

    amounts = [(p, c, 10, get_2010_units(c, p)) for c, p in pairs]
    amounts_df = make_df(
        spark, "product_id long, customer_id long, old long, new long", amounts
    )
    cells = materialize(
        slicing.with_levels(amounts_df, load_dimensions(spark, data_dir))
    )
    selected_slices = slicing.select_slices(cells, 3, tolerance=0.1, first_floor=0.4)
    assert list(map(slicing.describe, selected_slices)) == [
        name for name, _ in expected_drivers
    ]


def test_revenue_change_slices_sum_to_totals(spark, odd_dir):
    slices = queries.revenue_change_slices(spark, odd_dir).collect()
    by_year = fetch_sql_rows(
        odd_dir, "sales", "SELECT year, sum(net_amount) FROM result GROUP BY year"
    )
    for year in (2009, 2010):
        assert sum(row[f"revenue_{year}"] for row in slices) == dict(by_year)[year]
    assert sum(row.share_of_change for row in slices) == pytest.approx(1)
