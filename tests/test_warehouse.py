"""Tests for building and maintaining dimension and fact tables, on hand-written synthetic rows."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallystar.functions.dates import timestamp_ntz_lit
from tallystar.sources.readers import (
    DEFAULT_CUTOFF,
    read_invoicing,
    read_table,
)
from tallystar.sources.tables import Table
from tallystar.sources.upserts import KeyedTable
from tallystar.warehouse import dimensions, facts, queries, summary
from tallystar.warehouse.history import product_history
from tallystar.warehouse.incremental import IncrementalFact, prune_sources_to_batch
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    fetch_sql_rows,
)
from tests.invented import (
    append_table_file,
    make_df,
    generate_edge_case_tables,
    write_sales_data,
)

DAY = date(2010, 3, 1)
EARLY = datetime(2011, 1, 1)
LATE = datetime(2011, 8, 1)


def test_product_dimension_parses_designations_without_cleaning(spark):
    cases = {
        "a.b.c.d": ("a", "b", "c"),
        "a.b.": ("a", "b", None),
        "a": ("a", "a", None),
        "a.": ("a", None, None),
        "a..c": ("a", "c", "c"),
        ".b.c": ("b", "b", "c"),
        " a . B": (" a ", " B", None),
        "": (None, None, None),
        None: (None, None, None),
    }
    products = make_df(spark, "products", list(enumerate(cases)))
    expected = [(product_id, *parts) for product_id, parts in enumerate(cases.values())]
    assert_rows_equal(dimensions.product_dimension(products), expected)


def test_location_dimension_parses_addresses_without_cleaning(spark):
    cases = {
        "1 rue X,01000,Lun,Valdor": ("Val", "Valdor", "Lun", "01000"),
        "1 rue X, 01000, Lun, Valdor": (" Va", " Valdor", " Lun", " 01000"),
        "1 rue X,,Lun,Valdor": (None, None, "Valdor", "Lun"),
        "1,rue X,01000,Lun,Valdor": ("Lun", "Lun", "01000", "rue X"),
        ",01000": (None, None, None, "01000"),
        "nowhere": (None, None, None, "nowhere"),
        "": (None, None, None, None),
    }
    customers = make_df(
        spark, "customer_id long, address string", list(enumerate(cases))
    )
    expected = [
        (customer_id, *parts) for customer_id, parts in enumerate(cases.values())
    ]
    assert_rows_equal(dimensions.location_dimension(customers), expected)


def test_date_dimension_has_no_gaps(spark):
    days = [date(2000, 2, 28), None, date(2000, 3, 1)]
    invoices = make_df(spark, "invoice_date date", [(day,) for day in days])
    expected = [
        ("59-2000", 59, 2, 2000, 1, 9, "MONDAY   "),
        ("60-2000", 60, 2, 2000, 1, 9, "TUESDAY  "),
        ("61-2000", 61, 3, 2000, 1, 9, "WEDNESDAY"),
    ]
    assert_rows_equal(dimensions.date_dimension(invoices), expected)


def test_sales_fact_deduplicates_unless_disabled(spark, tmp_path):
    sources = read_invoicing(
        spark, write_sales_data(tmp_path, [(7, 8, DAY, 3, "8.50")] * 2)
    )
    sale = (7, 8, 7, "60-2010", Decimal("25.5"), 3, Decimal("8.5"), 0, 40)
    assert_rows_equal(facts.sales_fact(sources), [sale])
    assert_rows_equal(facts.sales_fact(sources, dedupe=False), [sale, sale])


def test_line_stays_pending_until_late_invoice_arrives(spark, tmp_path, root):
    data_dir = write_sales_data(
        tmp_path, [(1, 1, DAY, 1, "1")], invoices=[(0, 1, DAY, LATE)]
    )
    sources = read_invoicing(spark, data_dir)
    incremental = IncrementalFact(spark, root)
    incremental.apply(sources.loaded(before=DEFAULT_CUTOFF), 0)
    assert (
        incremental.fact.read().count(),
        incremental.waiting_lines.read().count(),
    ) == (0, 1)
    incremental.apply(sources.loaded(since=DEFAULT_CUTOFF), 1)
    assert (
        incremental.fact.read().count(),
        incremental.waiting_lines.read().count(),
    ) == (1, 0)


def test_incremental_refresh_appends_new_rows_as_one_batch_per_run(
    spark, tmp_path, root
):
    data_dir = write_sales_data(tmp_path, [(1, 1, DAY, 1, "1")])
    for quantity in (2, 3):
        loaded_at = LATE + timedelta(microseconds=quantity)
        append_table_file(
            data_dir,
            "invoice_lines",
            [(0, 1, 1, 0, loaded_at), (0, 1, quantity, 0, loaded_at)],
        )
        fact = queries.fact_incremental_refresh(spark, data_dir, root, [DEFAULT_CUTOFF])
    assert_rows_equal(fact.select("quantity", "batch"), [(1, 0), (2, 1), (3, 2)])


def test_pruning_sources_to_small_batch_preserves_sales(spark, odd_dir):
    lines = make_df(
        spark, "invoice_lines", generate_edge_case_tables()["invoice_lines"][:12]
    )
    sources = replace(read_invoicing(spark, odd_dir), invoice_lines=lines)
    pruned_sources = prune_sources_to_batch(sources)
    assert 0 < pruned_sources.invoices.count() <= 12
    assert_rows_equal(
        facts.sales_fact(pruned_sources), collect_rows(facts.sales_fact(sources))
    )


def test_incremental_fact_recovers_from_failures_in_later_batch(
    spark, odd_dir, root, despite_stops
):
    first_batch = read_invoicing(spark, odd_dir).loaded(before=DEFAULT_CUTOFF)
    IncrementalFact(spark, f"{root}/incremental_fact").apply(first_batch, 0)
    fact = despite_stops(lambda: queries.fact_incremental_refresh(spark, odd_dir, root))
    assert_matches_sql(fact, odd_dir, "fact_incremental_refresh")


@pytest.mark.parametrize(
    ("merge", "table"),
    [
        (queries.dim_customer_merge, "merged_customers"),
        (queries.dim_product_merge, "merged_products"),
    ],
)
def test_dimension_merge_is_idempotent(spark, odd_dir, root, merge, table):
    merge_result = merge(spark, odd_dir, root).where(
        "action NOT IN ('deleted', 'ignored')"
    )
    target_table = KeyedTable(spark, f"{root}/{table}")
    first_snapshot = target_table.read().drop("last_invoice_date")
    assert_rows_equal(
        first_snapshot, collect_rows(merge_result.select(*first_snapshot.columns))
    )
    actions = {row.action for row in merge(spark, odd_dir, root).collect()}
    assert actions <= {"unchanged", "ignored"}
    assert_rows_equal(
        target_table.read().drop("last_invoice_date"), collect_rows(first_snapshot)
    )


@pytest.mark.usefixtures("many_tasks")
def test_product_history_handles_changes_spanning_partitions(spark):
    cycle = [
        ("U", "a.b"),
        ("U", "a.b."),
        ("D", None),
        ("D", None),
        ("I", "a.b"),
        ("U", None),
    ]
    timestamps = [EARLY + timedelta(hours=hour) for hour in range(120)]
    changes = [(i, 1, *cycle[i % len(cycle)], ts) for i, ts in enumerate(timestamps)]
    periods = [(("x", "x", None), None, timestamps[0])]
    for start in range(0, len(timestamps), len(cycle)):
        bounds = [*timestamps, None][start:]
        periods += [
            (("a", "b", None), bounds[0], bounds[2]),
            (("a", "b", None), bounds[4], bounds[5]),
        ]
        periods += [((None, None, None), bounds[5], bounds[6])]
    expected = [
        (1, n, *state, *validity)
        for n, (state, *validity) in enumerate(periods, start=1)
    ]
    products = make_df(spark, "products", [(1, "x")])
    change_log = make_df(spark, "product_changes", changes)
    assert_rows_equal(product_history(products, change_log), expected)


def test_restatement_rewrites_only_affected_month_partitions(spark, tmp_path, root):
    sales = [(1, 1, date(2010, month, 1), 1, "5") for month in (1, 2, 3)]
    lines = [
        *((i, 1, 1, i, EARLY) for i in range(3)),
        (1, 1, 1, 1, LATE),
        (2, 1, 2, 2, LATE),
    ]
    sources = read_invoicing(
        spark, write_sales_data(tmp_path, sales, invoice_lines=lines)
    )
    table = summary.summary_table(spark, root)
    table.create(summary.summarise_months(sources.loaded(before=DEFAULT_CUTOFF)))
    january_files = table.read(["year=2010/month=1"]).inputFiles()
    for _ in range(2):
        summary.recompute_affected_months(
            table, sources, sources.loaded(since=DEFAULT_CUTOFF)
        )
        monthly_totals = table.read().select("month", "n_sales", "revenue")
        assert_rows_equal(monthly_totals, [(1, 1, 5), (2, 1, 5), (3, 2, 15)])
    assert table.read(["year=2010/month=1"]).inputFiles() == january_files


def test_place_dimension_maps_every_customer(spark, odd_dir, root):
    places = queries.dim_place(spark, odd_dir, root)
    customer_places = Table(spark, f"{root}/customer_places").read()
    assert customer_places.count() == read_table(spark, odd_dir, "customers").count()
    assert_rows_equal(
        places.where("country = 'valdor'").select("city", "n_spellings"), [("mèra", 4)]
    )
    expected_counts = fetch_sql_rows(
        odd_dir, "dim_place", "SELECT place_id, n_customers FROM result"
    )
    assert_rows_equal(customer_places.groupBy("place_id").count(), expected_counts)
