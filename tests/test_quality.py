"""Tests for data validation and address repair, using synthetic addresses and corruptions."""

import random
import unicodedata

from tallystar.quality import hierarchies, queries
from tallystar.quality.addresses import repair_addresses
from tallystar.sources.readers import read_invoicing, read_table
from tallystar.sources.tables import Table
from tallystar.warehouse.facts import billed_lines
from tests.comparing import assert_rows_equal, collect_rows
from tests.invented import make_df

CUSTOMERS_SCHEMA = "customer_id long, address string"


def test_quarantine_matches_lines_dropped_from_fact(spark, odd_dir, root):
    queries.fact_line_reconciliation(spark, odd_dir, root)
    sources = read_invoicing(spark, odd_dir)
    billed = billed_lines(sources).select(*sources.invoice_lines.columns)
    quarantined = Table(spark, f"{root}/dropped_lines").read().drop("outcome")
    assert_rows_equal(quarantined.union(billed), collect_rows(sources.invoice_lines))


def test_hierarchy_repair_leaves_no_member_with_multiple_parents(spark, odd_dir):
    repaired = queries.hierarchy_repair(spark, odd_dir)
    assert not repaired.where("changed").isEmpty()
    for name in ("dim_product", "dim_location"):
        dimension_df = repaired.where(repaired.dimension == name)
        assert hierarchies.find_ambiguous_members(
            dimension_df, dimension_df.columns[2:5]
        ).isEmpty()


def test_address_repair_handles_each_corruption_type(spark):
    place = ("01000", "Mèraville", "Valdor")
    null_place = (None, None, None)
    valid = ["1 rue A,01000,Mèraville,Valdor"] * 4 + ["2 rue B,55000,Mèravilla,Ostrel"]
    cases = {
        valid[0]: (*place, "sound"),
        valid[-1]: ("55000", "Mèravilla", "Ostrel", "sound"),
        "3,rue C,01000,Mèraville,Valdor": (*place, "tidied"),
        "4 RUE D, 01000, MÈRAVILLE, VALDOR": (*place, "tidied"),
        '5 rue E,01000,Me\u0300raville,Valdor,ring "twice"\nback door': (
            *place,
            "tidied",
        ),
        "6 rue F,01000,Mèravlle,Valdor": (*place, "respelled"),
        "7 rue G,01000,Mèarville,Vadlor": (*place, "respelled"),
        "13 rue M,70000,Tamrenfo,Ys": ("70000", "Tamrenfo", "Ys", "sound"),
        "14 rue N,70000,Tamrnfo,Ys": ("70000", "Tamrenfo", "Ys", "respelled"),
        "8 rue H,,Mèraville,Valdor": (*place, "completed"),
        "9 rue I,01000,Mèraville": (*place, "completed"),
        "10 rue J,01000,,Valdor": (*place, "completed"),
        "11 rue K,01000,Valdor": (*place, "completed"),
        "Mèraville": (*place, "completed"),
        "12 rue L,99000,Lun": ("99000", "Lun", None, "incomplete"),
        "": (*null_place, "incomplete"),
        None: (*null_place, "incomplete"),
    }
    addresses = [*valid[:-1], *cases]
    repaired = repair_addresses(
        make_df(spark, CUSTOMERS_SCHEMA, list(enumerate(addresses)))
    )
    expected = [(i, address, *cases[address]) for i, address in enumerate(addresses)]
    assert_rows_equal(repaired.drop("confidence"), expected)


def test_address_repair_does_not_merge_frequent_similar_names(spark):
    places = [("01000", "Valo", "Ostria")] * 30 + [("01001", "Vafo", "Ostria")] * 6
    places += [("02000", "Lun", "Istria")]
    customers = [(i, ",".join(["1 rue A", *place])) for i, place in enumerate(places)]
    repaired = repair_addresses(make_df(spark, CUSTOMERS_SCHEMA, customers))
    assert_rows_equal(repaired.select("postal_code", "city", "country"), places)


def test_address_repair_recovers_most_corrupted_copies_of_known_addresses(
    spark, medium_dir
):
    corruptions = [
        lambda street, code, city, country: f"{street},{code},{city}",
        lambda street, code, city, country: f"{street},{code},,{country}",
        lambda street, code, city, country: f"flat 2,{street},{code},{city},{country}".upper(),
        lambda street, code, city, country: f"{street},{code},{city[:3]}{city[4:]},{country}",
        lambda *parts: unicodedata.normalize("NFD", ", ".join(parts)),
    ]
    customers = read_table(spark, medium_dir, "customers").select(
        "customer_id", "address"
    )
    valid = (
        repair_addresses(customers)
        .where("status = 'sound'")
        .orderBy("customer_id")
        .collect()
    )
    assert len(valid) > 0.9 * customers.count()
    originals = [row.address.split(",") for row in random.Random(1).sample(valid, 100)]
    corrupted = [
        (-1 - i, corruptions[i % len(corruptions)](*parts))
        for i, parts in enumerate(originals)
    ]
    repaired = repair_addresses(
        customers.union(make_df(spark, CUSTOMERS_SCHEMA, corrupted))
    )
    recovered = [
        [row.postal_code, row.city, row.country] == originals[-1 - row.customer_id][1:]
        for row in repaired.where("customer_id < 0").collect()
    ]
    assert sum(recovered) >= 95


def test_address_repair_handles_misleading_and_missing_postal_codes(spark):
    cases = {
        "1 Rue,,Marentn,Valdor": "completed",
        "1 Rue,,Marenon": "completed",
        "Rue Haute, 120,75001,Marenton,Valdor": "tidied",
        "1 Rue,APT 12,75001,Marenton,Valdor": "tidied",
        "Rue Haute, 120,,Marenton,Valdor": "completed",
        "1 Rue,57001,Marenton,Valdor": "respelled",
    }
    valid = ["1 Rue,75002,Marenton,Valdor"] + ["1 Rue,75001,Marenton,Valdor"] * 200
    customers = make_df(spark, CUSTOMERS_SCHEMA, list(enumerate([*cases, *valid])))
    repaired = {row.address: row[2:] for row in repair_addresses(customers).collect()}
    for address, status in cases.items():
        assert repaired[address][:4] == ("75001", "Marenton", "Valdor", status)
        assert (repaired[address][4] == 1) == (status == "tidied")
    assert repaired[valid[0]] == ("75002", "Marenton", "Valdor", "sound", 1)
