"""Small source tables for tests. All names, addresses and malformed values are synthetic."""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.sources.readers import table_path
from tallystar.sources.schemas import SCHEMAS

Rows = Sequence[tuple]

DESIGNATIONS = [
    *(
        "pan.Kitchen.Pans",
        "pan.Kitchen.Pots",
        "pot.Kitchen.Pots",
        "pot.Garden.Pots",
        "kite.Toys",
    ),
    *(
        "a.b.c.d",
        "a.b.",
        "a",
        "a.",
        "a..c",
        ".b.c",
        "...",
        "",
        None,
        " pan . KITCHEN . Pans ",
    ),
    *("чай.Drinks.𠮷", "tea.Drinks.～", "tea.Drinks.𠮷", "two\nlines.Toys.Kites"),
    "x" * 3000 + ".Toys",
]
ADDRESSES = [
    *(
        "1 rue A,01000,Mèra,Valdor",
        "2 rue B,01000,Me\u0300ra,Valdor",
        "3 RUE C,01000,MÈRA,VALDOR",
    ),
    *(
        "4 rue D, 01000, Mèra, Valdor",
        "5 rue E,01001,Mèra,Ostrel",
        "6 rue F,01001,Lun,Ostrel",
    ),
    *(
        "7 rue G,02000,Lun,𠮷芦萌国",
        "8,rue H,03000,Tam,Ys",
        "9 rue I,,Tam,Ys",
        "10 rue J,03000,Tam",
    ),
    *(
        '11 rue K,03000,Tam,Ys,ring "twice"\nback door',
        "s, , ,",
        "s,Tam,03000,Ys",
        "nowhere",
    ),
    *(",,,", "", None),
]
DAYS = [
    *(
        date(2008, 12, 31),
        date(2009, 1, 1),
        date(2009, 1, 8),
        date(2009, 1, 31),
        date(2009, 2, 1),
    ),
    *(
        date(2010, 1, 8),
        date(2010, 2, 28),
        date(2011, 6, 30),
        date(2011, 7, 1),
        date(2011, 10, 1),
    ),
]


def _to_arrow_table(rows: Rows, schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a source table name or a DDL string."""
    parsed = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, parsed), parsed)


def append_table_file(data_dir: Path | str, name: str, rows: Rows) -> None:
    """Atomically add a Parquet file to a table so a running stream never reads a partial file."""
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    temp_path = table_dir / "_arriving"
    pq.write_table(_to_arrow_table(rows, SCHEMAS[name]), temp_path)
    temp_path.rename(part_path)


def write_data_folder(data_dir: Path, **tables: Rows) -> str:
    """Write all source tables to ``data_dir``, leaving unspecified tables empty."""
    for name in SCHEMAS:
        append_table_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def write_sales_data(data_dir: Path, sales: Rows, **tables: Rows) -> str:
    """Write source tables with a single-line invoice per (customer, product, day, quantity, price)."""
    loaded_at = datetime(2011, 1, 1)
    customers, products = ({sale[index] for sale in sales} for index in (0, 1))
    derived = {
        "customers": [
            (customer, "F", date(1970, 1, 1), ADDRESSES[0]) for customer in customers
        ],
        "products": [(product, f"p{product}.Toys.Kites") for product in products],
        "prices": [
            (i, Decimal(s[4]), Decimal(0), s[1], s[2]) for i, s in enumerate(sales)
        ],
        "invoices": [(i, s[0], s[2], loaded_at) for i, s in enumerate(sales)],
        "invoice_lines": [(i, s[1], s[3], i, loaded_at) for i, s in enumerate(sales)],
    }
    return write_data_folder(data_dir, **{**derived, **tables})


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables with frequent ties, duplicates, nulls and orphaned keys."""
    rng = random.Random(seed)
    choice = rng.choice
    base_id = 2**40

    def id_range(n: int) -> range:
        return range(base_id, base_id + n)

    def random_fk(n: int) -> int | None:
        return rng.choices(
            [base_id, choice(id_range(n)), base_id + n + 5, None], [6, 16, 1, 1]
        )[0]

    def jitter(timestamp: datetime) -> datetime:
        bounds = (timedelta(hours=-24), timedelta(hours=168))
        out_of_bounds = (
            bounds[0] - timedelta(seconds=1),
            bounds[1] + timedelta(seconds=1),
            timedelta(95),
        )
        return timestamp + choice([timedelta(0)] * 6 + [*bounds, *out_of_bounds])

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(rows + rows[::7], len(rows) + len(rows[::7]))

    midnights = [datetime(day.year, day.month, day.day) for day in DAYS]
    ages_in_days = (-100, 10_957, 10_958, 16_801, 16_802, 22_280, 22_281)
    birth_dates = [
        None,
        *(day - timedelta(age) for age in ages_in_days for day in DAYS[-3:]),
    ]
    quantities = [1, 1, 1, 2, 3, 5, 0, -2, None]
    amounts = [
        *map(Decimal, ("1.00", "1.00", "2.50", "19.99", "0.00", "9999999.99")),
        None,
    ]
    discounts = [*map(Decimal, ("0", "0", "12.35", "50", "100")), None]

    invoices = [
        (i, random_fk(30), choice([*DAYS, None]), jitter(choice(midnights[-4:])))
        for i in id_range(120)
    ]
    load_times = {invoice[0]: invoice[3] for invoice in invoices}
    lines = [
        (
            i,
            random_fk(22),
            choice(quantities),
            random_fk(40),
            jitter(load_times.get(i, midnights[0])),
        )
        for i in (random_fk(110) for _ in range(450))
    ]
    for original in invoices[:12]:
        invoices.append((original[0] + 1000, *original[1:]))
        lines += [
            (original[0] + 1000, *line[1:]) for line in lines if line[0] == original[0]
        ]

    raw_dates = [
        " 2012-01-05 ",
        "2012-01-06",
        "2012-02-30",
        "2012-1-5",
        "2012-01-05\n",
        "",
        None,
    ]
    raw_quantities = [
        " 3 ",
        "-007",
        "999999999",
        "1000000000",
        "+1",
        "2.0",
        "٣",
        "1\n",
        "",
        None,
    ]
    staged = [
        (
            record_id,
            choice([base_id + 500 + record_id % 25] * 12 + [base_id + 1, None]),
            choice([base_id + record_id % 25 + 10] * 20 + [base_id, None]),
            choice(["2012-01-05"] * 25 + raw_dates),
            random_fk(22),
            choice(["2"] * 15 + raw_quantities),
            random_fk(40),
            datetime(2012, 1, choice([6, 7]), 2),
        )
        for record_id in id_range(110)
    ]
    changes = [
        (
            change_id,
            random_fk(28) or base_id,
            operation,
            None if operation == "D" else choice(DESIGNATIONS),
            changed_at,
        )
        for change_id in id_range(70)
        for operation, changed_at in [(choice("IUUUD"), jitter(choice(midnights)))]
    ]
    return {
        "customers": [
            (
                i,
                choice(["F", "F", "M", "f", "", None]),
                choice(birth_dates),
                ADDRESSES[i % len(ADDRESSES)],
            )
            for i in id_range(36)
        ],
        "products": [(i, DESIGNATIONS[i % len(DESIGNATIONS)]) for i in id_range(25)],
        "prices": [
            (
                i,
                choice(amounts),
                choice(discounts),
                random_fk(22),
                choice([*DAYS[:7], None]),
            )
            for i in id_range(40)
        ],
        "invoices": invoices,
        "invoice_lines": with_duplicates(lines),
        "staged_lines": with_duplicates(staged),
        "product_changes": with_duplicates(changes),
        "mart_sales": with_duplicates(
            [
                (
                    random_fk(10),
                    random_fk(12),
                    random_fk(8),
                    choice(quantities),
                    choice(amounts),
                )
                for _ in range(300)
            ]
        ),
        "mart_customers": [
            (i, choice(["North", "NORTH", "South ", "", None])) for i in id_range(10)
        ],
        "mart_products": [
            (
                i,
                choice(["pan", "pot", "kite", None]),
                choice(["Kitchen", "Toys", "", None]),
            )
            for i in id_range(12)
        ],
        "mart_time": list(
            enumerate([2009, 2010, 2008, 2009, 2010, 2011, None, 2010], base_id)
        ),
    }
