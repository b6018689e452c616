"""The sales fact table.

A *sale* is a fact row plus ``sale_date``, ``year`` and ``month``, which let reports avoid a join
to the date dimension. Only the ``FACT_COLUMNS`` are stored.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.ages import age_years
from tallystar.functions.dates import day_key, day_key_to_date, year_and_month
from tallystar.functions.money import net_amount
from tallystar.operators.joins import (
    find_hot_keys,
    lookup_join,
    salted_lookup_join,
    filter_known_ids,
)
from tallystar.operators.series import get_shuffle_partitions
from tallystar.sources.readers import Invoicing
from tallystar.sources.tables import Table
from tallystar.warehouse.dimensions import PRODUCT_ATTRIBUTES, parse_product_attributes

FACT_COLUMNS = (
    "customer_id",
    "product_id",
    "location_id",
    "date_id",
    "net_amount",
    "quantity",
    "unit_price",
    "discount_pct",
    "age",
)
FACT_KEY = (
    "customer_id",
    "product_id",
    "date_id",
    "quantity",
    "unit_price",
    "discount_pct",
)

# The deduplication key for purchases, in the compact form used during shuffles.
PURCHASE_COLUMNS = (
    "customer_id",
    "product_id",
    "sale_date",
    "quantity",
    "unit_price",
    "discount_pct",
)

# Bounds on lines per deduplication task: enough for one file, and at most a few hundred megabytes.
# Spark would size tasks by compressed bytes, which are a twentieth of the in-memory size.
_MIN_LINES_PER_TASK = 20_000
_MOST_LINES_PER_TASK = 1_000_000
# A task that only sorts for a join fits this many times as many lines in the same memory.
_SORT_HEADROOM_FACTOR = 3
# A hot key may account for 1/N of all lines, which an unsalted join sends to a single task.
_HOTTEST_KEY_DIVISOR = 3


def estimate_task_count(lines: DataFrame) -> int:
    """Estimate the number of tasks needed to deduplicate ``lines`` without oversized partitions."""
    n_lines = lines.count()
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    n_usable_cores = min(n_cores, n_lines // _MIN_LINES_PER_TASK)
    return max(1, n_usable_cores, ceil(n_lines / _MOST_LINES_PER_TASK))


def _has_skew_risk(lines: DataFrame, n_tasks: int) -> bool:
    """Return whether an unsalted join of ``lines``, sized for ``n_tasks``, may overload a task."""
    task_threshold = _SORT_HEADROOM_FACTOR * min(
        get_shuffle_partitions(lines), _HOTTEST_KEY_DIVISOR
    )
    return (
        n_tasks > task_threshold
        and lines.count() > task_threshold * _MOST_LINES_PER_TASK
    )


def sale_headers(
    sources: Invoicing, with_age: bool = False, n_tasks: int = 1
) -> DataFrame:
    """Return the dated invoices of known customers, with ``sale_date`` and optionally ``age``.

    If ``n_tasks`` is greater than 1, the join runs in that many tasks and salts hot customer keys.
    """
    dated_invoices = sources.invoices.where(F.isnotnull("invoice_date"))
    columns = [
        "invoice_id",
        "customer_id",
        F.col("invoice_date").cast("date").alias("sale_date"),
    ]
    if with_age:
        columns.append(age_years("invoice_date", "birth_date").alias("age"))
    customers = sources.customers
    join_key = "customer_id"
    if n_tasks == 1:
        return lookup_join(
            dated_invoices, customers, join_key, "inner" if with_age else "left_semi"
        ).select(*columns)
    if not with_age:
        # Join on distinct IDs, since Spark would push a semi join below the explicit repartition.
        customers = (
            customers.select(join_key)
            .repartition(estimate_task_count(customers), join_key)
            .distinct()
        )
    hot_keys = find_hot_keys(dated_invoices, join_key, n_tasks)
    headers = salted_lookup_join(
        dated_invoices,
        customers,
        join_key,
        hot_keys,
        ["invoice_id"],
        n_tasks,
        sources.customers,
    )
    return headers.select(*columns)


def _select_price_columns(sources: Invoicing) -> DataFrame:
    return sources.prices.select("price_id", "unit_price", "discount_pct")


def billed_lines(
    sources: Invoicing,
    with_age: bool = False,
    of_product: Sequence[str] = (),
    n_tasks: int = 1,
) -> DataFrame:
    """Return the lines with a known product and price, on a dated invoice of a known customer.

    Each line is enriched with the ``PURCHASE_COLUMNS`` and, optionally, the buyer's ``age`` and the
    product attributes in ``of_product``. Invoices are joined first, so a date filter reduces the
    input to the other joins. Customers are joined to invoices, which have fewer rows than lines.
    When skew is a risk, enrichment joins run in ``n_tasks`` tasks with hot keys salted.
    """

    def salted_join(
        lines: DataFrame,
        lookup_df: DataFrame,
        join_key: str,
        salt_columns: Sequence[str],
    ) -> DataFrame:
        hot_keys = find_hot_keys(sources.invoice_lines, join_key, n_tasks)
        source_df = sources.invoices if join_key == "invoice_id" else lookup_df
        return salted_lookup_join(
            lines, lookup_df, join_key, hot_keys, salt_columns, n_tasks, source_df
        )

    item_columns = ["product_id", "price_id", "quantity"]
    header_columns = ["customer_id", "sale_date"]
    lines = sources.invoice_lines
    if _has_skew_risk(lines, n_tasks):
        lines = salted_join(
            lines, sale_headers(sources, with_age, n_tasks), "invoice_id", item_columns
        )
        lines = salted_join(
            lines,
            _select_price_columns(sources),
            "price_id",
            [*header_columns, *item_columns],
        )
    else:
        lines = lookup_join(lines, sale_headers(sources, with_age), "invoice_id")
        lines = lookup_join(lines, _select_price_columns(sources), "price_id")
    if not of_product:
        return lookup_join(lines, sources.products, "product_id", "left_semi")
    products = sources.products.select("product_id", *parse_product_attributes())
    products = products.select("product_id", *of_product)
    return salted_join(lines, products, "product_id", header_columns)


def with_sale_columns(purchases: DataFrame) -> DataFrame:
    """Derive the remaining sale columns from the ``PURCHASE_COLUMNS``."""
    return purchases.withColumns(
        {
            "location_id": F.col("customer_id"),
            "date_id": day_key("sale_date"),
            "net_amount": net_amount(),
            **year_and_month("sale_date"),
        }
    )


def sales(billed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Convert billed lines to sales.

    By default, identical purchases by the same customer on the same day are deduplicated, even
    across invoices. This removes redelivered lines, but also genuine repeat purchases; pass
    ``dedupe=False`` to keep one sale per line.
    """
    retained_columns = (*PURCHASE_COLUMNS, "age", *PRODUCT_ATTRIBUTES)
    purchases = billed.select(
        *(name for name in billed.columns if name in retained_columns)
    )
    return with_sale_columns(purchases.distinct() if dedupe else purchases)


def _partition_billed_lines_by_day(sources: Invoicing) -> DataFrame:
    """Return the ``billed_lines`` with ages, evenly range-partitioned by sale date.

    Identical purchases share a partition, so one shuffle serves both deduplication and the write
    to monthly partitions. Invoices are joined last so that their columns are shuffled only once
    and repeat in consecutive rows, which compresses well in shuffle and output files. For the same
    reason, correlated columns are placed next to each other in each shuffle.
    """
    product_price_columns = ["discount_pct", "unit_price", "product_id"]
    lines = filter_known_ids(sources.invoice_lines, sources.products, "product_id")
    lines = lines.select("quantity", "invoice_id", "price_id", "product_id")
    lines = lookup_join(lines, _select_price_columns(sources), "price_id")
    lines = lines.select("invoice_id", "quantity", *product_price_columns)
    lines = lookup_join(lines, sale_headers(sources, with_age=True), "invoice_id")
    lines = lines.select(
        "quantity",
        "sale_date",
        "age",
        "customer_id",
        "invoice_id",
        *product_price_columns,
    )
    n_tasks = estimate_task_count(sources.invoice_lines)
    return lines.repartitionByRange(n_tasks, "sale_date", "customer_id", "product_id")


def sales_fact(sources: Invoicing, dedupe: bool = True) -> DataFrame:
    """Return the ``FACT_COLUMNS`` of every sale in the sources, clustered by sale date."""
    return sales(_partition_billed_lines_by_day(sources), dedupe).select(*FACT_COLUMNS)


def line_grain_fact(sources: Invoicing) -> DataFrame:
    """Return one fact row per line, with its invoice ID and identical-line count ``n_alike``."""
    n_identical = F.count("*").over(Window.partitionBy(*PURCHASE_COLUMNS))
    lines = _partition_billed_lines_by_day(sources).withColumn("n_alike", n_identical)
    return with_sale_columns(lines).select("invoice_id", *FACT_COLUMNS, "n_alike")


def fact_table(spark: SparkSession, path: str) -> Table:
    """Return the fact table, partitioned by month so a late line affects only one partition."""
    return Table(spark, path, year_and_month(day_key_to_date("date_id")))
