"""Star schema interface for reports, backed by source views or stored tables."""

from dataclasses import replace
from functools import cached_property
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions import ColumnOrName
from tallystar.functions.dates import day_key_to_date, in_months
from tallystar.operators.joins import find_hot_keys, lookup_join, salted_lookup_join
from tallystar.operators.series import date_bounds
from tallystar.sources.readers import Invoicing, read_invoicing, read_tables
from tallystar.warehouse import dimensions, facts

DIMENSION_TABLES = ("dim_customer", "dim_product", "dim_location", "dim_date")
MEASURES = ("n_sales", "total_quantity", "revenue")


class Dimensions:
    """The four dimension tables, loaded lazily by subclasses."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_location: DataFrame
    dim_date: DataFrame

    def dimension(self, name: str) -> DataFrame:
        """Return one of the ``DIMENSION_TABLES`` by name."""
        return getattr(self, name)

    def by_name(self) -> dict[str, DataFrame]:
        """Return the four dimensions keyed by table name."""
        return {name: self.dimension(name) for name in DIMENSION_TABLES}

    @cached_property
    def calendar(self) -> DataFrame:
        """The date dimension with a ``sale_date`` column derived from its key."""
        return self.dim_date.withColumn("sale_date", day_key_to_date("id"))

    @cached_property
    def span(self) -> Column:
        """The calendar's ``first`` and ``last`` dates, as a scalar subquery."""
        return date_bounds(self.calendar, "sale_date")

    def with_product(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Join product dimension attributes to ``df`` on ``product_id``."""
        products = self.dim_product.select(F.col("id").alias("product_id"), *attributes)
        return lookup_join(df, products, "product_id")

    def with_buyer(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Join customer and location dimension attributes to ``df`` on ``customer_id``.

        The dimensions share a key and are joined first, so ``df`` is shuffled at most once.
        """
        return lookup_join(df, self._buyers(*attributes), "customer_id")

    def _buyers(self, *attributes: str) -> DataFrame:
        customer_attributes = set(attributes) & set(dimensions.CUSTOMER_ATTRIBUTES)
        if not customer_attributes:
            buyers = self.dim_location
        elif customer_attributes == set(attributes):
            buyers = self.dim_customer
        else:
            buyers = self.dim_customer.join(self.dim_location, "id")
        return buyers.select(F.col("id").alias("customer_id"), *attributes)


class Star(Dimensions):
    """A star schema consisting of the sales fact table and its dimensions.

    ``aged_sales`` holds the fact rows with ``sale_date``, ``year`` and ``month``. ``sales`` holds
    the same rows but may omit the buyer's ``age``, which few reports use.
    """

    sales: DataFrame
    aged_sales: DataFrame

    @cached_property
    def n_tasks(self) -> int:
        """The task count for a stage that holds about one row per sale in memory."""
        return facts.estimate_task_count(self.sales)

    def tables(self) -> dict[str, DataFrame]:
        """Return the fact and dimension tables keyed by table name."""
        return {
            **self.by_name(),
            "fact_sales": self.aged_sales.select(*facts.FACT_COLUMNS),
        }

    def create_views(self) -> None:
        """Register all five tables as temporary views for ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def sales_with(self, *product_attributes: str, aged: bool = False) -> DataFrame:
        """Return sales with the given product attributes. Set ``aged`` to include buyer age."""
        return self.with_product(
            self.aged_sales if aged else self.sales, *product_attributes
        )

    def hot_buyers(self) -> list[int]:
        """Return the few customer IDs that account for a large share of sales (hot keys)."""
        return find_hot_keys(self.sales, "customer_id")

    def with_buyer_of_sale(self, sales: DataFrame, *attributes: str) -> DataFrame:
        """Like ``with_buyer``, but salt the join to handle customer skew in unaggregated sales."""
        buyers = self._buyers(*attributes)
        salt_columns = ["product_id", "sale_date"]
        return salted_lookup_join(
            sales, buyers, "customer_id", self.hot_buyers(), salt_columns
        )

    def sales_in(self, *years: int) -> DataFrame:
        """Return sales for the given years, pruning partitions where storage allows."""
        return self.sales.where(F.col("year").isin(*years))

    def totals(self, *keys: ColumnOrName) -> DataFrame:
        """Aggregate ``MEASURES`` by ``keys``, reducing each hot product or buyer key to one row."""
        return totals(self.sales, *keys)

    def category_totals(self, *keys: ColumnOrName) -> DataFrame:
        """Aggregate ``MEASURES`` by product category and the given sales columns."""
        return totals(self.sales_with("category"), "category", *keys)


class DerivedDimensions(Dimensions):
    """Dimensions computed as views over the source tables."""

    def __init__(self, customers: DataFrame, products: DataFrame, invoices: DataFrame):
        self._customers = customers
        self._products = products
        self._invoices = invoices

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.customer_dimension(self._customers, self._invoices)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.product_dimension(self._products)

    @cached_property
    def dim_location(self) -> DataFrame:
        return dimensions.location_dimension(self._customers)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.date_dimension(self._invoices)

    @cached_property
    def span(self) -> Column:
        return date_bounds(self._invoices, "invoice_date")


class DerivedStar(DerivedDimensions, Star):
    """A star schema computed as views over the source tables, for one-off reports.

    ``dedupe=False`` counts every invoice line as a sale, including repeat purchases.
    """

    def __init__(self, sources: Invoicing, dedupe: bool = True):
        super().__init__(sources.customers, sources.products, sources.invoices)
        self._sources = sources
        self._dedupe = dedupe

    @cached_property
    def n_tasks(self) -> int:
        return facts.estimate_task_count(self._sources.invoice_lines)

    @cached_property
    def sales(self) -> DataFrame:
        return facts.sales(facts.billed_lines(self._sources), self._dedupe)

    @cached_property
    def aged_sales(self) -> DataFrame:
        return facts.sales(
            facts.billed_lines(self._sources, with_age=True), self._dedupe
        )

    def sales_with(self, *product_attributes: str, aged: bool = False) -> DataFrame:
        lines = facts.billed_lines(
            self._sources, aged, product_attributes, self.n_tasks
        )
        if self._dedupe and self.n_tasks > 1:
            # Most purchases are unique, so a deduplication task holds nearly all its input in memory.
            lines = lines.repartition(self.n_tasks, *facts.PURCHASE_COLUMNS)
        return facts.sales(lines, self._dedupe)

    def hot_buyers(self) -> list[int]:
        return find_hot_keys(self._invoices, "customer_id")

    def sales_in(self, *years: int) -> DataFrame:
        date_filter = in_months("invoice_date", product(years, range(1, 13)))
        sources = replace(
            self._sources, invoices=self._sources.invoices.where(date_filter)
        )
        return facts.sales(facts.billed_lines(sources), self._dedupe)


def totals(sales: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Group ``sales`` by ``keys`` and compute the ``MEASURES``."""
    return sales.groupBy(*keys).agg(
        F.count("*").alias("n_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("net_amount").alias("revenue"),
    )


def load_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    """Derive the dimensions from the source tables in ``data_dir``."""
    return DerivedDimensions(
        *read_tables(spark, data_dir, "customers", "products", "invoices")
    )


def load_star(spark: SparkSession, data_dir: str) -> Star:
    """Derive the star schema from the source tables in ``data_dir``."""
    return DerivedStar(read_invoicing(spark, data_dir))
