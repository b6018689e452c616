"""Readers for source tables, each stored as a Parquet file or directory ``<name>.parquet``."""

from dataclasses import dataclass, fields, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import timestamp_ntz_lit
from tallystar.session import run_concurrently
from tallystar.sources.schemas import conform_to_schema, resolve_source_schema

# End of the initial load for incremental jobs, unless overridden with ``cutoff``.
DEFAULT_CUTOFF = datetime(2011, 7, 1)


def loaded_between(
    since: datetime | None = None, before: datetime | None = None
) -> Column:
    """Build a predicate for ``since <= loaded_at < before``. Either bound may be omitted."""
    condition = F.lit(True)
    if since:
        condition &= F.col("loaded_at") >= timestamp_ntz_lit(since)
    if before:
        condition &= F.col("loaded_at") < timestamp_ntz_lit(before)
    return condition


@dataclass(frozen=True)
class Invoicing:
    """The five tables of the invoicing system, from which the warehouse is built."""

    customers: DataFrame
    products: DataFrame
    prices: DataFrame
    invoices: DataFrame
    invoice_lines: DataFrame

    def loaded(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> "Invoicing":
        """Return a copy with invoices and invoice lines filtered to a ``loaded_at`` range."""
        return replace(
            self,
            invoices=self.invoices.where(loaded_between(since, before)),
            invoice_lines=self.invoice_lines.where(loaded_between(since, before)),
        )


@dataclass(frozen=True)
class Mart:
    """A prebuilt sales star schema. It shares no IDs with the invoicing system."""

    sales: DataFrame
    customers: DataFrame
    products: DataFrame
    time: DataFrame

    def dimensions(self) -> list[tuple[DataFrame, str]]:
        """Return (dimension, join key) pairs, time first so a year filter shrinks later joins."""
        return [
            (self.time, "time_id"),
            (self.customers, "customer_id"),
            (self.products, "product_id"),
        ]


INVOICING_TABLES = tuple(field.name for field in fields(Invoicing))
MART_TABLES = tuple(f"mart_{field.name}" for field in fields(Mart))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table, raising ``SchemaMismatchError`` unless it matches its declared schema.

    The schema is validated rather than passed to the reader, because Spark would fill a missing
    column with nulls and downstream joins would then silently drop every row.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return conform_to_schema(df, resolve_source_schema(name, df), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables, listing files and validating schemas concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def read_invoicing(spark: SparkSession, data_dir: str) -> Invoicing:
    """Read the five invoicing tables."""
    return Invoicing(*read_tables(spark, data_dir, *INVOICING_TABLES))


def read_mart(spark: SparkSession, data_dir: str) -> Mart:
    """Read the four tables of the mart."""
    return Mart(*read_tables(spark, data_dir, *MART_TABLES))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a source table as a file stream with its declared schema."""
    schema = read_table(spark, data_dir, name).schema
    # A file stream needs a directory or a glob. This glob matches either a file or a directory.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)
