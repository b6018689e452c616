"""Jobs that scan, snapshot and archive source tables. Output is written under ``root``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallystar.sources.arrivals import process_pending_batches
from tallystar.sources.readers import DEFAULT_CUTOFF, read_table
from tallystar.sources.scratch import resolve_workspace
from tallystar.sources.tables import Table, overwrite_table


def scan_table(
    spark: SparkSession, data_dir: str, table: str = "invoice_lines"
) -> DataFrame:
    """Read a full source table, validating it against its declared schema."""
    return read_table(spark, data_dir, table)


def snapshot_table(
    spark: SparkSession, data_dir: str, root: str | None = None, table: str = "prices"
) -> DataFrame:
    """Write a snapshot of a source table, overwriting the previous one."""
    return overwrite_table(
        read_table(spark, data_dir, table), root, f"{table}_snapshot"
    )


def archive_invoices(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Append new invoices to an archive exactly once, those loaded before ``cutoff`` first."""
    archive_dir = resolve_workspace(spark, root, "invoice_archive")
    archive = Table(spark, archive_dir)

    def append_batch(batch_tables: dict[str, DataFrame], batch_id: int) -> None:
        archive.append(batch_tables["invoices"], batch_id)

    process_pending_batches(
        spark, data_dir, ["invoices"], f"{archive_dir}/arrivals", [cutoff], append_batch
    )
    return archive.read()
