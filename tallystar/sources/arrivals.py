"""Incremental ingestion of newly delivered source files in numbered batches."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tallystar.sources import files
from tallystar.sources.readers import (
    Invoicing,
    loaded_between,
    read_invoicing,
    read_table,
    table_path,
)
from tallystar.sources.tables import CommitLog


class SourceModifiedError(RuntimeError):
    """Raised when a source file has changed since it was registered for ingestion."""


def process_pending_batches(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    checkpoint_dir: str,
    cutoffs: Sequence[datetime],
    process_batch: Callable[[dict[str, DataFrame], int], object],
) -> None:
    """Call ``process_batch`` with the per-table DataFrames and batch ID of each pending batch.

    The first run splits the existing data into batches at the ``loaded_at`` ``cutoffs``. Later runs
    put all new files in one batch, regardless of row timestamps. Batches are recorded in
    ``checkpoint_dir`` before processing and replayed with the same rows after an interruption, so
    ``process_batch`` must be idempotent. Files from completed batches may be deleted, but a change
    in a file's size raises ``SourceModifiedError``.
    """
    commit_log = CommitLog(spark, checkpoint_dir)
    base_uri = files.qualify_path(spark, data_dir)
    file_sizes = files.sizes(spark, [table_path(data_dir, table) for table in tables])
    _register_batches(
        commit_log,
        {path.removeprefix(base_uri): size for path, size in file_sizes.items()},
        cutoffs,
    )

    def read_batch(table: str, batch: dict) -> DataFrame:
        source_df = read_table(spark, data_dir, table)
        paths = [
            base_uri + name
            for name in batch["files"]
            if name.startswith(table_path("", table))
        ]
        batch_df = (
            spark.read.schema(source_df.schema).parquet(*paths)
            if paths
            else source_df.limit(0)
        )
        return batch_df.where(
            loaded_between(
                *(bound and datetime.fromisoformat(bound) for bound in batch["span"])
            )
        )

    state = commit_log.latest()
    for batch in state["unfinished"]:
        process_batch(
            {table: read_batch(table, batch) for table in tables}, batch["number"]
        )
    if state["unfinished"]:
        commit_log.follow(state, unfinished=[])


def process_invoicing_batches(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str,
    cutoffs: Sequence[datetime],
    process_batch: Callable[[Invoicing, int], object],
) -> None:
    """Run ``process_pending_batches`` on invoices and lines, with all master data in each batch."""

    def process_with_master_data(
        batch_tables: dict[str, DataFrame], batch_id: int
    ) -> None:
        process_batch(
            replace(read_invoicing(spark, data_dir), **batch_tables), batch_id
        )

    tables = ["invoices", "invoice_lines"]
    process_pending_batches(
        spark,
        data_dir,
        tables,
        f"{workspace_dir}/arrivals",
        cutoffs,
        process_with_master_data,
    )


def _register_batches(
    commit_log: CommitLog, current_sizes: dict[str, int], cutoffs: Sequence[datetime]
) -> None:
    state = commit_log.latest()
    known_sizes = state.get("sizes", {})
    if modified_files := [
        name
        for name, size in current_sizes.items()
        if known_sizes.get(name, size) != size
    ]:
        raise SourceModifiedError(
            f"{modified_files[0]} has changed; deliver new rows as new files"
        )
    new_files = sorted(current_sizes.keys() - known_sizes.keys())
    if state and not new_files:
        return
    boundaries = [] if state else [cutoff.isoformat() for cutoff in sorted(cutoffs)]
    intervals = enumerate(
        pairwise([None, *boundaries, None]), start=state.get("n_batches", 0)
    )
    batches = [
        {"number": batch_id, "files": new_files, "span": interval}
        for batch_id, interval in intervals
    ]
    commit_log.follow(
        state,
        sizes=known_sizes | current_sizes,
        unfinished=state.get("unfinished", []) + batches,
        n_batches=batches[-1]["number"] + 1,
    )
