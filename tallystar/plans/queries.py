"""End-to-end warehouse and mart jobs that read a data directory and write tables under ``root``.

Every step is atomic, and is either idempotent or skipped on a rerun. To resume an interrupted
job, run it again with the same ``root``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.grouping import union_with_label
from tallystar.plans.refreshing import RefreshedStar, table_sizes
from tallystar.reports import mart
from tallystar.session import run_concurrently
from tallystar.sources.arrivals import process_invoicing_batches
from tallystar.sources.files import fingerprint
from tallystar.sources.readers import (
    DEFAULT_CUTOFF,
    INVOICING_TABLES,
    read_invoicing,
    read_mart,
    read_table,
    table_path,
)
from tallystar.sources.scratch import materialize, resolve_workspace


def _fingerprint_sources(spark: SparkSession, data_dir: str) -> str:
    return fingerprint(spark, (table_path(data_dir, name) for name in INVOICING_TABLES))


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Append new source rows, refresh the star schema and return its table sizes at each stage.

    The first run starts by building the star schema as of ``cutoff``. The sizes show that the
    persisted tables remain unchanged until they are refreshed.
    """
    workspace = resolve_workspace(spark, root, "refreshed_star")
    star = RefreshedStar(spark, workspace)
    process_invoicing_batches(spark, data_dir, workspace, [cutoff], star.take)
    return star.last_refresh()
