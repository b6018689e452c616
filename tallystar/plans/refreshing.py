"""A star schema that is refreshed after each batch and is stale between refreshes."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.grouping import union_with_label
from tallystar.session import run_concurrently
from tallystar.sources.readers import Invoicing
from tallystar.sources.tables import CommitLog, Table
from tallystar.warehouse.star import Star
from tallystar.warehouse.store import StarStore

STAGES = ("built", "appended", "refreshed")


def table_sizes(star: Star) -> DataFrame:
    """Return the row count of each star schema table, plus the fact table's total revenue."""
    n_rows = F.count("*").alias("n_rows")
    sizes = {name: df.agg(n_rows) for name, df in star.by_name().items()}
    sizes["fact_sales"] = star.sales.agg(n_rows, F.sum("net_amount").alias("revenue"))
    return union_with_label(sizes, "table_name")


class RefreshedStar:
    """Persisted invoices and invoice lines, and the star schema built from them.

    Each batch is processed in two steps: append and refresh. After each step, the commit log
    records the published build. The log also serves as the checkpoint for resuming a job.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._invoices = Table(spark, f"{root}/invoices")
        self._lines = Table(spark, f"{root}/invoice_lines")
        self._store = StarStore(spark, f"{root}/star")
        self._log = CommitLog(spark, f"{root}/log")

    def take(self, batch: Invoicing, batch_id: int) -> None:
        """Append a batch's invoices and lines and refresh the star schema. Batch ids start at 0."""
        completed_steps = self._log.latest().get("version", 0)
        if completed_steps <= 2 * batch_id:
            run_concurrently(
                self._spark,
                lambda: self._invoices.append(batch.invoices, batch_id),
                lambda: self._lines.append(batch.invoice_lines, batch_id),
            )
            self._log_step()
        if completed_steps <= 2 * batch_id + 1:
            invoices = self._invoices.read()
            lines = self._lines.read()
            sources = replace(batch, invoices=invoices, invoice_lines=lines)
            self._store.refresh(sources, f"batch-{batch_id}")
            self._log_step()

    def last_refresh(self) -> DataFrame:
        """Return the published table sizes at the three ``STAGES`` of the latest batch."""
        builds = zip(STAGES, self._log.latest()["builds"], strict=True)
        sizes = {stage: table_sizes(self._store.build(name)) for stage, name in builds}
        return union_with_label(sizes, "stage")

    def _log_step(self) -> None:
        state = self._log.latest()
        builds = [*state.get("builds", []), self._store.current_build()]
        self._log.follow(state, builds=builds[-len(STAGES) :])
