"""Merge-on-read and partition-level upserts that avoid rewriting the whole table."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.sources.tables import Table

_REVISION_COLUMN = "_revision"
_DELETED_COLUMN = "_deleted"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class KeyedTable:
    """A merge-on-read dimension table with one row per ``id``, supporting upserts and deletes.

    Changed IDs are spread across all files, so updating in place would rewrite the whole dimension
    for every batch. Instead, each batch appends only its changes, and reads select the latest
    revision of each ID. The table is compacted after ``max_revisions`` batches.
    """

    def __init__(self, spark: SparkSession, path: str, max_revisions: int = 32):
        self._table = Table(spark, path)
        self._max_revisions = max_revisions

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._table.exists()

    def holds(self, batch: int) -> bool:
        """Return whether ``batch`` or a later batch has been committed."""
        return self._table.holds(batch)

    def create(self, rows: DataFrame) -> "KeyedTable":
        """Create the table from ``rows`` if it does not already exist."""
        self._table.create(_with_revision_metadata(rows, 0, F.lit(False)))
        return self

    def upsert(
        self,
        changes: DataFrame,
        deleted: Column | None = None,
        batch: int | None = None,
    ) -> "KeyedTable":
        """Upsert ``changes``, deleting where ``deleted`` is true. IDs must be unique per call."""
        deleted = F.lit(False) if deleted is None else deleted
        self._table.append(
            _with_revision_metadata(changes, self._table.version(), deleted), batch
        )
        if len(self._table.folders()) > self._max_revisions:
            self._table.replace(_with_revision_metadata(self.read(), 0, F.lit(False)))
        return self

    def read(self) -> DataFrame:
        """Return the latest row for each ID, excluding deleted IDs."""
        rows = self._table.read()
        if len(self._table.folders()) > 1:
            changes = rows.where(F.col(_REVISION_COLUMN) > 0)
            unchanged = rows.where(F.col(_REVISION_COLUMN) == 0).join(
                changes, "id", "left_anti"
            )
            latest = changes.groupBy("id").agg(
                F.max_by(F.struct("*"), _REVISION_COLUMN).alias("row")
            )
            rows = unchanged.unionByName(latest.select("row.*"))
        return rows.where(~F.col(_DELETED_COLUMN)).drop(
            _REVISION_COLUMN, _DELETED_COLUMN
        )


def _with_revision_metadata(
    rows: DataFrame, revision: int, deleted: Column
) -> DataFrame:
    return rows.withColumns(
        {_REVISION_COLUMN: F.lit(revision), _DELETED_COLUMN: deleted}
    )


def upsert_totals(
    table: Table, deltas: DataFrame, keys: Sequence[str], batch: int
) -> None:
    """Add ``deltas`` to the stored totals by key, rewriting only the affected partitions."""
    if not table.exists():
        table.replace(deltas, batch)
    elif not table.holds(batch):
        sum_exprs = [
            F.sum(name).alias(name) for name in deltas.columns if name not in keys
        ]
        with cached(deltas):
            affected_partitions = table.partitions_of(deltas)
            totals = (
                table.read(affected_partitions)
                .unionByName(deltas)
                .groupBy(*keys)
                .agg(*sum_exprs)
            )
            table.replace_partitions(totals, affected_partitions, batch)
