"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before it writes the new ones, and its append mode
duplicates rows when a job is retried. Here each write goes to a new folder, and a small commit
file then lists the folders that make up the table::

    <table>/data/write=<id>/<partition folders>/part-*.parquet
    <table>/_commits/0000000001.json

A job that fails midway therefore leaves the table unchanged. Files are never deleted, and a table
supports only one writer at a time.
"""

import json
import logging
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.sources import files
from tallystar.sources.schemas import SchemaMismatchError, conform_to_schema
from tallystar.sources.scratch import resolve_workspace

_log = logging.getLogger(__name__)

# The folder name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class CommitLog:
    """A log of versioned commit files. The highest version holds the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = f"{folder}/_commits"
        self._seen = 0

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"

    def latest(self) -> dict:
        """Return the current state and its ``version``, or an empty dict before the first commit.

        Versions are contiguous, so exponential search finds the latest without listing the folder.
        """
        version = self._seen
        stride = 1
        found_upper_bound = False
        while stride:
            if files.exists(self._spark, self._path(version + stride)):
                version += stride
            else:
                found_upper_bound = True
            stride = stride // 2 if found_upper_bound else stride * 2
        self._seen = version
        return (
            json.loads(files.read_text(self._spark, self._path(version)))
            if version
            else {}
        )

    def follow(self, previous_state: dict, **changes) -> None:
        """Commit the version after ``previous_state``. Fail if another writer already has."""
        version = previous_state.get("version", 0) + 1
        state_json = json.dumps({**previous_state, **changes, "version": version})
        files.create_file_atomically(
            self._spark, self._path(version), state_json.encode()
        )


class Table:
    """A Parquet table backed by a commit log.

    ``layout`` maps partition column names to their expressions. It is optional for reads but
    required to append to a partitioned table. Writes may pass an increasing ``batch`` ID: batches
    that are already committed are skipped, which makes retries idempotent. Rows are shuffled by
    the partition columns unless the caller marks them as already ``clustered``.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Mapping[str, Column] | None = None
    ):
        self.spark = spark
        self.path = path
        self._layout = dict(layout or {})
        self._commits = CommitLog(spark, path)

    def version(self) -> int:
        """Return the number of committed writes."""
        return self._commits.latest().get("version", 0)

    def exists(self) -> bool:
        """Return whether the table has a commit, even if it has no rows."""
        return self.version() > 0

    def holds(self, batch: int) -> bool:
        """Return whether ``batch`` or a later batch has been committed."""
        return batch <= self._commits.latest().get("batch", -1)

    def folders(self) -> list[str]:
        """Return the table's current Parquet folders, for tools that read them directly."""
        return [
            self._data(folder) for folder in self._commits.latest().get("folders", [])
        ]

    def unused_folders(self) -> list[str]:
        """Return superseded and uncommitted folders, safe to delete while no job uses the table."""
        active_folders = set(self._commits.latest().get("folders", []))
        active_writes = {folder.partition("/")[0] for folder in active_folders}
        unused = []
        for path in files.glob_paths(self.spark, self._data("*")):
            name = path.rpartition("/")[2]
            unused += (
                sorted(set(self._leaves(name)) - active_folders)
                if name in active_writes
                else [name]
            )
        return [self._data(folder) for folder in unused]

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of ``df`` map to, such as ``year=2009/month=1``."""
        path_segments = [
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(expr.cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name, expr in self._layout.items()
        ]
        return {
            row[0]
            for row in df.select(F.concat_ws("/", *path_segments)).distinct().collect()
        }

    def read(
        self, partitions: Collection[str] | None = None, with_layout: bool = False
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect it.

        ``with_layout`` includes the partition columns, so filters on them can prune partitions.
        """
        state = self._commits.latest()
        if not state:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        schema = StructType.fromJson(state["schema"])
        paths = [
            self._data(folder)
            for folder in state["folders"]
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        if paths:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self._data(""))
                .parquet(*paths)
            )
        else:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            df = (
                self.spark.range(0)
                .select(*null_columns)
                .withColumns(self._layout)
                .limit(0)
            )
        partition_columns = [
            name for name in self._layout if with_layout and name not in schema.names
        ]
        return df.select(*schema.names, *partition_columns)

    def replace(
        self, df: DataFrame, batch: int | None = None, clustered: bool = False
    ) -> "Table":
        """Overwrite the entire table with ``df``."""
        return self._write(df, batch, clustered, keeps=lambda partition: False)

    def create(self, df: DataFrame, clustered: bool = False) -> "Table":
        """Create the table from ``df`` if it does not already exist."""
        return self if self.exists() else self.replace(df, clustered=clustered)

    def append(self, df: DataFrame, batch: int | None = None) -> "Table":
        """Append ``df``, which must match the table's schema."""
        return self.replace_partitions(df, (), batch)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], batch: int | None = None
    ) -> "Table":
        """Atomically drop ``partitions`` and append ``df``, without rewriting other files."""
        if state := self._commits.latest():
            if state["layout"] != list(self._layout):
                raise SchemaMismatchError(
                    f"{self.path} is laid out by {state['layout']}"
                )
            df = conform_to_schema(df, StructType.fromJson(state["schema"]), self.path)
        return self._write(
            df, batch, clustered=False, keeps=lambda name: name not in partitions
        )

    def compact(self, max_folders: int = 1) -> "Table":
        """Rewrite each partition that is fragmented across more than ``max_folders`` folders."""
        folder_counts = Counter(
            map(_parse_partition_value, self._commits.latest().get("folders", []))
        )
        fragmented = {
            partition for partition, n in folder_counts.items() if n > max_folders
        }
        if not fragmented:
            return self
        return self.replace_partitions(
            self.read(fragmented).hint("rebalance"), fragmented
        )

    def _write(
        self,
        df: DataFrame,
        batch: int | None,
        clustered: bool,
        keeps: Callable[[str], bool],
    ) -> "Table":
        if batch is not None and self.holds(batch):
            _log.info("%s already holds batch %d", self.path, batch)
            return self
        state = self._commits.latest()
        retained_folders = [
            folder
            for folder in state.get("folders", [])
            if keeps(_parse_partition_value(folder))
        ]
        self._commits.follow(
            state,
            schema=df.schema.jsonValue(),
            layout=list(self._layout),
            folders=retained_folders + self._write_folders(df, clustered),
            batch=state.get("batch", -1) if batch is None else batch,
        )
        _log.info("wrote %s", self.path)
        return self

    def _write_folders(self, df: DataFrame, clustered: bool) -> list[str]:
        write_folder = f"write=w{uuid4().hex}"
        if self._layout:
            df = df.withColumns(self._layout)
        if self._layout and not clustered:
            # Rebalance so that small partitions get one file and large ones are split across tasks.
            df = df.hint("rebalance", *self._layout)
        df.write.partitionBy(*self._layout).parquet(
            self._data(write_folder), compression="zstd"
        )
        return self._leaves(write_folder)

    def _leaves(self, write_folder: str) -> list[str]:
        leaf_paths = files.glob_paths(
            self.spark, self._data(write_folder) + "/*=*" * len(self._layout)
        )
        return [path[path.index(write_folder) :] for path in leaf_paths]

    def _data(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition("/")[2])


def partition_by_columns(*names: str) -> dict[str, Column]:
    """Return a layout that partitions by the given numeric, date or boolean columns."""
    return {name: F.col(name) for name in names}


def overwrite_table(
    df: DataFrame,
    root: str | None,
    name: str,
    layout: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Overwrite the table ``name`` in the job's workspace with ``df`` and read it back."""
    spark = df.sparkSession
    return Table(spark, resolve_workspace(spark, root, name), layout).replace(df).read()
