"""Archive fixity audits using Merkle trees.

Each leaf hashes one record's offset and stored bytes, read from the byte range in the catalogue,
so corruption in one record never masks the next. Each internal node hashes its children with their
positions and offset ranges. Each replica's tree is built where the replica is stored. An audit
passes if the roots match; otherwise only mismatched branches are traversed down to their records.
"""

import hashlib
import json
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.corpus import filter_by_keys
from tallystar.llm.web.warc import map_file_splits
from tallystar.llm.workers import resolve_filesystem
from tallystar.operators.joins import lookup_join
from tallystar.sources import files
from tallystar.sources.scratch import materialize, replace_materialized

FAN_OUT = 128

_LEAVES_SCHEMA = "position long, file string, ordinal long, start long, end long, found long, digest string"


def _leaves(file_split: pa.Table, replica_dir: str) -> pa.Table:
    """Hash each byte range in a file split.

    ``found`` is the number of bytes present, including any after a file's last record.
    """
    file_system, path = resolve_filesystem(f"{replica_dir}/{file_split['file'][0]}")
    try:
        source = file_system.open_input_file(path)
    except FileNotFoundError:
        source = pa.BufferReader(b"")
    leaves = []
    with source:
        for entry in file_split.to_pylist():
            start, length = entry["offset"], entry["length"]
            remaining = max(0, source.size() - start)
            actual_size = (
                remaining
                if entry["ordinal"] == entry["last"]
                else min(remaining, length)
            )
            digest = hashlib.sha256(f"leaf {start} {actual_size} ".encode())
            digest.update(
                source.read_at(min(remaining, length), start) if remaining else b""
            )
            leaf = {"start": start, "end": start + length, "found": actual_size}
            location = {name: entry[name] for name in ("position", "file", "ordinal")}
            leaves.append(location | leaf | {"digest": digest.hexdigest()})
    return pa.Table.from_pylist(leaves)


def _parent_position(fan_out: int) -> Column:
    return F.call_function("div", F.col("position"), F.lit(fan_out))


def _build_parent_level(nodes: DataFrame, fan_out: int) -> DataFrame:
    children = F.sort_array(
        F.collect_list(F.struct("position", "start", "end", "digest"))
    )
    return (
        nodes.groupBy(_parent_position(fan_out).alias("parent"))
        .agg(
            F.min_by("start", "position").alias("start"),
            F.max_by("end", "position").alias("end"),
            F.sha2(F.concat(F.lit("node "), F.to_json(children)), 256).alias("digest"),
        )
        .withColumnRenamed("parent", "position")
    )


def _tree_height(n_leaves: int, fan_out: int) -> int:
    return next(levels for levels in range(64) if fan_out**levels >= n_leaves)


@dataclass(frozen=True)
class MerkleTree:
    """A Merkle tree stored as one node table per level. ``root`` is ``None`` if it is empty."""

    spark: SparkSession
    path: str
    fan_out: int
    height: int
    n_records: int
    root: str | None

    @classmethod
    def build(
        cls, catalogue: DataFrame, replica_dir: str, path: str, fan_out: int = FAN_OUT
    ) -> "MerkleTree":
        """Hash the catalogued byte ranges in ``replica_dir`` and write the tree to ``path``.

        Each file forms its own subtree. A missing file is treated as empty.
        """
        spark = catalogue.sparkSession
        replica_dir = files.qualify_path(spark, replica_dir)
        archives = catalogue.groupBy("file").agg(F.max("ordinal").alias("last"))
        size_aggs = [F.count("*"), F.max(F.col("last") + 1), F.sum(F.col("last") + 1)]
        n_files, max_records, n_records = (
            size or 0 for size in archives.agg(*size_aggs).first()
        )
        subtree_height = _tree_height(max_records, fan_out)
        height = subtree_height + _tree_height(n_files, fan_out)

        file_index = F.row_number().over(Window.orderBy("file")).cast("long") - 1
        first_positions = archives.withColumn(
            "first", file_index * fan_out**subtree_height
        )
        entries = lookup_join(
            catalogue.select("file", "ordinal", "offset", "length"),
            first_positions,
            "file",
        )
        entries = entries.withColumn("position", F.col("first") + F.col("ordinal"))
        nodes = map_file_splits(
            entries, lambda split: _leaves(split, replica_dir), _LEAVES_SCHEMA
        )
        for level in range(height + 1):
            nodes.write.parquet(f"{path}/level-{level}")
            stored_nodes = spark.read.schema(nodes.schema).parquet(
                f"{path}/level-{level}"
            )
            nodes = _build_parent_level(stored_nodes, fan_out)

        root = stored_nodes.first().digest if n_records else None
        metadata = {
            "fan_out": fan_out,
            "height": height,
            "n_records": n_records,
            "root": root,
        }
        files.create_file_atomically(
            spark, f"{path}/root.json", json.dumps(metadata).encode()
        )
        return cls(spark, path, **metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MerkleTree":
        """Load a fully built tree from ``path``."""
        return cls(
            spark, path, **json.loads(files.read_text(spark, f"{path}/root.json"))
        )

    def nodes(self, level: int, parents: DataFrame) -> DataFrame:
        """Return the nodes at ``level`` whose parent position is in the materialized ``parents``."""
        nodes = self.spark.read.parquet(f"{self.path}/level-{level}")
        return filter_by_keys(
            nodes, parents, {"position": _parent_position(self.fan_out)}, "left_semi"
        )


def find_damaged_records(trusted: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Return ``file``, ``ordinal`` and ``status`` for each record that differs in the replica.

    A record is ``missing`` if it has no bytes, ``truncated`` if it has too few, ``extended`` if it
    is the last in a file with trailing bytes, and otherwise ``altered``. Inserting or deleting
    bytes shifts, and so alters, all later ranges in that file. Raises ``ValueError`` if the trees
    differ in fan-out, height or record count.
    """
    if (
        len(
            {(tree.fan_out, tree.height, tree.n_records) for tree in (trusted, replica)}
        )
        > 1
    ):
        raise ValueError(
            "the trees were built from different catalogues or with other fan-outs"
        )
    if trusted.root == replica.root:
        return trusted.spark.createDataFrame(
            [], "file string, ordinal long, status string"
        )

    def find_mismatches(level: int, parents: DataFrame) -> DataFrame:
        replica_nodes = replica.nodes(level, parents).select(
            "position", F.struct("*").alias("theirs")
        )
        joined = trusted.nodes(level, parents).join(replica_nodes, "position")
        return joined.where(F.col("digest") != F.col("theirs.digest"))

    mismatches = materialize(trusted.spark.range(1, numPartitions=1).toDF("position"))
    for level in reversed(range(max(trusted.height, 1))):
        mismatches = replace_materialized(
            mismatches, find_mismatches(level, mismatches)
        )
    actual_size = F.col("theirs.found")
    expected_size = F.col("end") - F.col("start")
    status = (
        F.when(actual_size == 0, "missing")
        .when(actual_size < expected_size, "truncated")
        .when(actual_size > expected_size, "extended")
        .otherwise("altered")
    )
    return mismatches.select("file", "ordinal", status.alias("status"))


def audit_replica(
    catalogue: DataFrame, trusted: MerkleTree, replica: MerkleTree
) -> DataFrame:
    """Return each catalogue entry with its replica ``status``: ``intact`` or the type of damage."""
    entries = catalogue.drop("status")
    audited = entries.join(
        find_damaged_records(trusted, replica), ["file", "ordinal"], "left"
    )
    return audited.fillna({"status": "intact"})
