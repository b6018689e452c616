"""Exact deduplication by merging sorted runs of digests along a binomial tree.

Each partition sorts its records into a run. At every level of the tree, ``fan_in`` adjacent nodes
shuffle and merge their runs, keeping one record per text with its preferred id and row count. A
plain tree reduction would end in a single task, so each level also range-partitions the digest
space ``fan_in`` times finer. This keeps the number and size of merges constant across levels.

A matching digest alone does not make two records duplicates. Every merge also compares the text
length and a second, independent hash.
"""

import hashlib
from collections.abc import Callable, Iterable
from itertools import pairwise
from math import ceil
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.corpus import apply_dedup_decisions, doc_id, text_key, sanitized_text
from tallystar.llm.workers import (
    Batches,
    binary_array,
    flat_bytes,
    map_batches,
    map_column,
)
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize

Keep = Literal["smallest", "largest"]

FAN_IN = 16

# Integers are big-endian so that records sort bytewise: by fingerprint, then preferred id first.
_RECORD = np.dtype(
    [
        ("fingerprint", "V48"),
        ("no_id", "?"),
        ("rank", ">u8"),
        ("row", ">i8"),
        ("size", ">i8"),
    ]
)
# An id's rank is the id XORed with one of these masks. The record with the lowest rank is kept.
_RANK_XOR_MASKS = {"smallest": np.uint64(1 << 63), "largest": np.uint64((1 << 63) - 1)}
_RUNS_SCHEMA = "node long, part long, run binary"
_GROUPS_SCHEMA = "fingerprint binary, keep_id long, keep_row long, group_size long"


def _compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
    """Fingerprint each ASCII-lowercased text by concatenating its SHA-256, length and XXH3 hash."""
    lowercased = map(bytes.lower, texts.cast(pa.binary()).to_pylist())
    fingerprints = [
        hashlib.sha256(text).digest()
        + len(text).to_bytes(8, "big")
        + xxhash.xxh3_64_digest(text)
        for text in lowercased
    ]
    return [pa.array(fingerprints, pa.binary())]


def _serialize_records(batch: pa.RecordBatch, keep: Keep) -> bytes:
    records = np.ones(batch.num_rows, _RECORD)
    records["fingerprint"] = flat_bytes(batch["fingerprint"])[0].view(
        _RECORD["fingerprint"]
    )
    records["no_id"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    records["rank"] = (
        batch["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ _RANK_XOR_MASKS[keep]
    )
    records["row"] = batch["row"].to_numpy()
    return records.tobytes()


def _merge_runs(runs: Iterable[bytes]) -> np.ndarray:
    """Merge into one sorted run with one record per text. Stable sort exploits presorted runs."""
    raw_records = np.frombuffer(b"".join(runs), f"S{_RECORD.itemsize}")
    records = np.sort(raw_records, kind="stable").view(_RECORD)
    is_first = np.ones(len(records), bool)
    is_first[1:] = records["fingerprint"][1:] != records["fingerprint"][:-1]
    deduplicated = records[is_first]
    deduplicated["size"] = np.add.reduceat(records["size"], np.flatnonzero(is_first))
    return deduplicated


def _partition_run(run: np.ndarray, node: int, n_parts: int) -> pa.Table:
    """Partition a sorted run into ``n_parts`` equal digest ranges, one row per non-empty range."""
    digest_prefixes = np.ndarray(len(run), ">u4", run, strides=_RECORD.itemsize).astype(
        np.int64
    )
    parts, starts = np.unique(digest_prefixes * n_parts >> 32, return_index=True)
    runs = [run[start:stop].tobytes() for start, stop in pairwise([*starts, len(run)])]
    nodes = np.full(len(parts), node)
    return pa.table({"node": nodes, "part": parts, "run": pa.array(runs, pa.binary())})


def _merge_and_partition(n_parts: int) -> Callable[[pa.Table], pa.Table]:
    return lambda runs: _partition_run(
        _merge_runs(runs["run"].to_pylist()), runs["node"][0].as_py(), n_parts
    )


def _build_duplicate_groups(run: np.ndarray, keep: Keep) -> pa.Table:
    run = run[run["size"] > 1]
    ids = (run["rank"] ^ _RANK_XOR_MASKS[keep]).view(np.int64)
    columns = {
        "fingerprint": binary_array(run["fingerprint"].copy(), np.arange(len(run) + 1)),
        "keep_id": pa.array(ids, mask=run["no_id"].copy()),
        "keep_row": run["row"].astype(np.int64),
        "group_size": run["size"].astype(np.int64),
    }
    return pa.table(columns)


def find_duplicates_by_tree_merge(
    records: DataFrame, keep: Keep = "smallest", fan_in: int = FAN_IN
) -> DataFrame:
    """Return ``keep_id``, ``keep_row`` and ``group_size`` for each duplicated ``fingerprint``.

    ``records`` must have ``fingerprint``, ``doc_id`` and a unique ``row``. Its partitions are the
    leaves of the merge tree.
    """
    if fan_in < 2 or keep not in _RANK_XOR_MASKS:
        raise ValueError("fan_in must be 2 or more, and keep 'smallest' or 'largest'")
    level_fan_ins = []
    n_nodes = max(1, records.rdd.getNumPartitions())
    while n_nodes > 1 or not level_fan_ins:
        level_fan_ins.append(min(fan_in, n_nodes))
        n_nodes = ceil(n_nodes / fan_in)

    def sort_leaf(batches: Batches) -> Batches:
        run = _merge_runs(
            _merge_runs([_serialize_records(batch, keep)]).tobytes()
            for batch in batches
        )
        yield from _partition_run(
            run, TaskContext.get().partitionId(), level_fan_ins[0]
        ).to_batches()

    runs = map_batches(records, sort_leaf, _RUNS_SCHEMA)
    n_parts = level_fan_ins[0]
    for level_fan_in, next_fan_in in pairwise(level_fan_ins):
        n_parts *= next_fan_in
        parents = runs.withColumn(
            "node", F.floor(F.col("node") / level_fan_in)
        ).groupBy("node", "part")
        runs = parents.applyInArrow(_merge_and_partition(n_parts), _RUNS_SCHEMA)
    return runs.groupBy("part").applyInArrow(
        lambda table: _build_duplicate_groups(
            _merge_runs(table["run"].to_pylist()), keep
        ),
        _GROUPS_SCHEMA,
    )


def copy_groups(
    docs: DataFrame, keep: Keep = "smallest", fan_in: int = FAN_IN
) -> DataFrame:
    """Label each row with its duplicate group's ``keep_id`` and ``group_size``, and a ``kept`` flag.

    Also returns ``doc_id``, ``text_sha256`` and ``text_key``; other input columns are dropped.
    Texts are compared ignoring ASCII case, and null is treated as empty. Exactly one row per group
    is kept: the one with the smallest or largest id, with ties broken by row order. Null ids rank
    last. The texts are read once and never shuffled.
    """
    texts = docs.select(doc_id(), text_key(), sanitized_text())
    hashed = map_column(texts, "text", _compute_fingerprints, "fingerprint binary")
    records = materialize(hashed.withColumn("row", F.monotonically_increasing_id()))
    groups = find_duplicates_by_tree_merge(records.drop("text_key"), keep, fan_in)
    return lookup_join(records, groups, "fingerprint", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("row") == F.coalesce("keep_row", "row")).alias("kept"),
        F.lower(F.hex(F.substring("fingerprint", 1, 32))).alias("text_sha256"),
        "text_key",
    )


def drop_exact_duplicates(docs: DataFrame, keep: Keep = "smallest") -> DataFrame:
    """Drop the exact duplicates identified by ``copy_groups``, preserving all columns."""
    return apply_dedup_decisions(
        docs, copy_groups(docs, keep).where(F.col("group_size") > 1)
    )
