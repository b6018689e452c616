"""Read and write fixed-length token sequences as Arrow files that a trainer can memory-map.

A shard is an Arrow record batch stream followed by a footer of batch offsets. Each row is one
sequence: ``input_ids`` and ``attention_mask`` as fixed-size lists, plus the ``doc_ids`` and
``doc_offsets`` of the documents that start in it. Documents can span rows, and only a shard's
last row is padded.

Each task attempt writes a uniquely named file. The dataset consists of the shards listed in
``<directory>/manifest``, which Spark commits last, so failed or retried tasks cannot corrupt it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.corpus import select_texts
from tallystar.llm.tokens.encoding import ID_TYPE, Encoder
from tallystar.llm.workers import (
    Batches,
    binary_array,
    slice_batches,
    resolve_filesystem,
    map_batches,
)
from tallystar.sources import files
from tallystar.sources.scratch import materialize, release

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 512

_MANIFEST_SCHEMA = (
    "shard long, file string, lowest_id long, highest_id long, "
    "n_documents long, n_tokens long, n_sequences long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


@dataclass(frozen=True)
class _Stretch:
    """A contiguous segment of token ids, with the id and offset of each document starting in it."""

    ids: np.ndarray
    doc_ids: pa.Array
    starts: np.ndarray

    @classmethod
    def empty(cls) -> "_Stretch":
        return cls(
            np.empty(0, ID_TYPE), pa.array([], pa.int64()), np.empty(0, np.int64)
        )

    def __add__(self, other: "_Stretch") -> "_Stretch":
        return _Stretch(
            np.concatenate([self.ids, other.ids]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            np.concatenate([self.starts, other.starts + len(self.ids)]),
        )

    def cut(self, offset: int) -> tuple["_Stretch", "_Stretch"]:
        n = np.searchsorted(self.starts, offset)
        head = _Stretch(self.ids[:offset], self.doc_ids[:n], self.starts[:n])
        return head, _Stretch(
            self.ids[offset:], self.doc_ids[n:], self.starts[n:] - offset
        )

    def to_batch(self, length: int, id_type: np.dtype, pad_id: int) -> pa.RecordBatch:
        n_rows = -(-len(self.ids) // length)
        ids = np.full(n_rows * length, pad_id, id_type)
        mask = np.zeros(n_rows * length, bool)
        ids[: len(self.ids)], mask[: len(self.ids)] = self.ids, True
        list_offsets = np.searchsorted(
            self.starts, np.arange(n_rows + 1) * length
        ).astype(np.int32)
        doc_offsets = (self.starts % length).astype(np.int32)
        columns = {
            "input_ids": pa.FixedSizeListArray.from_arrays(ids, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, self.doc_ids),
            "doc_offsets": pa.ListArray.from_arrays(list_offsets, doc_offsets),
        }
        return pa.record_batch(columns)

    @classmethod
    def from_batch(cls, batch: pa.RecordBatch) -> "_Stretch":
        n_tokens = batch["attention_mask"].flatten().true_count
        row_indices = pc.list_parent_indices(batch["doc_offsets"]).to_numpy()
        row_starts = row_indices * batch["input_ids"].type.list_size
        return cls(
            batch["input_ids"].flatten().to_numpy()[:n_tokens],
            batch["doc_ids"].flatten(),
            row_starts + batch["doc_offsets"].flatten().to_numpy(),
        )


def _rechunk(segments: Iterator[_Stretch], size: int) -> Iterator[_Stretch]:
    buffer = _Stretch.empty()
    for segment in segments:
        buffer += segment
        while len(buffer.ids) >= size:
            chunk, buffer = buffer.cut(size)
            yield chunk
    if len(buffer.ids):
        yield buffer


class Shard:
    """Random-access reader for the sequences in one file. Local files are memory-mapped."""

    def __init__(self, uri: str) -> None:
        file_system, path = resolve_filesystem(uri)
        self._reader = pa.ipc.open_file(file_system.open_input_file(path))
        last_idx = self._reader.num_record_batches - 1
        self._rows_per_batch = self._reader.get_batch(0).num_rows
        self._n_rows = (
            last_idx * self._rows_per_batch + self._reader.get_batch(last_idx).num_rows
        )

    def __len__(self) -> int:
        return self._n_rows

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the file."""
        batch_idx, row = divmod(range(self._n_rows)[number], self._rows_per_batch)
        batch = self._reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def batches(self) -> Batches:
        """Iterate over all record batches in order."""
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


@dataclass(frozen=True)
class _ShardWriter:
    """Tokenizes a partition's texts and writes them as one shard, preserving input order."""

    folder: str
    encoder: Broadcast
    id_type: np.dtype
    end_id: int
    length: int
    sequences_per_batch: int

    def _encoded(self, batches: Batches, id_bounds: list) -> Iterator[_Stretch]:
        for batch in slice_batches(batches, "text"):
            id_bounds += pc.min_max(batch["doc_id"], skip_nulls=False).as_py().values()
            ids, offsets = self.encoder.value.encode_ended(batch["text"], self.end_id)
            yield _Stretch(ids, batch["doc_id"], offsets[:-1])

    def _batch(self, segment: _Stretch) -> pa.RecordBatch:
        return segment.to_batch(self.length, self.id_type, self.end_id)

    def write(self, batches: Batches) -> Batches:
        """Write the shard and yield its manifest entry. Empty partitions are skipped."""
        id_bounds: list[int | None] = []
        tokens_per_batch = self.length * self.sequences_per_batch
        segments = _rechunk(self._encoded(batches, id_bounds), tokens_per_batch)
        if (first := next(segments, None)) is None:
            return
        shard_id, counts = TaskContext.get().partitionId(), np.zeros(3, np.int64)
        filename = f"shard-{shard_id:06d}-{uuid4().hex}.arrow"
        file_system, path = resolve_filesystem(self.folder)
        file_system.create_dir(path)
        with (
            file_system.open_output_stream(f"{path}/{filename}") as sink,
            pa.ipc.new_file(sink, self._batch(_Stretch.empty()).schema) as writer,
        ):
            for segment in chain([first], segments):
                writer.write_batch(batch := self._batch(segment))
                counts += len(segment.starts), len(segment.ids), batch.num_rows
        stats = [
            pa.array([n], pa.int64()) for n in (id_bounds[0], id_bounds[-1], *counts)
        ]
        yield pa.record_batch(
            [[shard_id], [filename], *stats], names=_MANIFEST_SCHEMA.split()[::2]
        )


def _are_disjoint(id_ranges: DataFrame) -> bool:
    """Return whether the per-partition id ranges are non-overlapping and free of null ids."""
    prev_highest_id = F.lag("highest_id").over(Window.orderBy("lowest_id"))
    has_conflict = F.isnull("lowest_id") | (prev_highest_id >= F.col("lowest_id"))
    return id_ranges.select(has_conflict.alias("clashes")).where("clashes").isEmpty()


def _try_write_without_shuffle(texts: DataFrame, writer: _ShardWriter) -> bool:
    """Write without a shuffle if the partitions have disjoint id ranges. Return True on success.

    A first pass checks the ranges by reading only the ids. Spark may partition the write pass
    differently, so the manifest is committed only if its ranges are also disjoint.
    """
    lowest_id = F.when(F.count("doc_id") == F.count("*"), F.min("doc_id"))
    id_ranges = (
        texts.select("doc_id")
        .withColumn("origin", F.spark_partition_id())
        .groupBy("origin")
        .agg(lowest_id.alias("lowest_id"), F.max("doc_id").alias("highest_id"))
    )
    if not _are_disjoint(id_ranges):
        return False
    sorted_texts = texts.sortWithinPartitions("doc_id", F.xxhash64("text"))
    manifest = materialize(map_batches(sorted_texts, writer.write, _MANIFEST_SCHEMA))
    if is_valid := _are_disjoint(manifest):
        manifest.write.parquet(f"{writer.folder}/manifest")
    release(manifest)
    return is_valid


def write_sequences(
    docs: DataFrame,
    directory: str,
    tokenizer_file: str,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
    sequences_per_batch: int = SEQUENCES_PER_BATCH,
) -> None:
    """Write each row's token ids, terminated by ``end_id``, in ascending ``doc_id`` order.

    Writes one shard per partition, shuffling only if partition id ranges overlap or contain nulls.
    Token ids use 16 bits if the vocabulary fits, and ``end_id`` is also the padding token. Null or
    empty text yields only ``end_id``. Null ids sort first, and rows with duplicate ids are all
    written, ordered by text hash. Empty input produces an empty manifest. Other columns are
    ignored. Raises ``FileExistsError`` if the directory already has a manifest.
    """
    spark = docs.sparkSession
    directory = files.qualify_path(spark, directory)
    if files.exists(spark, f"{directory}/manifest"):
        raise FileExistsError(f"{directory} already holds token sequences")
    encoder = spark.sparkContext.broadcast(Encoder(tokenizer_file))
    max_token_id = max(end_id, *encoder.value.tokenizer.get_vocab().values())
    id_type = np.dtype("<u2") if max_token_id < 1 << 16 else ID_TYPE
    writer = _ShardWriter(
        directory, encoder, id_type, end_id, length, sequences_per_batch
    )

    texts = select_texts(docs)
    if not _try_write_without_shuffle(texts, writer):
        # The last key lets any number of identical rows be spread across shards, avoiding skew.
        keys = [F.col("doc_id"), F.xxhash64("text"), F.col("origin")]
        shuffled = texts.withColumn(
            "origin", F.spark_partition_id()
        ).repartitionByRange(*keys)
        manifest = map_batches(
            shuffled.sortWithinPartitions(*keys), writer.write, _MANIFEST_SCHEMA
        )
        manifest.write.parquet(f"{directory}/manifest")


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Return each shard's counts and its global ``first_token`` and ``first_sequence`` offsets."""
    preceding = Window.orderBy("lowest_id", "shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_columns = {
        f"first_{unit}": F.coalesce(F.sum(f"n_{unit}s").over(preceding), F.lit(0))
        for unit in ("token", "sequence")
    }
    return spark.read.parquet(f"{directory}/manifest").withColumns(offset_columns)


def _iter_complete_documents(shard: Shard) -> Iterator[_Stretch]:
    buffer = _Stretch.empty()
    for batch in shard.batches():
        buffer += _Stretch.from_batch(batch)
        if len(buffer.starts) > 1:
            complete_docs, buffer = buffer.cut(buffer.starts[-1])
            yield complete_docs
    yield buffer


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens`` and packed ``token_ids``.

    ``start`` is the document's global token offset, excluding padding.
    """
    directory = files.qualify_path(spark, directory)

    def read_shards(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            position = entry["first_token"]
            for segment in _iter_complete_documents(
                Shard(f"{directory}/{entry['file']}")
            ):
                offsets = np.append(segment.starts, len(segment.ids))
                columns = {
                    "doc_id": segment.doc_ids,
                    "start": position + segment.starts,
                    "n_tokens": np.diff(offsets),
                    "token_ids": binary_array(segment.ids, offsets),
                }
                yield pa.record_batch(columns)
                position += len(segment.ids)

    manifest = read_manifest(spark, directory)
    return map_batches(
        manifest.repartition(max(1, manifest.count())), read_shards, _DOCUMENTS_SCHEMA
    )
