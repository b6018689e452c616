"""Pack documents into training sequences using bounded-space online best-fit bin packing.

The number of open sequences is capped, and the fullest is closed when a new one is needed
(Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First", 2001). Document
pieces are distributed evenly across partitions (lanes), each packed by one task in a single pass.
"""

from collections import defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.llm.corpus import select_texts
from tallystar.llm.tokens.encoding import Encoder
from tallystar.llm.workers import (
    Batches,
    binary_array,
    sizes_to_offsets,
    slice_batches,
    map_batches,
    segment_indices,
)

CAPACITY = 2048
OPEN_BINS = 4096
# Each partition wastes about one trailing sequence, out of the thousands this many documents fill.
DOCUMENTS_PER_LANE = 20_000

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PLACEMENT_FIELDS = "sequence_id long, offset long"
_LANE_SHIFT = 36


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class OpenBins:
    """Tracks up to ``limit`` partially filled bins. Bit n of a bitset marks a bin with n free slots."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._spaces = 0
        self._by_space: dict[int, list[int]] = defaultdict(list)
        self._n_open = self._n_made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fit bin and return the bin id and the offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit {self._capacity}"
            )
        if candidate_bits := self._spaces >> length:
            free_space = length + _lowest_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._n_made
            self._n_made += 1
        if free_space > length:
            if self._n_open == self._limit:
                self._take(_lowest_bit(self._spaces))
            self._put(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bin_id = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._spaces ^= 1 << free_space
        self._n_open -= 1
        return bin_id

    def _put(self, bin_id: int, free_space: int) -> None:
        self._by_space[free_space].append(bin_id)
        self._spaces |= 1 << free_space
        self._n_open += 1


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and packed ``token_ids``. Only a
    document's first piece can be shorter than ``capacity``. Null or empty text yields one piece
    containing only ``end_id``. Null and duplicate ids pass through; other columns are dropped.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_file))

    def split_documents(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            ids, offsets = encoder.value.encode_ended(batch["text"], end_id)
            doc_lengths = np.diff(offsets)
            n_pieces = -(-doc_lengths // capacity)
            doc_indices, piece_indices = segment_indices(n_pieces)
            ends = (
                doc_lengths[doc_indices]
                - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "token_ids": binary_array(ids, sizes_to_offsets(lengths)),
            }
            yield pa.record_batch(columns)

    return map_batches(select_texts(docs), split_documents, _PIECES_SCHEMA)


def estimate_lane_count(docs: DataFrame) -> int:
    """Estimate the partition count for packing. For Parquet, this reads only the file footers."""
    return max(1, ceil(docs.count() / DOCUMENTS_PER_LANE))


def pack_pieces(
    pieces: DataFrame, lanes: int, capacity: int = CAPACITY, open_bins: int = OPEN_BINS
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, replacing those columns if present.

    Only ``length`` is required; it must be between 1 and ``capacity``. Each partition is sorted in
    a pseudo-random order that is deterministic across task retries, then packed in groups of
    ``open_bins`` pieces, longest first.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType(
        pieces.schema.fields + StructType.fromDDL(_PLACEMENT_FIELDS).fields
    )

    def pack_partition(batches: Batches) -> Batches:
        bins = OpenBins(capacity, open_bins)
        base_sequence_id = TaskContext.get().partitionId() << _LANE_SHIFT
        for batch in batches:
            lengths = batch["length"].fill_null(0).to_numpy()
            order = np.lexsort((-lengths, np.arange(len(lengths)) // open_bins))
            placements = np.empty((len(lengths), 2), np.int64)
            placements[order] = [
                bins.place(length) for length in lengths[order].tolist()
            ]
            columns = [
                *batch.columns,
                base_sequence_id + placements[:, 0],
                placements[:, 1],
            ]
            yield pa.record_batch(columns, names=schema.names)

    shuffled = pieces.repartition(lanes).sortWithinPartitions(
        F.xxhash64(*pieces.columns)
    )
    return map_batches(shuffled, pack_partition, schema)


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence: packed ``token_ids``, ``doc_ids``, ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    token_ids = F.aggregate(
        pieces["token_ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return placements.groupBy("sequence_id").agg(
        token_ids.alias("token_ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
