"""Helpers for running the package's NumPy and Arrow code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from itertools import pairwise
from urllib.parse import urlsplit
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.sources import files
from tallystar.sources.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

# Process text in slices of this size, as intermediate arrays are many times larger than the input.
SLICE_BYTES = 2 << 20

_CONTEXTS_WITH_LIBRARY: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, including those added later."""
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        stack = [("tallystar", resources.files("tallystar"))]
        while stack:
            name, entry = stack.pop()
            if entry.is_dir():
                stack += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{create_scratch_folder(spark)}/tallystar-{uuid4().hex}.zip"
    files.create_file_atomically(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)


def _release_unused_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Stream each partition through ``transform``, with the library available on the executors."""
    ship_library(df.sparkSession)

    def transform_with_cleanup(batches: Batches) -> Batches:
        yield from transform(batches)
        _release_unused_memory()

    return df.mapInArrow(transform_with_cleanup, schema)


def _slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return pairwise([0, *split_indices.tolist(), len(values)])


def slice_batches(batches: Batches, column: str) -> Batches:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``column`` data."""
    for batch in batches:
        for start, stop in _slice_bounds(batch[column]):
            yield batch[start:stop]


def map_column(
    df: DataFrame, column: str, func: Callable[[pa.Array], list[pa.Array]], fields: str
) -> DataFrame:
    """Replace a non-null string or binary column with the ``fields`` computed from it."""
    schema = StructType(
        df.drop(column).schema.fields + StructType.fromDDL(fields).fields
    )

    def transform(batches: Batches) -> Batches:
        for batch in slice_batches(batches, column):
            passthrough_cols = batch.drop_columns([column]).columns
            yield pa.record_batch(
                [*passthrough_cols, *func(batch[column])], names=schema.names
            )

    return map_batches(df, transform, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF for a non-null text column. Other columns stay in the JVM."""
    ship_library(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = [func(texts[start:stop]) for start, stop in _slice_bounds(texts)]
        _release_unused_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_slices, return_type)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte view of a string or binary array and the value offsets within it."""
    values = values.cast(pa.binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the segments of ``data`` between consecutive offsets."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment sizes, return each element's segment ID and position within that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to an Arrow file system and path for use inside a task."""
    if urlsplit(uri).scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
