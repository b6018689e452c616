"""Read and write pages as WARC 1.1 files, with per-record compression for random access.

Each task attempt writes a uniquely named file. Only records listed in ``<folder>/catalogue``, which
Spark commits last, belong to the archive, so failed or retried tasks cannot corrupt it.
"""

import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.corpus import sanitized_text
from tallystar.llm.workers import (
    Batches,
    sizes_to_offsets,
    slice_batches,
    resolve_filesystem,
    map_batches,
    ship_library,
)
from tallystar.sources import files

_CATALOGUE_SCHEMA = (
    "file string, ordinal long, offset long, length long, page_id long, url string"
)
# Files are read in splits of this size so that multiple tasks can read a large file in parallel.
_SPLIT_BYTES = 16 << 20
_CHUNK_BYTES = 1 << 15
_GZIP_WINDOW = zlib.MAX_WBITS + 16
_NO_URL = "about:blank"


def _serialize_record(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n", level, mtime=0
    )


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its header fields, with lowercased names, and its content block."""
    header, _, body = record.partition(b"\r\n\r\n")
    version, *lines = re.split(r"\r\n(?![ \t])", header.decode(errors="replace"))
    if not version.startswith("WARC/"):
        raise ValueError(f"a record begins with {version[:20]!r}")
    split_lines = (line.partition(":") for line in lines)
    fields = {
        name.lower(): re.sub(r"\r\n\s+", " ", value).strip()
        for name, _, value in split_lines
    }
    return fields, body[: int(fields["content-length"])]


def _iter_gzip_members(source: pa.NativeFile) -> Iterator[tuple[int, bytes]]:
    """Yield each gzip member's compressed length and a decompressed prefix with its WARC header."""
    buffer = b""
    while buffer := buffer or source.read(_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        length = 0
        head = b""
        while not decompressor.eof:
            if not (buffer := buffer or source.read(_CHUNK_BYTES)):
                raise EOFError("a file ends within a record")
            content = decompressor.decompress(buffer)
            head += b"" if b"\r\n\r\n" in head else content
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield length, head


def _sanitize_target_uri(url: str | None) -> str:
    """Percent-encode the spaces and control characters in a URL that would break a header."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or _NO_URL)


def write_archive(
    pages: DataFrame, folder: str, captured_at: datetime, compression_level: int = 3
) -> None:
    """Write each row's ``html`` as a WARC resource record, with one file per partition.

    Null HTML becomes an empty record, and a null ``url`` is written as ``about:blank``. The catalogue
    preserves ``page_id`` and ``url``, so nulls and duplicates are allowed. Other columns are
    ignored. Fails if the folder already has a catalogue. No shuffle is required.
    """
    folder = files.qualify_path(pages.sparkSession, folder)
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Batches) -> Batches:
        slices = slice_batches(batches, "html")
        if (first := next(slices, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        ordinal = 0
        file_name = f"pages-{partition_id:06d}-{uuid4().hex}.warc.gz"
        file_system, path = resolve_filesystem(folder)
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{file_name}", None, 1 << 20
        ) as sink:
            for batch in chain([first], slices):
                entries = []
                for page in batch.to_pylist():
                    record_id = uuid5(
                        NAMESPACE_URL, f"{page['url']} {date} {partition_id} {ordinal}"
                    )
                    fields = {
                        "WARC-Type": "resource",
                        "WARC-Record-ID": f"<{record_id.urn}>",
                        "WARC-Date": date,
                        "WARC-Target-URI": _sanitize_target_uri(page["url"]),
                        "Content-Type": "text/html; charset=utf-8",
                    }
                    entry = {
                        "file": file_name,
                        "ordinal": ordinal,
                        "offset": sink.tell(),
                    }
                    length = sink.write(
                        _serialize_record(fields, page["html"], compression_level)
                    )
                    entries.append(entry | {"length": length})
                    ordinal += 1
                catalogue_batch = pa.RecordBatch.from_pylist(entries)
                catalogue_batch = catalogue_batch.append_column(
                    "page_id", batch["page_id"]
                )
                yield catalogue_batch.append_column("url", batch["url"])

    sanitized_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        sanitized_text("html").cast("binary").alias("html"),
    )
    map_batches(sanitized_pages, write_partition, _CATALOGUE_SCHEMA).write.parquet(
        f"{folder}/catalogue"
    )


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``file``, ``ordinal``, ``offset``, ``length``, ``page_id`` and ``url``."""
    return spark.read.parquet(f"{folder}/catalogue")


def index_archive(
    spark: SparkSession, folder: str, pattern: str = "*.warc.gz"
) -> DataFrame:
    """Build a catalogue for well-formed WARC files written by another tool.

    Page IDs are null. Save the result to reuse it without rescanning the files.
    """

    def index_files(batches: Batches) -> Batches:
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            file_system, path = resolve_filesystem(uri)
            with file_system.open_input_stream(path, None, 1 << 20) as source:
                headers = (
                    (length, _parse_record(head)[0])
                    for length, head in _iter_gzip_members(source)
                )
                entries = [
                    (length, fields.get("warc-target-uri"))
                    for length, fields in headers
                ]
            lengths = np.array([length for length, _ in entries], np.int64)
            columns = {
                "file": pa.array([uri.rpartition("/")[2]] * len(entries), pa.string()),
                "ordinal": np.arange(len(entries)),
                "offset": sizes_to_offsets(lengths)[:-1],
                "length": lengths,
                "page_id": pa.nulls(len(entries), pa.int64()),
                "url": pa.array([url for _, url in entries], pa.string()),
            }
            yield pa.record_batch(columns)

    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return map_batches(listing.select("path"), index_files, _CATALOGUE_SCHEMA)


def map_file_splits(
    entries: DataFrame, read_split: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``read_split`` to the catalogue entries of each file split, sorted by offset."""
    ship_library(entries.sparkSession)
    splits = entries.withColumn("stretch", F.floor(F.col("offset") / _SPLIT_BYTES))
    return splits.groupBy("file", "stretch").applyInArrow(
        lambda split: read_split(split.sort_by("offset")), schema
    )


def read_records(entries: DataFrame, folder: str) -> DataFrame:
    """Read ``page_id``, ``url``, ``headers`` and ``block`` for each catalogue entry.

    Corrupt records raise an error.
    """
    folder = files.qualify_path(entries.sparkSession, folder)

    def read_split(split: pa.Table) -> pa.Table:
        file_system, path = resolve_filesystem(f"{folder}/{split['file'][0]}")
        ranges = zip(
            split["length"].to_pylist(), split["offset"].to_pylist(), strict=True
        )
        with file_system.open_input_file(path) as source:
            records = [
                _parse_record(gzip.decompress(source.read_at(*byte_range)))
                for byte_range in ranges
            ]
        headers = pa.array(
            [fields for fields, _ in records], pa.map_(pa.string(), pa.string())
        )
        with_headers = split.select(["page_id", "url"]).append_column(
            "headers", headers
        )
        return with_headers.append_column(
            "block", pa.array([block for _, block in records])
        )

    schema = "page_id long, url string, headers map<string, string>, block binary"
    return map_file_splits(entries, read_split, schema)


def read_pages(entries: DataFrame, folder: str) -> DataFrame:
    """Read the ``page_id``, ``url`` and ``html`` stored by ``write_archive`` for each entry."""
    html = F.col("block").cast("string").alias("html")
    return read_records(entries, folder).select("page_id", "url", html)
