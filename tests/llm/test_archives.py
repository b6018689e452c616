"""Tests for WARC archives and fixity audits, using synthetic pages and simulated corruption."""

import gzip
import hashlib
import re
import shutil
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallystar.llm.web import fixity, warc
from tallystar.llm.web.fixity import MerkleTree
from tests.comparing import assert_rows_equal, collect_rows
from tests.invented import make_df
from tests.llm.made_up import CONFLICTING_COLUMNS, random_text

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 6, 12, tzinfo=timezone.utc)
ROWS = [
    *(
        (n, f"https://example.org/{n}", f"<p>{random_text(30, n)}</p>")
        for n in range(30)
    ),
    *[(30, "https://example.org/twice", "same")] * 2,
    (None, None, None),
    (31, "https://example.org/é x\r\nContent-Length: 0", "WARC/1.1\r\n\r\n𠮷\r\n\r\n"),
    (32, "", random_text(50_000, 0)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("archive") / "the pages"
    pages = (
        make_df(spark, PAGES_SCHEMA, ROWS)
        .repartition(4)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit(1)))
    )
    warc.write_archive(pages, str(archive_dir), NOON)
    return archive_dir


@pytest.fixture(scope="module")
def catalogue(spark, archive):
    return warc.read_catalogue(spark, str(archive))


@pytest.fixture(scope="module")
def trusted(catalogue, archive) -> MerkleTree:
    return MerkleTree.build(catalogue, str(archive), f"{archive}-tree", fan_out=3)


def test_pages_round_trip(catalogue, archive):
    expected = [(page_id, url, html or "") for page_id, url, html in ROWS]
    assert_rows_equal(warc.read_pages(catalogue, str(archive)), expected)


def test_writes_valid_warc_files(archive):
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive.glob("*.warc.gz")
    )
    record_ids = set()
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and fields["WARC-Date"] == "2024-05-06T12:00:00Z"
        assert re.fullmatch(r"\S+", fields["WARC-Target-URI"])
        assert fields["WARC-Block-Digest"].endswith(
            hashlib.sha256(content[:length]).hexdigest()
        )
        assert content[length : length + 4] == b"\r\n\r\n"
        record_ids.add(fields["WARC-Record-ID"])
        content = content[length + 4 :]
    assert len(record_ids) == len(ROWS)


def test_rebuilds_catalogue_from_warc_files(spark, catalogue, archive):
    rebuilt = warc.index_archive(spark, str(archive)).drop("page_id", "url")
    assert_rows_equal(rebuilt, collect_rows(catalogue.drop("page_id", "url")))


def test_reads_third_party_records_with_headers(spark, tmp_path):
    records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length:0\r\nNote: a\r\n\tb\r\n\r\n\r\n\r\n",
        b"WARC/1.0\r\nWARC-Target-URI: dns:example.org\r\nContent-Length: 2\r\n\r\n\xff\n\r\n\r\n",
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    actual = warc.read_records(warc.index_archive(spark, str(tmp_path)), str(tmp_path))
    expected = [(None, "a b", b""), ("dns:example.org", None, b"\xff\n")]
    assert_rows_equal(actual.select("url", "headers.note", "block"), expected)


def test_audit_short_circuits_when_root_hashes_match(
    spark, catalogue, archive, trusted
):
    replica_dir = shutil.copytree(archive, f"{archive}-copy")
    MerkleTree.build(catalogue, replica_dir, f"{replica_dir}-tree", fan_out=3)
    ignore_levels = shutil.ignore_patterns("level-*")
    root_only_dir = shutil.copytree(
        f"{replica_dir}-tree", f"{replica_dir}-root", ignore=ignore_levels
    )
    assert fixity.find_damaged_records(
        trusted, MerkleTree.load(spark, root_only_dir)
    ).isEmpty()


def test_audit_reports_corruption_type_per_record(
    catalogue, archive, trusted, tmp_path
):
    entries = catalogue.orderBy("file", "ordinal").collect()
    file_names = sorted({entry.file for entry in entries})
    altered, truncated, extended, missing = (
        [entry for entry in entries if entry.file == name] for name in file_names
    )
    contents = [bytearray((archive / name).read_bytes()) for name in file_names[:3]]
    contents[0][0] ^= 1
    contents[0][altered[5].offset - 1] ^= 1
    del contents[1][truncated[-2].offset + 5 :]
    contents[2] += b"more"
    for name, content in zip(file_names, contents, strict=False):
        (tmp_path / name).write_bytes(content)

    replica = MerkleTree.build(catalogue, str(tmp_path), f"{tmp_path}/tree", fan_out=3)
    statuses = {
        altered[0]: "altered",
        altered[4]: "altered",
        truncated[-2]: "truncated",
    }
    statuses |= {extended[-1]: "extended"} | dict.fromkeys(
        [truncated[-1], *missing], "missing"
    )
    expected = [(*entry, statuses.get(entry, "intact")) for entry in entries]
    assert_rows_equal(fixity.audit_replica(catalogue, trusted, replica), expected)


def test_empty_archive_has_no_root_and_raises_on_catalogue_mismatch(
    spark, root, trusted
):
    warc.write_archive(make_df(spark, PAGES_SCHEMA, []), root, NOON)
    catalogue = warc.read_catalogue(spark, root)
    tree = MerkleTree.build(catalogue, root, f"{root}/tree")
    assert tree.root is None and fixity.audit_replica(catalogue, tree, tree).isEmpty()
    with pytest.raises(ValueError, match="different catalogues"):
        fixity.find_damaged_records(trusted, tree)


def test_audit_detects_missing_record_in_single_node_tree(spark, root):
    warc.write_archive(make_df(spark, PAGES_SCHEMA, ROWS[:1]), root, NOON)
    catalogue = warc.read_catalogue(spark, root)
    trees = [
        MerkleTree.build(catalogue, path, f"{path}-tree")
        for path in (root, f"{root}/no")
    ]
    assert_rows_equal(
        fixity.audit_replica(catalogue, *trees).select("page_id", "status"),
        [(0, "missing")],
    )
