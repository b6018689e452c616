"""Reading with declared schemas, and what stored tables promise about failures and retries."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallystar.sources import files, scratch
from tallystar.sources.readers import read_table, stream_table, table_path
from tallystar.sources.schemas import SchemaMismatchError
from tallystar.sources.tables import CommitLog, Table, partition_by_columns
from tallystar.sources.upserts import KeyedTable, upsert_totals
from tests.comparing import assert_rows_equal, collect_rows
from tests.invented import make_df


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "id long, n long", rows)


@pytest.mark.parametrize("reader", [read_table, stream_table])
def test_reader_rejects_schema_mismatch(spark, tmp_path, reader):
    make_df(spark, "product_id int", [(1,)]).write.parquet(
        table_path(str(tmp_path), "products")
    )
    with pytest.raises(
        SchemaMismatchError, match="should be bigint but is int.*designation.*missing"
    ):
        reader(spark, str(tmp_path), "products")


def test_failed_write_leaves_table_unchanged(spark, root, pairs):
    table = Table(spark, root).replace(pairs((1, 1)))
    failing_df = (
        pairs((2, 2))
        .repartition(2)
        .withColumn("n", F.raise_error("disk full").cast("long"))
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert_rows_equal(table.read(), [(1, 1)])


def test_reader_keeps_snapshot_when_table_is_replaced(spark, root, pairs):
    table = Table(spark, root).replace(pairs((1, 1)))
    snapshot_df = table.read()
    original_folders = table.folders()
    table.replace(table.read().withColumn("n", F.col("n") + 1))
    assert_rows_equal(snapshot_df, [(1, 1)])
    assert_rows_equal(table.read(), [(1, 2)])
    assert table.unused_folders() == original_folders


def test_append_is_idempotent_per_batch_and_enforces_schema(spark, root, pairs):
    table = Table(spark, root)
    for batch_id in (0, 0, 1, 0, 1):
        table.append(pairs((batch_id, 1)), batch_id)
    assert_rows_equal(table.read(), [(0, 1), (1, 1)])
    with pytest.raises(SchemaMismatchError):
        table.append(pairs((2, 1)).drop("n"), 2)


def test_replace_partitions_preserves_other_partition_files(spark, root, pairs):
    table = Table(spark, root, partition_by_columns("id")).replace(
        pairs((1, 1), (2, 2), (None, 3))
    )
    untouched_files = table.read(["id=1"]).inputFiles()
    table.replace_partitions(
        pairs((None, 4)), table.partitions_of(pairs((2, 0), (None, 0)))
    )
    assert_rows_equal(table.read(), [(1, 1), (None, 4)])
    assert set(untouched_files) < set(table.read().inputFiles())
    replaced_partitions = [Path(folder).name for folder in table.unused_folders()]
    assert replaced_partitions == ["id=2", "id=__HIVE_DEFAULT_PARTITION__"]


def test_append_rejects_mismatched_partitioning(spark, root, pairs):
    Table(spark, root, partition_by_columns("id")).replace(pairs((1, 1)))
    assert_rows_equal(Table(spark, root).read(), [(1, 1)])
    with pytest.raises(SchemaMismatchError, match="laid out by"):
        Table(spark, root).append(pairs((2, 2)))


def test_compaction_merges_folders_and_preserves_batch_ids(spark, root, pairs):
    table = Table(spark, root, partition_by_columns("id"))
    for batch_id in range(3):
        table.append(pairs((0, batch_id), (batch_id + 1, batch_id)), batch_id)
    expected = collect_rows(table.read())
    assert len(table.compact().folders()) == 4
    assert table.holds(2)
    assert_rows_equal(table.read(), expected)


def test_concurrent_commit_from_stale_version_fails(spark, root):
    commit_log = CommitLog(spark, root)
    base_commit = commit_log.latest()
    commit_log.follow(base_commit, writer="fast")
    with pytest.raises(FileExistsError):
        commit_log.follow(base_commit, writer="slow")
    assert commit_log.latest()["writer"] == "fast"


def test_latest_commit_lookup_needs_few_existence_checks(spark, root, monkeypatch):
    for version in range(100):
        assert CommitLog(spark, root).latest().get("version", 0) == version
        CommitLog(spark, root).follow({"version": version})
    exists_spy = Mock(wraps=files.exists)
    monkeypatch.setattr(files, "exists", exists_spy)
    assert CommitLog(spark, root).latest()["version"] == 100
    assert exists_spy.call_count < 15


def test_only_materialized_dataframes_can_be_released(spark, pairs):
    original_df = scratch.materialize(pairs((1, 1)))
    (file_path,) = original_df.coalesce(1).select(F.input_file_name()).first()
    updated_df = scratch.replace_materialized(
        original_df, original_df.withColumn("n", F.lit(2))
    )
    assert not files.exists(spark, file_path)
    assert_rows_equal(updated_df, [(1, 2)])
    with pytest.raises(KeyError):
        scratch.release(updated_df.select("id"))


def test_keyed_table_returns_latest_records_before_and_after_compaction(
    spark, root, pairs
):
    table = KeyedTable(spark, root, max_revisions=3).create(
        pairs((1, 1), (2, 1), (3, 1))
    )
    expected = {1: 1, 2: 1, 3: 1}
    for changes in ({1: 2, 4: 2}, {1: None, 2: None}, {1: 3}, {4: None, 5: 4}):
        table.upsert(pairs(*changes.items()), deleted=F.isnull("n"))
        expected = {key: n for key, n in (expected | changes).items() if n}
        assert_rows_equal(table.read(), expected.items())


def test_upsert_totals_is_idempotent_per_batch(spark, root, pairs):
    table = Table(spark, root, partition_by_columns("id"))
    for batch_id in (0, 1, 1):
        upsert_totals(table, pairs((batch_id, 1), (None, 5)), ["id"], batch_id)
    assert_rows_equal(table.read(), [(0, 1), (1, 1), (None, 10)])


def _make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        scratch.get_checkpoint_folder(_make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_folder(_make_stub_session("yarn", None))
