"""Fixtures for the Spark session, data directories, config overrides and fault injection."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallystar.session import build_session
from tallystar.sources.tables import CommitLog
from tests.invented import write_data_folder, generate_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "stored tables")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of one test."""
    originals = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            originals.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in originals.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure) -> None:
    """Disable AQE partition coalescing so small shuffles use multiple tasks, as on a cluster."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def despite_stops(monkeypatch) -> Callable:
    """Retry a job until it succeeds, injecting a failure at each table's creation and first update.

    The failure is raised just after the commit if ``after`` is set, otherwise just before it.
    """
    original_commit = CommitLog.follow

    def run_with_retries(job: Callable, after: bool = False):
        interrupted_commits = set()

        def flaky_commit(commit_log: CommitLog, previous: dict, **changes) -> None:
            commit_key = (commit_log.folder, bool(previous))
            is_first_attempt = commit_key not in interrupted_commits
            interrupted_commits.add(commit_key)
            if after or not is_first_attempt:
                original_commit(commit_log, previous, **changes)
            if is_first_attempt:
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(CommitLog, "follow", flaky_commit)
        while True:
            try:
                result = job()
            except Exception as error:
                if "stopped by the test" not in str(error):
                    raise
            else:
                monkeypatch.setattr(CommitLog, "follow", original_commit)
                assert interrupted_commits
                return result

    return run_with_retries
