import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from firmmatch.operators import threshold
from firmmatch.session import temporary_settings
from firmmatch.sources.output import Output
from firmmatch.sources.versioned import VersionedTable


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # A large, fractional UTC offset with DST exposes results that depend on the time zone.
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_tables(scale: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(data_dir, scale))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return sample_tables("sf0.1")


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that keys in small inputs span multiple partitions."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def stored_rows(monkeypatch) -> list[int]:
    """Record the row count of each intermediate table staged by the best-match search."""
    row_counts, original_staged = [], threshold.staged

    def stage_and_count(df):
        staged_df = original_staged(df)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(threshold, "staged", stage_and_count)
    return row_counts


class Stopped(Exception):
    """Raised to simulate a killed job."""


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that injects a one-time failure into a table's n-th subsequent write.

    The failure occurs after the data is written but before the version file is committed.
    """
    original_commit = VersionedTable._commit

    def inject_failure(table_name: str, write: int = 1) -> None:
        commit_attempts = []

        def failing_commit(table, *args):
            if table.path.endswith(f"/{table_name}"):
                commit_attempts.append(table)
                if len(commit_attempts) == write:
                    raise Stopped(table_name)
            original_commit(table, *args)

        monkeypatch.setattr(VersionedTable, "_commit", failing_commit)

    return inject_failure
