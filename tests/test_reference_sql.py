"""Check each command that has a reference query against DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from firmmatch.cli import get_commands
from firmmatch.operators import joins
from firmmatch.plans.sql import list_reference_queries, load_reference_sql
from tests.awkward import EdgeCaseTables
from tests.compare import assert_same_table, run_sql

# Disable auto-broadcast and partition coalescing so the edge-case tables execute like large ones.
SETTINGS = {
    "sample": {},
    "awkward": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    },
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tables, tmp_path_factory):
    """Yield a future per selected case. Cases run concurrently as planning dominates small jobs."""
    data_dirs = {"sample": tables, "awkward": tmp_path_factory.mktemp("awkward")}
    EdgeCaseTables(seed=1).write(data_dirs["awkward"])

    def run_spark_and_duckdb(name: str, data: str):
        session = spark.newSession()
        data_dir = str(data_dirs[data])
        for key, value in SETTINGS[data].items():
            session.conf.set(key, value)
        return get_commands()[name](session, data_dir).toArrow(), run_sql(
            load_reference_sql(name), data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_SALT", 10)
        yield {
            (case["name"], case["data"]): pool.submit(run_spark_and_duckdb, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SETTINGS)
@pytest.mark.parametrize(
    "name", [name for name in get_commands() if name in list_reference_queries()]
)
def test_command_matches_reference_sql(outcomes, name, data):
    actual, expected = outcomes[name, data].result()
    assert expected.num_rows > 0
    assert_same_table(actual, expected)
