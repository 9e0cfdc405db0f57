from pathlib import Path

import pytest

from firmmatch.jobs.account_feed import write_account_changes
from firmmatch.jobs.company_store import CompanyStore
from firmmatch.operators import joins
from firmmatch.session import temporary_settings
from firmmatch.sources.output import Output
from tests.conftest import Stopped
from tests.plans import get_final_plan
from tests.rows import assert_rows, timestamp_at, write_input_file, frame

PAYLOAD_COLUMNS = "duns", "append_data['x']", "append_data['y']", "append_data IS NULL"


def fetch(duns: str, block_id: str, payload: str | None, days: int = 0) -> dict:
    return {
        "duns": duns,
        "block_id": block_id,
        "payload": payload,
        "fetched_at": timestamp_at(days),
    }


def ids(*duns: str | None):
    return frame("duns string", zip(duns))


@pytest.fixture
def no_broadcast(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_refresh_is_incremental(spark, tmp_path):
    def refresh(*block_ids: str) -> int:
        return CompanyStore(output).refresh(str(tmp_path), block_ids)

    output = Output(spark, str(tmp_path / "it's a store"))
    write_input_file(
        tmp_path,
        "data_blocks",
        *(fetch(duns, block, "1") for duns in "ab" for block in "xy"),
    )
    assert [refresh("x"), refresh("x"), refresh("y"), refresh("x")] == [1, 0, 1, 0]

    updates = (
        fetch("a", "x", "2", 1),
        fetch("a", "y", "late", -1),
        fetch("b", "x", None, 1),
    )
    write_input_file(
        tmp_path,
        "data_blocks",
        *updates,
        *(fetch(str(n), "y", "3") for n in range(100)),
    )
    assert refresh("x") == 1
    store = CompanyStore(output)
    expected = [("a", "2", "1", False), ("b", "1", "1", False), ("7", None, "3", False)]
    assert_rows(store.append_data(ids(*"ab7"), ["y", "x"]), expected, *PAYLOAD_COLUMNS)
    folder = Path(output.path("company_store", store.table.layout["folder"]))
    assert len(list(folder.glob("*.parquet"))) == store.table.layout["buckets"]

    (tmp_path / "data_blocks.parquet" / "part-000.parquet").unlink()
    assert refresh("x") == 1
    expected = [
        ("a", "2", None, False),
        ("b", None, None, True),
        ("7", None, None, True),
    ]
    assert_rows(
        CompanyStore(output).append_data(ids(*"ab7"), ["x"]), expected, *PAYLOAD_COLUMNS
    )
    with pytest.raises(ValueError, match="lacks these blocks: z"):
        store.append_data(ids(), ["z"])
    assert not spark.sql("SHOW TABLES LIKE 'firmmatch*'").collect()


def test_payloads_are_not_shuffled_even_with_skewed_keys(
    spark, tmp_path, output, no_broadcast, monkeypatch
):
    write_input_file(
        tmp_path, "data_blocks", *(fetch(str(n), "x", f"of {n}") for n in range(50))
    )
    store = CompanyStore(output)
    store.refresh(str(tmp_path), ["x"])
    lookup_ids = [*map(str, range(60)), *["7"] * 40, *[None] * 30]
    expected = [
        (duns, f"of {duns}" if duns and int(duns) < 50 else None) for duns in lookup_ids
    ]

    plan = get_final_plan(store.append_data(ids(*lookup_ids), ["x"]))
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan

    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    salted = store.append_data(ids(*lookup_ids), ["x"])
    assert_rows(salted, expected, *PAYLOAD_COLUMNS[:2])
    plan = get_final_plan(salted)
    assert "_salt" in plan and "Bucketed: true" in plan


def test_feed_emits_each_change_exactly_once_after_interrupted_run(
    spark, tmp_path, output, stop_before_commit
):
    def assert_feed(
        duns_by_account: dict[int, str], *expected: tuple, blocks: str = "xy"
    ) -> None:
        store = CompanyStore(output)
        store.refresh(str(tmp_path), list(blocks))
        matches = frame("source_id bigint, duns string", duns_by_account.items())
        write_account_changes(matches, store, output, list(blocks))
        columns = "source_id", "change_kind", "previous_duns", *PAYLOAD_COLUMNS[:2]
        assert_rows(output.table("changes").read(), expected, *columns)

    write_input_file(
        tmp_path,
        "data_blocks",
        *(fetch(duns, block, "1") for duns in "ab" for block in "xy"),
    )
    assert_feed({})
    initial_matches = dict(enumerate("abaazq"))
    inserts = [
        (n, "new", None, duns, "1" if duns in "ab" else None)
        for n, duns in initial_matches.items()
    ]
    assert_feed(initial_matches, *inserts)

    updates = fetch("a", "x", "1", 1), fetch("b", "x", "2", 1), fetch("z", "x", "3", 1)
    write_input_file(tmp_path, "data_blocks", *updates)
    updated_matches = {0: "a", 1: "b", 2: "b", 4: "z", 5: "q", 6: "a"}
    stop_before_commit("delivered")
    with pytest.raises(Stopped):
        assert_feed(updated_matches)
    assert_feed(
        updated_matches,
        (1, "updated", "b", "b", "2"),
        (2, "rematched", "a", "b", "2"),
        (3, "removed", "a", None, None),
        (4, "updated", "z", "z", "3"),
        (6, "new", None, "a", "1"),
    )
    assert_feed(updated_matches, blocks="yx")
