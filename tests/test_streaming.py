"""Test each stream with a mid-batch failure, a restart, late data and duplicates."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from firmmatch.plans import streams
from firmmatch.session import temporary_settings
from firmmatch.sources import versioned
from firmmatch.sources.arrivals import SourceReplacedError, read_stream
from firmmatch.sources.bucketed import BucketedTable
from firmmatch.sources.output import Output
from firmmatch.sources.versioned import VersionedTable
from firmmatch.streaming import sides
from firmmatch.streaming.replies import read_current_matches, track_current_matches
from tests.conftest import Stopped
from tests.plans import get_final_plan
from tests.rows import (
    add,
    make_response,
    assert_rows,
    timestamp_at,
    candidate,
    delete,
    write_input_file,
    error,
    table,
)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "input"


@pytest.fixture
def interrupted(spark, inbox, output, monkeypatch):
    """Return a function that runs a stream over two input files with a failure in between.

    The stream fails after the first batch is committed to a table but before Spark records that in
    its checkpoint. The second file arrives before the restart.
    """
    original_commit = VersionedTable._commit

    def commit_then_fail(table, commit, schema):
        original_commit(table, commit, schema)
        if commit.label == "batch-0":
            raise Stopped

    def run(stream, table_name: str, first_rows: list[dict], second_rows: list[dict]):
        write_input_file(inbox, table_name, *first_rows)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patch.setattr(VersionedTable, "_commit", commit_then_fail)
            stream(spark, str(inbox), output.folder)
        write_input_file(inbox, table_name, *second_rows)
        return stream(spark, str(inbox), output.folder)

    return run


def make_match_response(
    response_id: int, duns: str, days: float = 0, confidence: int = 8, **overrides
) -> dict:
    return make_response(
        candidate(duns, confidence),
        response_id=response_id,
        requested_at=timestamp_at(days),
        **overrides
    )


def count_state_stores(output: Output) -> int:
    return len(list(Path(output.path("checkpoint", "state")).iterdir()))


def test_grading_preserves_input_duplicates_without_adding_any(interrupted, output):
    first_rows = [make_match_response(1, "a"), {"response_id": 2, "response_json": "{"}]
    result = interrupted(
        streams.stream_adv_match_and_cleanse,
        "match_responses",
        first_rows,
        [first_rows[0], make_match_response(3, "b")],
    )
    assert_rows(result, [("a",), ("a",), ("b",)], "match_duns")
    assert_rows(
        output.table("quarantine").read(), [(2, "{")], "response_id", "response_json"
    )


def test_enrichment(interrupted, inbox):
    write_input_file(
        inbox,
        "data_blocks",
        {"duns": "a", "block_id": "financials_L1_v1", "payload": "{}"},
    )
    first_rows = [
        make_match_response(1, "a"),
        make_match_response(2, "a", confidence=4),
    ]
    second_rows = [make_match_response(3, None)]
    result = interrupted(
        streams.stream_append_data, "match_responses", first_rows, second_rows
    )
    assert_rows(
        result,
        [(1, None, "{}"), (3, None, None)],
        "response_id",
        "companyinfo",
        "financials",
    )


def test_late_match_updates_history_but_not_current_match(interrupted):
    first_rows = [
        make_match_response(1, "a", 5),
        make_match_response(2, "a", 5, source_id=2),
    ]
    result = interrupted(
        streams.stream_current_match,
        "match_responses",
        first_rows,
        [make_match_response(3, "b", -900), first_rows[1]],
    )
    assert_rows(
        result,
        [
            (1, 1, timestamp_at(5), "a", timestamp_at(-900), True),
            (2, 2, timestamp_at(5), "a", timestamp_at(5), False),
        ],
    )


def test_hourly_rates_count_late_responses_by_event_time_and_ignore_duplicates(
    interrupted,
):
    first_rows = [
        make_match_response(1, "a", confidence=9),
        make_match_response(2, "a", 900),
    ]
    second_rows = [
        first_rows[0],
        make_match_response(3, "a", 0.04, confidence=2),
        error(response_id=4, requested_at=timestamp_at(hours=1)),
    ]
    assert_rows(
        interrupted(
            streams.stream_hourly_match_rates,
            "match_responses",
            first_rows,
            second_rows,
        ),
        [
            (timestamp_at(0), 2, 1, 1, 0, 0, 5.5),
            (timestamp_at(hours=1), 1, 0, 0, 0, 1, None),
            (timestamp_at(900), 1, 1, 0, 0, 0, 8.0),
        ],
    )


def test_late_error_merges_two_bursts(interrupted):
    def make_errors(*minutes: int) -> list[dict]:
        return [
            error(response_id=minute, requested_at=timestamp_at(minutes=minute))
            for minute in minutes
        ]

    first_rows = [
        *make_errors(0, 1, 2, 60, 61, 62, 92, 93),
        make_match_response(-1, "a", 0.01),
    ]
    assert_rows(
        interrupted(
            streams.stream_error_bursts,
            "match_responses",
            first_rows,
            make_errors(31, 93, 500, 510, 520),
        ),
        [
            (timestamp_at(0), timestamp_at(minutes=62), 7),
            (timestamp_at(minutes=500), timestamp_at(minutes=520), 3),
        ],
    )


def test_each_record_is_processed_exactly_once(interrupted, inbox, output):
    write_input_file(inbox, "company_directory", {"duns": "a"})
    result = interrupted(
        streams.stream_match_companies, "company_records", [{}], [{}, {"country": None}]
    )
    assert_rows(result, [(1, 1, "a", 9, True), (2, 1, None, None, False)])
    assert count_state_stores(output) == 1


def test_new_inquiries_are_deduplicated_and_exclude_answered(
    interrupted, inbox, output
):
    write_input_file(inbox, "match_responses", make_response(), error(state="failed"))
    first_rows = [{}, {"state": ""}]
    second_rows = [{"state": "", "source_id": 2}, {"state": "failed"}]
    result = interrupted(
        streams.stream_new_inquiries, "company_records", first_rows, second_rows
    )
    assert_rows(result, [("",), ("failed",)], "state")
    assert count_state_stores(output) == 1


def test_late_add_does_not_override_newer_delete(interrupted, inbox, output):
    write_input_file(
        inbox,
        "watchlist_members",
        *({"reg_id": "r", "duns": duns} for duns in ("a", "quiet"))
    )
    first_rows = [delete("r", "a", 5), add("r", ""), add("r", "b", 5)]
    second_rows = [add("r", "a", -900, seq=8), delete("r", "b", 4, seq=9)]
    result = interrupted(
        streams.stream_watchlist_state, "watchlist_requests", first_rows, second_rows
    )
    assert_rows(result, [("r", "quiet", None), ("r", "b", 3)])
    assert_rows(output.table("invalid_requests").read(), [(2,)], "seq")


def test_adverse_update_alerts_each_watchlist_once(interrupted, inbox):
    write_input_file(
        inbox,
        "watchlist_members",
        *({"reg_id": reg_id, "duns": "a"} for reg_id in "rs")
    )
    first_rows = [
        {"duns": "a", "status": "Inactive"},
        {"duns": "a", "status": None},
        {"duns": "a"},
    ]
    second_rows = [
        *first_rows,
        {"duns": "a", "is_delete": True},
        {"duns": "unwatched", "is_delete": True},
    ]
    assert_rows(
        interrupted(
            streams.stream_watchlist_alerts,
            "directory_updates",
            first_rows,
            second_rows,
        ),
        [
            (reg_id, *alert)
            for reg_id in "rs"
            for alert in ((1, "not_active"), (4, "deleted"))
        ],
        "reg_id",
        "update_id",
        "alert",
    )


def test_single_file_is_replayed_once_across_multiple_batches(
    spark, small_tables, output
):
    for _ in range(2):
        streams.stream_watchlist_state(spark, small_tables, output.folder)
    assert len(output.table("invalid_requests").commits) == 3


def test_stream_reads_upstream_table_incrementally(spark, inbox, output, monkeypatch):
    def run(**options):
        return streams.stream_adv_match_and_cleanse(
            spark, str(inbox), output.folder, **options
        )

    monkeypatch.setattr(versioned, "_MAX_FOLDERS", 3)
    source = Output(spark, str(inbox)).table("match_responses")
    for new_duns, expected in (("a", "a"), ("bc", "abc"), ("", "abc")):
        for duns in new_duns:
            source.append(table("match_responses", make_match_response(1, duns)))
        assert_rows(run(), zip(expected), "match_duns")

    with pytest.raises(ValueError, match="minimum_confidence"):
        run(minimum_confidence=9)
    source.replace(table("match_responses", make_match_response(1, "d")))
    with pytest.raises(SourceReplacedError):
        run()


def test_replaced_single_file_source_is_rejected(spark, tmp_path, output):
    file_path = tmp_path / "company_records.parquet"
    pq.write_table(table("company_records", {}).toArrow(), file_path)
    read_stream(spark, str(tmp_path), "company_records", output)
    pq.write_table(table("company_records", {}, {}).toArrow(), file_path)
    with pytest.raises(SourceReplacedError):
        read_stream(spark, str(tmp_path), "company_records", output)


def test_batch_prunes_buckets_of_large_static_table(spark, output):
    static_table = sides.StaticJoinTable(
        BucketedTable(output, "side", "id"), spark.range(3000), version=None
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pruned = static_table.narrowed_to(spark.range(7, 9))
        assert re.search(
            "SelectedBucketsCount: [12] out of 8", get_final_plan(pruned.distinct())
        )
        assert_rows(pruned, [(7,), (8,)])
        assert static_table.narrowed_to(spark.range(1500)).count() == 1500
        assert static_table.narrowed_to(spark.range(0)).isEmpty()


def test_static_table_is_rebuilt_only_when_source_files_change(spark, inbox, output):
    def run(update_id: int) -> tuple[int, str]:
        update = {"update_id": update_id, "duns": "a", "is_delete": True}
        write_input_file(inbox, "directory_updates", update)
        alerts = streams.stream_watchlist_alerts(spark, str(inbox), output.folder)
        return alerts.count(), BucketedTable(output, "watched", "duns").layout["folder"]

    write_input_file(inbox, "watchlist_members", {"reg_id": "r", "duns": "a"})
    _, initial_folder = run(1)
    assert run(2) == (2, initial_folder)
    write_input_file(inbox, "watchlist_members", {"reg_id": "s", "duns": "a"})
    alert_count, rebuilt_folder = run(3)
    assert alert_count == 4 and rebuilt_folder != initial_folder


def test_stream_with_trigger_interval_runs_until_stopped(spark, inbox, output):
    def wait_for_batches(count: int) -> None:
        deadline = time.monotonic() + 120
        while (
            len(output.table("current_matches").commits) < count
            and not stream_future.done()
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    write_input_file(inbox, "match_responses", make_match_response(1, "a"))
    responses = read_stream(spark, str(inbox), "match_responses", output)
    with ThreadPoolExecutor(max_workers=1) as pool:
        stream_future = pool.submit(
            track_current_matches, responses, output, every=timedelta(seconds=0.5)
        )
        try:
            wait_for_batches(1)
            write_input_file(inbox, "match_responses", make_match_response(2, "b"))
            wait_for_batches(2)
            assert_rows(
                read_current_matches(output), [("b", True)], "duns", "ever_switched"
            )
            assert not stream_future.done()
        finally:
            for query in spark.streams.active:
                query.stop()
