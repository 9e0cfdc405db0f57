"""Test service jobs against recorded tables instead of the live service. All data is synthetic."""

import random

import pytest

from firmmatch.service import jobs
from firmmatch.service.recorded import RecordedBlocks, RecordedMembers, RecordedService
from tests.conftest import Stopped
from tests.rows import add, assert_rows, timestamp_at, delete, frame, members, table


def test_match_records_uses_latest_response_and_retries_only_unanswered(spark, output):
    records_df = table(
        "company_records", {}, {}, {"record_id": 2}, {"state": ""}, {"name": None}
    )
    recorded_df = table(
        "match_responses",
        {"response_json": "old"},
        {"response_json": "tied", "requested_at": timestamp_at(1)},
        {"response_json": "new", "requested_at": timestamp_at(1)},
        {"response_json": None, "name": None},
    )
    responses_df = jobs.match_records(records_df, RecordedService(recorded_df), output)
    expected = [(1, "new"), (2, "new"), (5, None)]
    assert_rows(responses_df, expected, "record_id", "response_json")
    assert_rows(output.table("unanswered").read(), [(4, "")], "record_id", "state")

    newer_recorded_df = table(
        "match_responses",
        {"response_json": "newer", "requested_at": timestamp_at(2)},
        {"response_json": "late", "state": ""},
    )
    responses_df = jobs.match_records(
        records_df, RecordedService(newer_recorded_df), output
    )
    assert_rows(responses_df, [*expected, (4, "late")], "record_id", "response_json")
    assert output.last_report() == {"replies": 4, "unanswered": 0}


def test_fetch_blocks_returns_latest_non_null_payload_after_restart(
    spark, output, stop_before_commit
):
    columns = "duns", "block_id", "payload", "fetched_at"
    fetches = [
        ("a", "x", "old", timestamp_at(0)),
        ("a", "x", "current", timestamp_at(1)),
        ("a", "x", None, timestamp_at(2)),
        ("a", "y", "other", timestamp_at(0)),
        ("a", "z", "unwanted", timestamp_at(0)),
        ("b", "x", None, timestamp_at(0)),
    ]
    recorded_df = table(
        "data_blocks", *(dict(zip(columns, fetch)) for fetch in fetches)
    )
    requested_df = frame(
        "duns string, block_id string", ["ax", "ax", "ay", "bx", "cx", (None, "x")]
    )
    stop_before_commit("data_blocks")
    with pytest.raises(Stopped):
        jobs.fetch_blocks(requested_df, RecordedBlocks(recorded_df), output)

    blocks_df = jobs.fetch_blocks(
        requested_df, RecordedBlocks(recorded_df.limit(0)), output
    )
    assert_rows(blocks_df, [("a", "x", "current"), ("a", "y", "other")], *columns[:3])
    assert_rows(output.table("unanswered").read(), [("b", "x"), ("c", "x")])


def test_dry_run_matches_applying_requests_sequentially(spark, output, many_partitions):
    rng = random.Random(3)
    ids = ["hot"] * 10 + [*"abcdefgh", " ", None]
    requests = [
        rng.choice([add, delete])(
            rng.choice("rrs"), rng.choice(ids), days=rng.randrange(9)
        )
        for _ in range(400)
    ]
    initial_members = [("r", "hot"), ("r", "hot"), ("s", "a"), ("t", "untouched")]
    current_members = set(initial_members)
    expected = []
    for seq, request in enumerate(requests, start=1):
        member_key = request["reg_id"], request["duns"]
        if member_key[1] in (" ", None):
            continue
        if request.get("is_delete"):
            expected.append(
                (seq, "deleted" if member_key in current_members else "not_registered")
            )
            current_members.discard(member_key)
        else:
            expected.append(
                (
                    seq,
                    "already_registered" if member_key in current_members else "added",
                )
            )
            current_members.add(member_key)

    service = RecordedMembers(members(*initial_members))
    outcomes_df = jobs.dry_run_watchlist_updates(
        table("watchlist_requests", *requests), service, output
    )
    assert_rows(outcomes_df, expected, "call_id", "outcome")
    assert_rows(output.table("members").read(), current_members)
    assert output.last_report()["invalid"] == len(requests) - len(expected)


def test_resumed_dry_run_applies_new_requests_last(spark, output, stop_before_commit):
    service = RecordedMembers(members(("r", "b")))
    first_request = add("r", "a", seq=5)
    assert jobs.dry_run_watchlist_updates(
        table("watchlist_requests"), service, output
    ).isEmpty()
    stop_before_commit("members")
    with pytest.raises(Stopped):
        jobs.dry_run_watchlist_updates(
            table("watchlist_requests", first_request), service, output
        )

    requests_df = table("watchlist_requests", delete("r", "a", seq=2), first_request)
    outcomes_df = jobs.dry_run_watchlist_updates(requests_df, service, output)
    assert_rows(outcomes_df, [(5, "added"), (2, "deleted")], "call_id", "outcome")
    assert_rows(output.table("members").read(), [("r", "b")])
