from datetime import date

import pytest

from firmmatch.operators import blocks
from firmmatch.operators.blocks import COMPANY_INFO, FILINGS, FINANCIALS, HIERARCHY
from tests.rows import assert_rows, timestamp_at, frame, members, table, values


def fetch(
    duns: str, block_id: str, payload: str | None, days: float = 0, **overrides
) -> dict:
    return {
        "duns": duns,
        "block_id": block_id,
        "payload": payload,
        "fetched_at": timestamp_at(days),
        **overrides,
    }


def test_enrichment_keeps_every_row_and_uses_latest_payloads(spark):
    blocks_df = table(
        "data_blocks",
        fetch("01", "x", "tied", 2),
        fetch("01", "x", "{broken", 2),
        fetch("01", "x", None, 3),
        fetch("01", "x", "older", 1),
        fetch("01", "other", "unwanted"),
        fetch("1", "other", "unwanted"),
    )
    matches = frame("duns string", [("01",), ("01",), ("1",), (None,)])
    run_date = date(2024, 2, 1)
    block_ids = ["x", "it's", "x"]
    enriched = blocks.append_data(
        matches, blocks.company_data(blocks_df, block_ids), run_date
    )
    assert sorted(values(enriched), key=str) == [
        (run_date, "01", [("x", "{broken")]),
        (run_date, "01", [("x", "{broken")]),
        (run_date, "1", None),
        (run_date, None, None),
    ]
    assert blocks.expand_payload_columns(enriched, ["a_1", "a_2", "b_1"]).columns[
        2:
    ] == ["a_1", "a_2", "b"]


@pytest.mark.parametrize("block_ids", [[], None, COMPANY_INFO, [""], [None]])
def test_block_ids_are_required(spark, block_ids):
    with pytest.raises(ValueError, match="block_ids"):
        blocks.company_data(table("data_blocks"), block_ids)


def test_type_mismatch_yields_null_without_affecting_other_fields(spark):
    # Some payloads deliberately contain wrong types or malformed JSON.
    blocks_df = table(
        "data_blocks",
        fetch(
            "good",
            COMPANY_INFO,
            '{"industryCode": "0111", "employees": 5, "startYear": 1999}',
        ),
        fetch(
            "good", FINANCIALS, '{"riskClass": 2, "revenueUsd": 9223372036854775807}'
        ),
        fetch("good", HIERARCHY, '{"parentDuns": "good"}'),
        fetch("good", FILINGS, '{"filings": [{"year": 2020}, null]}'),
        fetch(
            "typed",
            COMPANY_INFO,
            '{"industryCode": 111, "employees": "5", "startYear": 1999}',
        ),
        fetch("typed", FINANCIALS, '{"revenueUsd": 1.5, "riskClass": 99999999999}'),
        fetch("typed", HIERARCHY, '{"parentDuns": ["a"]}'),
        fetch("typed", FILINGS, '{"filings": "[1]"}'),
        fetch("broken", COMPANY_INFO, '{"employees": 5}'),
        fetch("broken", COMPANY_INFO, '{"employees": 6, "startY', 1),
        fetch("broken", FINANCIALS, '{"riskClass": 1} and more'),
        fetch("broken", FILINGS, '{"filings": null}'),
        fetch("elsewhere", "unknown_block", "{}"),
        fetch("failed", COMPANY_INFO, None),
    )
    assert_rows(
        blocks.build_company_profiles(blocks_df),
        [
            ("good", "0111", 5, 1999, 2**63 - 1, 2, "good", 2),
            ("typed", None, None, 1999, None, None, None, None),
            ("broken", *[None] * 7),
            ("elsewhere", *[None] * 7),
        ],
    )


def test_change_detection_skips_malformed_payloads_and_ignores_formatting(spark):
    latest_fetch = fetch(
        "a", FINANCIALS, '{"riskClass": 3, "employees": 9}', 4, fetch_id=9
    )
    blocks_df = table(
        "data_blocks",
        fetch("a", FINANCIALS, '{"revenueUsd":10000000000,"riskClass":2}'),
        fetch("a", FINANCIALS, '{ "riskClass": 2, "revenueUsd": 10000000000 }', 1),
        fetch("a", FINANCIALS, '{"riskClass": 5', 2),
        fetch("a", FINANCIALS, None, 3),
        fetch("a", HIERARCHY, "{}"),
        fetch("a", HIERARCHY, '{"parentDuns": null}'),
        fetch("a", HIERARCHY, '{"parentDuns": "007"}'),
        latest_fetch,
        latest_fetch,
    )
    assert_rows(
        blocks.detect_field_changes(blocks_df),
        [
            (9, "revenueUsd", "10000000000", None),
            (9, "riskClass", "2", "3"),
            (7, "parentDuns", None, "007"),
        ],
        "fetch_id",
        "field_name",
        "old_value",
        "new_value",
    )


def test_as_of_join_uses_latest_payload_at_request_time(spark):
    blocks_df = table(
        "data_blocks",
        fetch("a", "x", "first", 1),
        fetch("a", "x", None, 2),
        fetch("a", "y", "no", 2),
        fetch("a", "x", "later", 9),
    )
    matches = frame(
        "response_id bigint, duns string, requested_at timestamp",
        [
            (1, "a", timestamp_at(0)),
            (2, "a", timestamp_at(1)),
            (3, "a", timestamp_at(3)),
            (3, "a", timestamp_at(3)),
        ],
    )
    joined = blocks.append_data_as_of(matches, blocks_df, "x")
    assert_rows(
        joined, [(1, None), (2, "first"), (3, "first")], "response_id", "payload"
    )


def test_missing_or_expired_blocks_need_refresh(spark):
    watchlists = table(
        "watchlists",
        {"reg_id": "one", "block_ids": ["old", "old", None, "failed", "fresh"]},
        {"reg_id": "two", "block_ids": ["old"]},
        {"reg_id": "none"},
    )
    stale_timestamp = timestamp_at(microseconds=-1)
    blocks_df = table(
        "data_blocks",
        fetch("a", "old", "{}", fetched_at=stale_timestamp),
        fetch("a", "failed", None),
        fetch("a", "fresh", "{}"),
    )
    watchlist_members = members(
        ("one", "a"), ("two", "a"), ("none", "b"), ("unknown", "b")
    )
    assert_rows(
        blocks.find_blocks_to_refresh(
            watchlists, watchlist_members, blocks_df, expires_before=date(2024, 1, 1)
        ),
        [
            ("a", "old", "expired", stale_timestamp, 2),
            ("a", "failed", "missing", None, 1),
        ],
    )


def test_portfolio_counts_company_with_multiple_accounts_once(spark):
    blocks_df = table(
        "data_blocks", fetch("a", COMPANY_INFO, '{"industryCode": "1", "employees": 5}')
    )
    companies = frame("duns string, accounts bigint", [("a", 3), ("unknown", 2)])
    assert_rows(
        blocks.summarize_portfolio_by_industry(companies, blocks_df),
        [("1", None, 1, 3, 5, None), (None, None, 1, 2, None, None)],
    )
