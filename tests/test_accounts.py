from datetime import date, timedelta

from firmmatch.operators import accounts
from tests.rows import (
    make_response,
    assert_rows,
    timestamp_at,
    candidate,
    error,
    frame,
    replies,
    table,
)


def make_match_response(
    source_id: int | None,
    duns: str | None,
    days: float = 0,
    confidence: int = 8,
    **columns
):
    return make_response(
        candidate(duns, confidence),
        source_id=source_id,
        requested_at=timestamp_at(days),
        **columns,
    )


def test_current_match_is_latest_accepted_top_candidate(spark):
    responses_df = replies(
        make_match_response(1, "tied", 5),
        make_match_response(1, "current", 5),
        make_match_response(1, "late but older", 4),
        make_match_response(1, "rejected", 6, confidence=4),
        make_match_response(1, None, 6),
        make_response(
            candidate("first", 2), candidate("second", 9), requested_at=timestamp_at(7)
        ),
        error(requested_at=timestamp_at(8)),
        make_match_response(None, "nobody's"),
    )
    assert_rows(
        accounts.current_matches(responses_df), [(1, 2, timestamp_at(5), "current")]
    )


def test_rematching_previous_company_starts_new_history_period(spark):
    duplicate = make_match_response(1, "a", 0, response_id=9)
    responses_df = replies(
        make_match_response(1, "a", 1),
        make_match_response(1, "b", 2),
        make_match_response(1, "a", 2),
        duplicate,
        duplicate,
    )
    assert_rows(
        accounts.build_match_history(accounts.account_matches(responses_df)),
        [
            (1, 1, "a", timestamp_at(0), timestamp_at(2), 2),
            (1, 2, "b", timestamp_at(2), timestamp_at(2), 1),
            (1, 3, "a", timestamp_at(2), None, 1),
        ],
    )


def test_rematch_queue_reports_first_applicable_reason(spark):
    records_df = table(
        "company_records", *({"source_id": source_id} for source_id in range(1, 7))
    )
    responses_df = replies(
        error(source_id=2, state=""),
        error(source_id=3, requested_at=timestamp_at(-9)),
        make_response(source_id=4, requested_at=timestamp_at(microseconds=-1)),
        make_response(source_id=5),
        error(source_id=6),
        make_match_response(6, "a"),
    )
    assert_rows(
        accounts.build_rematch_queue(
            records_df, responses_df, expires_before=date(2024, 1, 1)
        ),
        [(1, "never_sent"), (2, "changed"), (3, "failed"), (4, "expired")],
        "source_id",
        "reason",
    )


def test_response_is_reusable_from_request_time_through_max_age(spark):
    timestamps = [
        timestamp_at(80, microseconds=-1),
        timestamp_at(80),
        timestamp_at(110),
        timestamp_at(110, microseconds=1),
    ]
    records_df = table(
        "company_records",
        *({"submitted_at": timestamp} for timestamp in timestamps),
        {"submitted_at": timestamp_at(81), "state": ""},
    )
    responses_df = replies(
        make_match_response(7, "old", 80),
        make_match_response(8, None, 80, 2),
        error(requested_at=timestamp_at(81)),
    )
    no_response = (None, None, None)
    assert_rows(
        accounts.find_reusable_responses(
            records_df.union(records_df), responses_df, timedelta(hours=720)
        ),
        [
            (1, *no_response),
            (2, 2, None, 2),
            (3, 2, None, 2),
            (4, *no_response),
            (5, *no_response),
        ],
    )


def test_highest_confidence_duplicate_is_survivor(spark):
    current_matches_df = frame(
        "source_id bigint, duns string, confidence_code int",
        [(1, "a", 6), (2, "a", 9), (3, "a", 9), (4, "A", 9)],
    )
    assert_rows(
        accounts.duplicate_accounts(current_matches_df),
        [(1, "a", 3, 2, False), (2, "a", 3, 2, True), (3, "a", 3, 2, False)],
    )


def test_company_master_does_not_mix_directory_and_source_fields(spark):
    records_df = table(
        "company_records", {}, {"record_id": 1}, {}, {"source_id": 2, "name": "Own"}
    )
    current_matches_df = frame(
        "source_id bigint, duns string", [(1, "a"), (2, "unlisted"), (3, "a")]
    )
    directory_df = table(
        "company_directory", {"duns": "a", "name": "Listed", "city": None}
    )
    assert_rows(
        accounts.build_company_master(records_df, current_matches_df, directory_df),
        [
            (1, True, "a", "Listed", None, "Active", 2),
            (2, False, None, "Own", "Leeds", None, 1),
        ],
        "source_id",
        "cleansed",
        "duns",
        "name",
        "city",
        "status",
        "records",
    )


def test_classifies_corrections_as_filled_reformatted_or_replaced(spark):
    match_candidate = candidate(
        name="ACME, LTD.", street="-", city="York", postal_code="LS11AA", country="GB"
    )
    assert_rows(
        accounts.get_cleanse_corrections(
            replies(make_response(match_candidate, city=" "))
        ),
        [("name", "reformatted"), ("city", "filled"), ("postal_code", "replaced")],
        "field_name",
        "change_kind",
    )


def test_matches_with_conflicting_evidence_stay_queued_until_resolved(spark):
    strong_evidence_candidate = candidate("a", 4, name="ACME LTD", matchGrade="AAAA")
    responses_df = replies(
        make_match_response(1, "a"),
        make_response(strong_evidence_candidate, source_id=2),
        make_match_response(3, "a"),
        make_match_response(3, "a", 1),
        make_match_response(4, None),
    )
    reviews_df = table(
        "match_reviews",
        {"response_id": 1, "duns": "a", "is_match": None},
        {"response_id": 4, "duns": "a", "is_match": False},
    )
    assert_rows(
        accounts.build_review_queue(responses_df, reviews_df),
        [(1, "UNC", "accepted_without_name"), (2, "SIT2", "rejected_despite_evidence")],
        "source_id",
        "grade",
        "reason",
    )


def test_null_directory_fields_do_not_mark_match_as_stale(spark):
    duns_ids = ["gone", "closed", "renamed", "moved", "vague"]
    responses_df = replies(
        *(
            make_response(candidate(duns, name="Acme Ltd", city="Leeds"), source_id=n)
            for n, duns in enumerate(duns_ids)
        )
    )
    directory_df = table(
        "company_directory",
        {"duns": "closed", "status": "active", "name": "Other"},
        {"duns": "renamed", "name": "ACME LTD", "city": "York"},
        {"duns": "moved", "city": "York"},
        {"duns": "vague", "status": None, "name": None, "city": None},
    )
    assert_rows(
        accounts.find_stale_matches(responses_df, directory_df),
        zip(duns_ids, ["not_listed", "not_active", "renamed", "moved"]),
        "duns",
        "reason",
    )


def test_clusters_include_historical_matches_without_account_and_company_id_collisions(
    spark,
):
    edges = [(5, "a"), (5, "a"), (4, "a"), (4, "b"), (3, "b"), (7, "3")]
    assert_rows(
        accounts.cluster_accounts(frame("source_id bigint, duns string", edges)),
        [(3, 3, 3, 2), (4, 3, 3, 2), (5, 3, 3, 2), (7, 7, 1, 1)],
    )
