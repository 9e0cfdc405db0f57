from datetime import date

import pytest

from firmmatch.functions.statistics import wilson_lower_bound
from firmmatch.operators import reports, reviews
from firmmatch.operators.results import classify_response_outcomes
from tests.rows import (
    make_response,
    assert_rows,
    timestamp_at,
    candidate,
    error,
    frame,
    replies,
    table,
    values,
)


def test_match_rates_distinguish_null_country_from_subtotal(spark):
    duplicate_row = make_response(
        candidate(),
        response_id=9,
        country="gb ",
        requested_at=timestamp_at(microseconds=-1),
    )
    parsed_df = replies(
        make_response(candidate(confidence=4), country=None),
        make_response(country="-"),
        error(),
        duplicate_row,
        duplicate_row,
    )
    december = date(2023, 12, 1)
    january = date(2024, 1, 1)
    assert_rows(
        reports.compute_match_rates(classify_response_outcomes(parsed_df)),
        [
            ("country", december, "GB", 1, 1, 0, 0, 0, 1.0),
            ("country", january, None, 2, 0, 1, 1, 0, 0.0),
            ("country", january, "GB", 1, 0, 0, 0, 1, 0.0),
            ("month", december, None, 1, 1, 0, 0, 0, 1.0),
            ("month", january, None, 3, 0, 1, 1, 1, 0.0),
            ("total", None, None, 4, 1, 1, 1, 1, 0.25),
        ],
    )


def test_weekly_rate_window_spans_calendar_days_not_rows(spark):
    parsed_df = replies(
        error(source_id=2),
        make_response(candidate(), requested_at=timestamp_at(6)),
        make_response(candidate(), requested_at=timestamp_at(7)),
        make_response(candidate(), requested_at=timestamp_at(7), source_id=2),
        make_response(candidate(), requested_at=timestamp_at(7), source_id=None),
    )
    assert_rows(
        reports.compute_daily_trend(classify_response_outcomes(parsed_df)),
        [
            (date(2024, 1, 1), 1, 0, 0.0, 0, 0),
            (date(2024, 1, 7), 1, 1, 0.5, 1, 1),
            (date(2024, 1, 8), 3, 3, 1.0, 1, 2),
        ],
    )


def test_threshold_sweep_uses_latest_non_null_review_decision(spark):
    parsed_df = replies(
        make_response(candidate("a", 9), candidate("b", 2)),
        make_response(candidate("c", 2), source_id=None),
    )
    reviews_df = table(
        "match_reviews",
        {"response_id": 1, "duns": "a", "is_match": True},
        {"response_id": 1, "duns": "a", "is_match": False},
        {"response_id": 1, "duns": "a", "is_match": None},
        {"response_id": 2, "duns": "c", "is_match": True},
        {"response_id": 7, "duns": "c", "is_match": True},
    )
    metrics_by_threshold = {
        row[0]: row[1:]
        for row in values(reviews.threshold_sweep(parsed_df, reviews_df))
    }
    assert metrics_by_threshold[2] == (3, 1, 1, 1, 0, 0.5, 1.0)
    assert (
        metrics_by_threshold[3] == metrics_by_threshold[9] == (1, 1, 0, 1, 1, 0.0, 0.0)
    )
    assert metrics_by_threshold[10] == (0, 0, 0, 0, 1, None, 0.0)


def test_threshold_sweep_returns_all_thresholds_for_empty_input(spark):
    sweep_df = reviews.threshold_sweep(replies(), table("match_reviews"))
    assert_rows(
        sweep_df, [(threshold, 0, 0, 0, 0, 0, None, None) for threshold in range(1, 11)]
    )


def test_wilson_lower_bound(spark):
    counts_df = frame("yes bigint, trials bigint", [(0, 0), (0, 7), (8, 10), (10, 10)])
    bounds = [
        bound for (bound,) in values(counts_df, wilson_lower_bound("yes", "trials"))
    ]
    assert bounds == [
        None,
        0,
        pytest.approx(0.49016, abs=1e-5),
        pytest.approx(0.72246, abs=1e-5),
    ]
