"""End-to-end tests on one small dataset, with all expected values calculated by hand."""

from datetime import date

import pytest

from firmmatch.plans import matching, reports
from tests.rows import (
    make_response,
    assert_rows,
    timestamp_at,
    candidate,
    write_input_file,
    error,
)

BOLT = {
    "name": "Bolt Tools",
    "streetaddress": "9 Mill Lane",
    "city": "York",
    "postal_code": "Y1",
}

# A candidate matching only on exact name is graded CMP4; the other candidates here are graded UNC.
EXACT_NAME_FIELDS = {"name": "Acme Ltd"}
RESPONSES = [
    *[
        make_response(
            candidate("acme", 9, nameMatchScore=100, **EXACT_NAME_FIELDS), response_id=1
        )
    ]
    * 2,
    make_response(
        candidate("bolt", 9, matchGrade="FFFA"),
        candidate("acme", 4, nameMatchScore=80, **EXACT_NAME_FIELDS),
        response_id=2,
        source_id=2,
        requested_at=timestamp_at(3),
    ),
    error(response_id=3, source_id=None, requested_at=timestamp_at(-1)),
    make_response(
        candidate("acme", 9, **EXACT_NAME_FIELDS), response_id=4, country="UK"
    ),
    make_response(response_id=5, **BOLT),
]
REVIEWS = [
    (1, "acme", True),
    (2, "acme", True),
    (2, "acme", False),
    (2, "bolt", True),
    (4, "acme", True),
    (5, "bolt", None),
    (5, "unlisted", True),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("worked")
    review_columns = ("response_id", "duns", "is_match")
    write_input_file(path, "match_responses", *RESPONSES)
    write_input_file(
        path,
        "match_reviews",
        *(dict(zip(review_columns, review)) for review in REVIEWS),
    )
    write_input_file(
        path, "company_directory", {"duns": "acme"}, {"duns": "bolt", **BOLT}
    )
    write_input_file(
        path,
        "company_records",
        *[{"record_id": 1, "name": "ACME LTD"}] * 2,
        {
            **BOLT,
            "source_id": 2,
            "name": "Bolt Tool",
            "streetaddress": None,
            "postal_code": None,
        },
        {**BOLT, "source_id": 3, "name": "Xyz"},
        {"source_id": 4, "country": "NL"},
    )
    return str(path)


def test_match_and_grade_companies(spark, folder):
    update_date = date(2024, 1, 31)
    assert_rows(
        matching.match_and_grade_companies(spark, folder),
        [
            *[(update_date, 1, "acme", True, 9, 100.0, "A", "00", True, True, "SIT2")]
            * 2,
            (update_date, 2, "bolt", False, 4, 90.0, "B", "00", False, False, "CMP5"),
            (update_date, 3, "bolt", False, 3, 0.0, "F", "FF", False, True, "GEO1"),
        ],
        "update_date",
        "input_id",
        "match_duns",
        "accepted",
        "confidenceCode",
        "nameMatchScore",
        "MG_Name",
        "MDP_Name",
        "exactName",
        "addressMatchStrong",
        "customMatchGrade",
    )


def test_repeated_inquiry_report(spark, folder):
    expected = [(1, "Acme Ltd", "GB", 3, 2, 2, timestamp_at(-1), timestamp_at(3))]
    assert_rows(reports.repeated_inquiry_report(spark, folder), expected)


def test_grade_confidence_matrix(spark, folder):
    assert_rows(
        reports.grade_confidence_matrix(spark, folder),
        [
            ("CMP4", 9, 2, 1, 2 / 3, 100),
            ("CMP4", 4, 1, 1, 1 / 3, 80),
            ("UNC", 9, 1, 1, 1, None),
        ],
    )


def test_component_code_profile(spark, folder):
    profile_df = reports.component_code_profile(spark, folder)
    assert profile_df.count() == 26
    assert_rows(
        profile_df.where("component IN ('MG_City', 'MDP_URL')"),
        [
            ("MG_City", "A", 1, 1, 0.25),
            ("MG_City", "F", 3, 2, 0.75),
            ("MDP_URL", "FF", 4, 3, 1.0),
        ],
    )


def test_grade_precision(spark, folder):
    assert_rows(
        reports.grade_precision(spark, folder),
        [("CMP4", 3, 3, 2, 2 / 3, 0.2077), ("UNC", 1, 1, 1, 1.0, 0.2065)],
        "* EXCEPT (precision_low)",
        "round(precision_low, 4)",
    )


def test_matcher_review_quality(spark, folder):
    expected = [("GB", 2, 1, 1, 1, 0.5, 0.5), ("UK", 1, 0, 0, 0, None, 0.0)]
    assert_rows(reports.matcher_review_quality(spark, folder), expected)


def test_matcher_service_agreement(spark, folder):
    outcomes = [
        ("GB", "same"),
        ("GB", "different"),
        ("GB", "local_only"),
        ("UK", "service_only"),
    ]
    assert_rows(
        reports.matcher_service_agreement(spark, folder),
        [(*outcome, 1, 1) for outcome in outcomes],
    )
