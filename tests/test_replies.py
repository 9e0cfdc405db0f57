import json

import pytest

from firmmatch.operators.replies import (
    explode_match_components,
    parse_match_responses,
    get_typed_candidates,
)
from tests.rows import make_response, assert_rows, candidate, replies, table, values

VALID_REPLY = make_response(candidate())["response_json"]
MALFORMED_STATUS = ("malformed", None, None)


def make_reply_with_quality(**overrides) -> str:
    match_candidate = candidate()
    match_candidate["matchQualityInformation"].update(overrides)
    return make_response(match_candidate)["response_json"]


# Response bodies, many deliberately malformed, with expected (status, candidate count, error code).
STATUS_CASES = [
    (VALID_REPLY, ("ok", 1, None)),
    (f" \n{VALID_REPLY}\t", ("ok", 1, None)),
    (VALID_REPLY.replace("matchCandidates", "match\\u0043andidates"), ("ok", 1, None)),
    (
        VALID_REPLY[:-1] + ', "damage": 1, "items": 2, "_end_of_document": [3]}',
        ("ok", 1, None),
    ),
    (VALID_REPLY[:-1] + ', "error": {"errorCode": "7"}}', ("ok", 1, "7")),
    (make_reply_with_quality(nameMatchScore=80, matchGrade=12), ("ok", 1, None)),
    ("{}", ("no_candidates", 0, None)),
    ('{"matchCandidates": [], "inquiryDetail": 5}', ("no_candidates", 0, None)),
    ('{"matchCandidates": null, "error": null}', ("no_candidates", 0, None)),
    ('{"error": {"errorCode": 20505}}', ("no_candidates", 0, "20505")),
    ('{"matchCandidates": [{}]}', ("invalid_candidate", 1, None)),
    ('{"matchCandidates": [null]}', ("invalid_candidate", 1, None)),
    (
        json.dumps({"matchCandidates": [candidate(), candidate(confidence=None)]}),
        ("invalid_candidate", 2, None),
    ),
    (
        VALID_REPLY.replace("primaryAddress", "otherAddress"),
        ("invalid_candidate", 1, None),
    ),
    *(
        (text, MALFORMED_STATUS)
        for text in (None, "", " ", "null", "7", '"text"', "[]", "not json")
    ),
    (f"[{VALID_REPLY}]", MALFORMED_STATUS),
    (VALID_REPLY[:-1], MALFORMED_STATUS),
    *(
        (VALID_REPLY + suffix, MALFORMED_STATUS)
        for suffix in (
            " x",
            VALID_REPLY,
            f",{VALID_REPLY}",
            "}",
            "]}",
            ",",
            '],"a":[{}',
        )
    ),
    (VALID_REPLY.replace('"', "'"), MALFORMED_STATUS),
    ('{"matchCandidates": {}}', MALFORMED_STATUS),
    ('{"matchCandidates": [1]}', MALFORMED_STATUS),
    ('{"error": "down"}', MALFORMED_STATUS),
    (make_reply_with_quality(confidenceCode="8"), MALFORMED_STATUS),
    (make_reply_with_quality(confidenceCode=8.5), MALFORMED_STATUS),
    (make_reply_with_quality(nameMatchScore="NaN"), MALFORMED_STATUS),
    (make_reply_with_quality(nameMatchScore=float("nan")), MALFORMED_STATUS),
    (make_reply_with_quality(matchGradeComponents=["Name"]), MALFORMED_STATUS),
]


@pytest.fixture(scope="module")
def statuses(spark) -> dict:
    parsed_df = replies(*({"response_json": text} for text, _ in STATUS_CASES))
    rows = values(parsed_df, "response_json", "status", "candidate_count", "error_code")
    return {row[0]: row[1:] for row in rows}


@pytest.mark.parametrize("text, expected", STATUS_CASES, ids=range(len(STATUS_CASES)))
def test_classifies_response_status(statuses, text, expected):
    assert statuses[text] == expected


def test_status_is_unaffected_by_column_pruning(spark):
    parsed_df = replies(
        {"response_json": make_reply_with_quality(matchGradeComponentsCount="11")}
    )
    assert parsed_df.where("status = 'ok'").count() == 0


def test_strict_parsing_raises_only_on_unusable_responses(spark):
    valid_df = table("match_responses", make_response(candidate()), make_response())
    assert_rows(
        parse_match_responses(valid_df, strict=True),
        [("ok",), ("no_candidates",)],
        "status",
    )
    with pytest.raises(Exception, match="unusable match reply: invalid_candidate"):
        parse_match_responses(
            table("match_responses", make_response({})), strict=True
        ).collect()


def test_typed_candidates_preserve_nulls_and_deduplicate_responses(spark):
    populated_candidate = candidate(
        "007", 9, name=" Ä ", registrations=[], nameMatchScore=80
    )
    row = make_response(populated_candidate, {}, response_id=1)
    assert_rows(
        get_typed_candidates(replies(row, row, {"response_json": VALID_REPLY[:-2]})),
        [(1, "007", " Ä ", 0, 80.0, None), (2, None, None, None, None, None)],
        "candidate_no",
        "duns",
        "primary_name",
        "registration_count",
        "name_score",
        "match_grade",
    )


def test_explode_components_preserves_positions_and_duplicate_elements(spark):
    grade_component = {"componentType": "Name", "componentRating": "A"}
    match_candidate = candidate(
        matchGradeComponents=[grade_component, None, grade_component],
        matchDataProfileComponents=[{"componentValue": "00", "componentRating": "X"}],
    )
    row = make_response(candidate(), match_candidate, response_id=5)
    assert_rows(
        explode_match_components(table("match_responses", row, row)),
        [
            (5, 2, "grade", 1, "Name", "A"),
            (5, 2, "grade", 2, None, None),
            (5, 2, "grade", 3, "Name", "A"),
            (5, 2, "profile", 1, None, "00"),
        ],
    )
