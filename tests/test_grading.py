from itertools import product

import pytest

from firmmatch.operators.results import adv_match_and_cleanse
from firmmatch.plans import grading as runs
from firmmatch.plans.sql import load_reference_sql
from firmmatch.schemas import (
    ADDRESS_FLAGS,
    GRADE_COMPONENTS,
    IDENTITY_FLAGS,
    PROFILE_COMPONENTS,
    QUALITY_METRICS,
    RESULT_COLUMNS,
)
from tests.compare import assert_same_table, run_sql
from tests.rows import make_response, candidate, replies, values

BASE_CASE = {
    "asked": "Acme",
    "asked_post": "P1",
    "name": "Other",
    "post": "P2",
    "country": "US",
    "registrations": [],
    "grade": "",
    "profile": "",
    "score": 0.0,
    "count": 11,
    "confidence": 5,
}
BOTH_ADDRESS_FLAGS = "addressMatchStrong addressMatchLoose"

# Each case is (BASE_CASE overrides, flags expected to be true, expected grade).
CASES = {
    "registration, name and address": (
        {"name": "ACME", "grade": "AAAA", "profile": "20"},
        f"exactName closeName regNoMatch {BOTH_ADDRESS_FLAGS}",
        "SIT1",
    ),
    "exact name nearby": (
        {"name": "ACME", "grade": "FBB"},
        "exactName addressMatchLoose",
        "SIT2",
    ),
    "registration and name": (
        {"grade": "B", "profile": "20"},
        "closeName regNoMatch",
        "REG1",
    ),
    "score of 60 counts": (
        {"score": 60, "grade": "FFBB"},
        "strongName addressMatchLoose",
        "SIT3",
    ),
    "close name at the house": (
        {"grade": "BAAB"},
        f"closeName {BOTH_ADDRESS_FLAGS}",
        "SIT4",
    ),
    "score of 70 counts with 7 components": (
        {"score": 70, "count": 7, "grade": "FFFFFFA"},
        "strongName phoneMatch",
        "CMP1",
    ),
    "close name and phone": ({"grade": "BFFFFFA"}, "closeName phoneMatch", "CMP2"),
    "any element registers": (
        {"name": "ACME", "registrations": [None], "profile": "01"},
        "exactName isRegistered isPrimary",
        "CMP3",
    ),
    "exact name alone": (
        {"name": "acme", "profile": "00"},
        "exactName isPrimary",
        "CMP4",
    ),
    "strong name and city": ({"score": 60, "grade": "FFFB"}, "strongName", "CMP5"),
    "sure without a name": ({"grade": "Z", "confidence": 10}, "regNoMatch", "REG2"),
    "strong name alone": ({"score": 60, "count": 8}, "strongName", "CMP7"),
    "executive": ({"grade": "A", "profile": "03"}, "closeName isExec", "CMP8"),
    "web address is the last slot": ({"profile": "99" * 13 + "00"}, "urlMatch", "URL1"),
    "place alone": (
        {"grade": "FFFB", "post": "P1"},
        "postCodeMatch addressMatchLoose",
        "GEO1",
    ),
    "just below 60": ({"score": 59.9}, "", "UNC"),
    "just below 70": ({"score": 69.9, "count": 7}, "", "UNC"),
    "too few components": ({"score": 100, "count": 6}, "", "UNC"),
    "strong without loose in GB": (
        {"country": "GB", "grade": "BBFFB"},
        "closeName addressMatchStrong",
        "SIT4",
    ),
    "the same elsewhere": ({"grade": "BBFFB"}, "closeName", "CMP8"),
    "the same without a country": (
        {"country": None, "grade": "BBFFB"},
        "closeName",
        "CMP8",
    ),
    "the same in lower case": (
        {"country": "gb", "grade": "BBFFB"},
        "closeName",
        "CMP8",
    ),
    "two missing postcodes match": (
        {"asked_post": None, "post": None, "grade": "FFFA"},
        "postCodeMatch addressMatchLoose",
        "GEO1",
    ),
    "missing and empty postcodes do not": ({"asked_post": "", "post": None}, "", "UNC"),
    "an equal postcode gives no CMP5": (
        {"score": 60, "post": "P1"},
        "strongName postCodeMatch",
        "CMP7",
    ),
    "a rated postcode does": ({"score": 60, "grade": "FFFFFFFB"}, "strongName", "CMP5"),
    "not quite sure without a name": ({"grade": "Z", "confidence": 9}, "", "UNC"),
    "registration outranks place": (
        {"grade": "ZAAA", "confidence": 10},
        f"regNoMatch {BOTH_ADDRESS_FLAGS}",
        "REG2",
    ),
    "empty name equals missing name": (
        {"asked": "", "name": None},
        "exactName",
        "CMP4",
    ),
    "null name equals nothing": ({"asked": None, "name": None}, "", "UNC"),
    "close phone does not count": ({"grade": "BFFFFFB"}, "closeName", "CMP8"),
    "nothing is normalized": (
        {"name": "Acme ", "post": "p1", "profile": "0"},
        "",
        "UNC",
    ),
    "letters keep their case": ({"grade": "aaaaaaaa"}, "", "UNC"),
    "full upper-casing": ({"asked": "Straße", "name": "STRASSE"}, "exactName", "CMP4"),
    "everything missing": (
        dict.fromkeys(("grade", "profile", "score", "count", "registrations")),
        "",
        "UNC",
    ),
}


def response(**overrides) -> dict:
    case = BASE_CASE | overrides
    match_candidate = candidate(
        confidence=case["confidence"],
        name=case["name"],
        postal_code=case["post"],
        country=case["country"],
        registrations=case["registrations"],
        matchGrade=case["grade"],
        matchDataProfile=case["profile"],
        nameMatchScore=case["score"],
        matchGradeComponentsCount=case["count"],
    )
    return make_response(
        match_candidate, name=case["asked"], postal_code=case["asked_post"]
    )


def graded(*responses: dict) -> list:
    result = adv_match_and_cleanse(replies(*responses), keep=["response_id"])
    return sorted(result.collect(), key=lambda row: row.response_id)


@pytest.fixture(scope="module")
def graded_cases(spark) -> dict:
    return dict(
        zip(
            CASES,
            graded(*(response(**case[0]) for case in CASES.values())),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_flags_and_grade(graded_cases, case):
    _, flags, grade = CASES[case]
    row = graded_cases[case]
    assert {flag for flag in IDENTITY_FLAGS + ADDRESS_FLAGS if row[flag]} == set(
        flags.split()
    )
    assert row.customMatchGrade == grade
    assert None not in [row[column] for column in list(RESULT_COLUMNS)[15:]]


def test_cases_cover_all_sixteen_grades():
    assert len({grade for _, _, grade in CASES.values()}) == 16


def test_address_flags_for_every_combination_of_ratings(spark):
    cases = list(product(product("ABF", repeat=5), ("NL", "US"), (True, False)))
    rows = graded(
        *(
            response(
                grade="F{}{}{}{}FF{}".format(*ratings),
                country=country,
                post=f"P{2 - same_postcode}",
            )
            for ratings, country, same_postcode in cases
        )
    )
    for (ratings, country, same_postcode), row in zip(cases, rows, strict=True):
        number, street, city, state, postcode = (rating != "F" for rating in ratings)
        street_address_match = ratings[:2] == ("A", "A") and city
        area_match = (
            same_postcode or state or (postcode and city) or (postcode and street)
        )
        assert row.addressMatchStrong == (
            street_address_match or (country == "NL" and number and area_match)
        )
        assert row.addressMatchLoose == (
            sum([number, street, city, postcode or same_postcode]) >= 2
        )


def test_codes_are_padded_truncated_and_split_into_components(spark):
    long, short = graded(
        response(
            grade="abcdefghijkXYZ", profile="".join(f"{n:02d}" for n in range(20))
        ),
        response(grade="Å", profile="0", score=None),
    )
    assert "".join(long[component] for component in GRADE_COMPONENTS) == "abcdefghijk"
    assert [int(long[component]) for component in PROFILE_COMPONENTS] == list(range(14))
    assert (long.MG_SIC, long.MDP_SIC) == ("k", "09")
    assert (short.MG_Name, short.MG_SIC, short.MDP_Name, short.MDP_URL) == (
        "Å",
        "F",
        "0F",
        "FF",
    )
    assert (short.match_nameMatchScore, short.nameMatchScore) == (None, 0.0)


@pytest.mark.parametrize(
    "run, columns",
    [
        (runs.grade_matches, list(RESULT_COLUMNS)[15:]),
        (runs.decode_match_grade, GRADE_COMPONENTS),
        (runs.decode_data_profile, PROFILE_COMPONENTS),
        (runs.quality_defaults, QUALITY_METRICS),
        (runs.is_primary, ["isPrimary"]),
        (runs.phone_match, ["phoneMatch"]),
        (runs.is_exec, ["isExec"]),
        (runs.url_match, ["urlMatch"]),
        (runs.exact_name, ["exactName"]),
        (runs.strong_name, ["strongName"]),
        (runs.close_name, ["closeName"]),
        (runs.reg_no_match, ["regNoMatch"]),
        (runs.is_registered, ["isRegistered"]),
        (runs.post_code_match, ["postCodeMatch"]),
        (runs.address_match_strong, ["addressMatchStrong"]),
        (runs.address_match_loose, ["addressMatchLoose"]),
    ],
)
def test_each_grading_plan_matches_reference_sql(spark, small_tables, run, columns):
    reference = run_sql(load_reference_sql("graded"), small_tables)
    expected = reference.select(["response_id", "candidate_no", *columns])
    assert_same_table(run(spark, small_tables).toArrow(), expected)


def test_grade_does_not_affect_acceptance(spark):
    result = adv_match_and_cleanse(
        replies(response(name="ACME", grade="AAAA", confidence=4))
    )
    assert values(result, "customMatchGrade", "accepted") == [("SIT2", False)]
