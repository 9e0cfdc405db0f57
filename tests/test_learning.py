import math
import shutil
from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from firmmatch.learning import acceptance
from firmmatch.learning.aliases import learn_name_aliases
from firmmatch.learning.calibration import calibrate_confidence
from firmmatch.operators.inputs import with_inquiry_id
from firmmatch.sources.tables import read_table
from tests.rows import (
    make_response,
    assert_rows,
    timestamp_at,
    candidate,
    replies,
    table,
    values,
)

LATER_REVIEWS = (
    "FROM match_reviews WHERE is_match IS NOT NULL AND reviewed_at >= '2023-12-01'"
)


def review(
    response_id: int, duns: str, is_match: bool | None = True, **overrides
) -> dict:
    return {"response_id": response_id, "duns": duns, "is_match": is_match, **overrides}


def test_acceptance_falls_back_to_confidence_with_single_class_labels(spark):
    response = make_response(
        candidate("a", 5, name=None), candidate(None, 4), name=None
    )
    features = acceptance.build_candidate_features(replies(response))
    model = acceptance.fit_acceptance_model(
        features, table("match_reviews", review(1, "a"))
    )
    assert_rows(
        acceptance.score(features, model),
        [("a", True), (None, False)],
        "duns",
        "accepted",
    )


def test_calibration_pools_codes_with_decreasing_match_rates(spark):
    labeled_codes = [
        (2, False),
        (4, True),
        (4, True),
        (4, False),
        (6, False),
        (9, True),
    ]
    responses = replies(
        *(make_response(candidate("a", code)) for code, _ in labeled_codes),
        make_response(candidate("a", 7)),
    )
    reviews = table(
        "match_reviews",
        *(review(n, "a", case[1]) for n, case in enumerate(labeled_codes, 1)),
    )
    assert_rows(
        calibrate_confidence(responses, reviews),
        [(2, 1, 0, 0.0), (4, 3, 2, 0.5), (6, 1, 0, 0.5), (9, 1, 1, 1.0)],
    )
    assert calibrate_confidence(responses, table("match_reviews")).isEmpty()


def test_learns_recurring_aliases_and_ignores_typos_and_rejected_matches(spark):
    cases = [
        ("a", "Acme Intl", "Acme International", True),
        ("b", "Bolt International", "Bolt Intl.", True),
        ("c", "Cogg Tools", "Cog Tools", True),
        ("c", "Cogg Tools", "Cog Tools", True),
        ("d", "Dart Foods", "Dart Glass", False),
        ("e", "Echo Foods", "Echo Glass", False),
        *(
            (
                f"{prefix} {input_name}",
                f"{prefix} {input_name}",
                f"{prefix} {candidate_name}",
                True,
            )
            for prefix in ("Fir", "Gum", "Hop", "Ivy")
            for input_name, candidate_name in (
                ("G.m.b.H. Nord", "GmbH Nord"),
                ("GmbH", "GmbH"),
                ("Unit 6", "Unit 8"),
                ("Engi", "Engineering Inc"),
                ("Blue Sky", "Sky Blue"),
            )
        ),
        *(
            (f"{prefix} {typo}", f"{prefix} {typo}", f"{prefix} Media", True)
            for prefix in ("Jay", "Kit")
            for typo in ("Meddia", "Mdia", "Medai")
        ),
    ]
    responses = replies(
        *(
            make_response(
                candidate(duns, name=candidate_name, street="1 High Street"),
                name=input_name,
            )
            for duns, input_name, candidate_name, _ in cases
        )
    )
    reviews = table(
        "match_reviews",
        *(review(n, case[0], case[3]) for n, case in enumerate(cases, 1)),
    )
    assert_rows(
        learn_name_aliases(responses, reviews),
        [
            ("name", "INTL", "INTERNATIONAL", 2),
            ("name", "G M B H", "GMBH", 4),
            ("streetaddress", "ST", "STREET", 29),
        ],
        "* EXCEPT (chance)",
    )
