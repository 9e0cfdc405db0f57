from math import ceil
from firmmatch.operators.blocking import index_directory
from firmmatch.operators.inputs import standardize
from firmmatch.operators.reviews import compute_recovery_gain, compute_window_recall
from firmmatch.plans.sql import load_reference_sql
from tests.compare import run_sql
from tests.rows import assert_rows, table, values


def get_reference_rows(query_name: str, input_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(load_reference_sql(query_name), input_dir).to_pylist()
    ]


def test_recovery_gain_counts_matches_found_only_by_second_pass(spark):
    foreign_entry = {"duns": "b", "country": "NL", "name": "B"}
    directory = table("company_directory", {"duns": "a"}, foreign_entry)
    inquiries = [
        {},
        {"country": None},
        {"country": "UK"},
        {"country": "UK", "city": None},
    ]
    inquiries += [{"name": "Akme", "postal_code": None}, {"country": "NL"}]
    review_rows = (
        {"response_id": n, "duns": "a", "is_match": n != 4} for n in range(1, 7)
    )
    responses = table("match_responses", *inquiries)
    reviews = table("match_reviews", *review_rows)
    assert_rows(
        compute_recovery_gain(responses, reviews, index_directory(directory)),
        [
            ("GB", 2, 1, 1, 0),
            (None, 1, 0, 1, 0),
            ("UK", 1, 0, 1, 1),
            ("NL", 1, 0, 0, 0),
        ],
    )


def test_window_recall_uses_distance_in_sort_order(spark):
    entries = (
        {"duns": name, "name": name, "city": city} for name, city in zip("ACE", "ZYX")
    )
    directory = table("company_directory", *entries)
    responses = table(
        "match_responses", {"name": "B", "city": "W"}, {"name": None, "city": None}
    )
    labeled_pairs = [
        (1, "A", True),
        (1, "C", False),
        (1, "E", True),
        (2, "A", True),
        (1, "none", True),
    ]
    review_rows = (
        dict(zip(("response_id", "duns", "is_match"), pair)) for pair in labeled_pairs
    )
    sort_keys = [("std_name",), ("std_city",)]
    assert_rows(
        compute_window_recall(
            responses,
            table("match_reviews", *review_rows),
            directory,
            [1, 2],
            sort_keys,
        ),
        [
            *(("std_name", 1, 3, 1, 1, 1, 1 / 3), ("std_name", 2, 3, 2, 1, 1, 2 / 3)),
            *(("std_city", 1, 3, 1, 0, 1, 1 / 3), ("std_city", 2, 3, 1, 1, 0, 1 / 3)),
            *(("any", 1, 3, 2, 1, 2, 2 / 3), ("any", 2, 3, 2, 1, 1, 2 / 3)),
        ],
    )
    unreviewed = compute_window_recall(
        responses, table("match_reviews"), directory, [1], sort_keys
    )
    assert_rows(
        unreviewed, [(0, 0, None)] * 3, "confirmed", "confirmed_reached", "recall"
    )
