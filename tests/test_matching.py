import random
import re
from itertools import groupby

import pytest
from firmmatch.operators import blocking, joins, matching
from firmmatch.operators.replies import get_usable_candidates
from firmmatch.session import temporary_settings
from tests import brute_force
from tests.plans import get_final_plan
from tests.rows import assert_rows, table, values

MAX_BLOCK = 60

FIELD_VALUES = {
    "name": [
        "Acme Ltd",
        "ACME",
        "Acme Tools",
        "Acme Tool Inc",
        "Akme Tools",
        "Ödön",
        "ODON",
        "Co",
        "-",
        "Abc",
        "Abc d",
        "日本𠀀工業",
        "日本𠀁工業",
        None,
        "Acme " + "note " * 60,
    ],
    "streetaddress": [
        "1 High St",
        "High St 1",
        "10 High Str",
        "1000 Mill Lane",
        "1001",
        "",
        None,
    ],
    "city": ["Leeds", "leeds.", "Leads", "York", None],
    "state": ["N", "North", None],
    "postal_code": ["TOWER"] * 6 + ["LS1 1AA"] * 3 + ["ls11ab", "0123", "123", None],
    "country": ["GB"] * 8 + [" gb", "NL", None],
}


def companies(count: int, seed: int) -> list[dict]:
    choose = random.Random(seed).choice
    return [
        {field: choose(options) for field, options in FIELD_VALUES.items()}
        for _ in range(count)
    ]


RECORDS = [{"record_id": i, **row} for i, row in enumerate(companies(60, seed=1))]
ENTRIES = [{"duns": str(i), **row} for i, row in enumerate(companies(220, seed=2))]
PAIRS = brute_force.score_pairs(RECORDS, ENTRIES, MAX_BLOCK)


def best(k: int) -> list[tuple]:
    sorted_pairs = sorted(
        PAIRS, key=lambda pair: (pair[0], -pair[7], -pair[6], pair[1])
    )
    return [
        (record_id, rank, pair[1], pair[7], pair[6])
        for record_id, pairs in groupby(sorted_pairs, key=lambda pair: pair[0])
        for rank, pair in zip(range(1, k + 1), pairs)
    ]


@pytest.fixture(scope="module")
def index(spark) -> blocking.DirectoryIndex:
    return blocking.index_directory(table("company_directory", *ENTRIES), MAX_BLOCK)


def test_index_detects_skewed_keys_without_replicating_postings(index):
    assert index.too_common_keys == 1
    block_sizes = dict(values(index.crowded_keys, "key_value", "entries"))
    assert block_sizes["LS11AA"] <= MAX_BLOCK < block_sizes["TOWER"]
    assert (
        index.postings.count() == index.postings.distinct().count() <= 3 * len(ENTRIES)
    )


def test_salted_join_produces_same_pairs(spark, index, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs = blocking.generate_candidate_pairs(
            table("company_records", *RECORDS), index, "record_id"
        )
        assert "_salt" in get_final_plan(pairs)
        assert_rows(pairs, [pair[:2] for pair in PAIRS], "record_id", "duns")


def test_pairs_and_scores_match_brute_force(index):
    pairs = blocking.generate_candidate_pairs(
        table("company_records", *RECORDS), index, "record_id"
    )
    columns = ("record_id", "duns", "by_name", "by_postcode", "by_city_name")
    assert_rows(
        matching.score_candidates(pairs), PAIRS, *columns, *matching.SCORE_COLUMNS
    )


def test_pairs_are_unchanged_when_skewed_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(blocking, "_MAX_BROADCAST_BYTES", 0)
    shuffled_index = blocking.index_directory(
        table("company_directory", *ENTRIES), MAX_BLOCK
    )
    pairs = blocking.generate_candidate_pairs(
        table("company_records", *RECORDS), shuffled_index, "record_id"
    )
    assert_rows(pairs, [pair[:2] for pair in PAIRS], "record_id", "duns")


def test_shortlist_deduplicates_records(index):
    records = table("company_records", *RECORDS, *RECORDS[:20])
    assert_rows(matching.shortlist_candidates(records, index, k=3), best(3))


def test_every_row_gets_ranked_candidates_in_service_response_format(index):
    responses = matching.match_companies(
        table("company_records", *RECORDS, *RECORDS), index, k=2
    )
    responses = responses.checkpoint()
    assert responses.count() == 2 * len(RECORDS)
    columns = ("record_id", "candidate_no", "duns", "confidence_code", "name_score")
    assert_rows(get_usable_candidates(responses), best(2) * 2, *columns)


def test_responses_are_shuffled_once_and_join_keys_are_numeric(
    spark, index, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(
            matching.match_companies(table("company_records", *RECORDS), index)
        )
    # One shuffle ranks the pairs; the other two join the input rows to their candidates.
    assert plan.count("Exchange hashpartitioning(inquiry_id") == 3
    assert re.search(r"Exchange hashpartitioning\(.*key_value#\d+L", plan)


def test_hash_collisions_do_not_create_pairs(index, monkeypatch):
    def with_colliding_key(df):
        return original_fn(df).selectExpr(
            "key_value % 2 AS key_value", "* EXCEPT (key_value)"
        )

    original_fn = blocking._with_numeric_key
    monkeypatch.setattr(blocking, "_with_numeric_key", with_colliding_key)
    pairs = blocking.generate_candidate_pairs(
        table("company_records", *RECORDS), index, "record_id"
    )
    columns = ("record_id", "duns", "by_name", "by_postcode", "by_city_name")
    assert_rows(pairs, [pair[:5] for pair in PAIRS], *columns)


@pytest.mark.parametrize("rows_per_salt", [joins.ROWS_PER_SALT, 2])
def test_one_response_per_row_with_duplicate_ids_and_nulls(
    spark, monkeypatch, rows_per_salt
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
    directory = table(
        "company_directory",
        {"duns": "a"},
        {"duns": "a", "name": "ACME"},
        {"duns": None, "country": "NL"},
    )
    edge_cases = [
        {"country": "NL"},
        dict.fromkeys(FIELD_VALUES),
        dict.fromkeys(FIELD_VALUES, ""),
    ]
    records = table(
        "company_records", *edge_cases, *[{"record_id": 7, "source_id": None}] * 9
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        index = blocking.index_directory(directory)
        assert_rows(
            matching.match_companies(records, index),
            [
                (1, 0, None),
                (2, 0, None),
                (3, 0, None),
                *[(7, 2, '["ACME","Acme Ltd"]')] * 9,
            ],
            "record_id",
            "candidate_count",
            "get_json_object(to_json(response), '$.matchCandidates[*].organization.primaryName')",
        )
        assert matching.match_companies(table("company_records"), index).isEmpty()


def test_block_size_limit_is_inclusive(spark):
    directory = table(
        "company_directory", {"duns": "a"}, {"duns": "b", "postal_code": None}
    )
    records = table("company_records", {})
    block_sizes = blocking.compute_block_sizes(
        records.union(records), directory, max_block=2
    )
    assert_rows(
        block_sizes,
        [
            ("GB", "name", "ACME", 2, 1, 2, False),
            ("GB", "city_name", "LEEDS|ACME", 2, 1, 2, False),
        ],
    )
    pairs = blocking.generate_candidate_pairs(
        records, blocking.index_directory(directory, 1), "record_id"
    )
    assert values(pairs, "duns", "by_name", "by_postcode") == [("a", False, True)]


def test_unresolved_records_include_reason(spark):
    directory = table(
        "company_directory",
        {"duns": "a"},
        {"duns": "b", "streetaddress": "9 Mill Lane"},
    )
    records = table(
        "company_records",
        {},
        {"country": "-"},
        {"country": "NL"},
        {"name": "Somebody Else"},
        {"streetaddress": None},
    )
    assert_rows(
        matching.find_unresolved_records(
            records, blocking.index_directory(directory)
        ).drop("source_id"),
        [
            (2, "no_country", None, 0),
            (3, "no_candidate", None, 0),
            (4, "low_confidence", 3, 1),
            (5, "ambiguous", 7, 2),
        ],
    )
