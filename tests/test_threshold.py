import random

import pytest

from firmmatch.operators import joins, threshold
from firmmatch.operators.matching import join_candidates_to_records
from firmmatch.operators.threshold import find_top_candidates
from firmmatch.session import temporary_settings
from tests import brute_force
from tests.crowds import company, corrupt_company
from tests.rows import assert_rows, table, values

ENTRIES = [
    {"duns": str(n), **corrupt_company(company(n % 130), n % 150)} for n in range(170)
]
RECORDS = [{"record_id": n, **corrupt_company(company(n), -n)} for n in range(80, 170)]
# Add a record with only the chain's name and country, so all branches tie.
RECORDS += [
    dict.fromkeys(company(0)) | {"record_id": 0, "name": "Acme Coffee", "country": "GB"}
]


def is_within_edit_threshold(left: str, right: str) -> bool:
    return 10 * brute_force.edit_distance(left, right) <= 3 * max(len(left), len(right))


@pytest.mark.parametrize("k, minimum_confidence", [(1, 5), (3, 1)])
def test_top_candidates_match_brute_force_search(spark, k, minimum_confidence):
    pairs = brute_force.score_pairs(RECORDS, ENTRIES, max_block=len(ENTRIES))
    records_df = table("company_records", *RECORDS)
    directory_df = table("company_directory", *ENTRIES)
    candidates_df, scored_count = find_top_candidates(
        records_df, directory_df, k, minimum_confidence, crowded_entries=2
    )
    expected = brute_force.select_top_k_pairs(pairs, k, minimum_confidence)
    assert_rows(join_candidates_to_records(records_df, candidates_df), expected)
    assert minimum_confidence < 5 or scored_count < len(pairs) / 3


def test_branches_tied_on_common_field_are_not_all_scored(spark):
    branches = (
        {"duns": f"{n:03}", **company(3 * n + 1), "state": "North"} for n in range(100)
    )
    base_record = dict.fromkeys(company(0)) | {"name": "Acme Coffee", "country": "GB"}
    records = (
        base_record | {"state": "North", "city": f"Xyzzy {n}"} for n in range(40)
    )
    candidates_df, scored_count = find_top_candidates(
        table("company_records", *records), table("company_directory", *branches)
    )
    assert_rows(candidates_df, [("000", 6)] * 40, "duns", "confidence_code")
    assert scored_count == 40


def test_inquiry_resolved_by_exact_name_is_not_rematerialized(spark, stored_rows):
    records = (
        company(0) | {"streetaddress": None, "state": f"Shire {n}"} for n in range(40)
    )
    directory_entry = company(0) | {"state": "Shire 10"}
    candidates_df, _ = find_top_candidates(
        table("company_records", *records), table("company_directory", directory_entry)
    )
    assert_rows(candidates_df, [(8,)] * 40, "confidence_code")
    # The original inquiries are materialized once, and their top pairs after each pass.
    assert stored_rows.count(40) == 3


@pytest.mark.parametrize("k, minimum_confidence", [(1, 5), (3, 1)])
def test_tile_prefilter_preserves_top_candidates(
    spark, monkeypatch, k, minimum_confidence
):
    for setting, size in {
        "_MIN_TILE_ROWS": 1,
        "_SIEVED_PAIRS": 25,
        "_BATCH_PAIRS": 5,
    }.items():
        monkeypatch.setattr(joins, setting, size)
    pairs = brute_force.score_pairs(RECORDS, ENTRIES, max_block=len(ENTRIES))
    records_df = table("company_records", *RECORDS)
    directory_df = table("company_directory", *ENTRIES)
    with temporary_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        candidates_df, _ = find_top_candidates(
            records_df, directory_df, k, minimum_confidence, crowded_entries=2
        )
    expected = brute_force.select_top_k_pairs(pairs, k, minimum_confidence)
    assert_rows(join_candidates_to_records(records_df, candidates_df), expected)


def test_top_k_per_batch_keeps_only_best_distinct_pairs(spark):
    scored_df = spark.range(0, 6000, 1, 1).selectExpr(
        "id div 2000 AS inquiry_id",
        "lpad(id % 1000, 3, '0') AS duns",
        "if(id % 1000 < 500, 7, 8) AS confidence_code",
        "if(id % 1000 = 999, 90D, 80D) AS name_score",
    )
    expected = [(n, duns) for n in range(3) for duns in ("999", "500")]
    assert_rows(
        threshold._top_k_per_batch(scored_df, 2), expected, "inquiry_id", "duns"
    )
