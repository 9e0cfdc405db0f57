"""Check query plan properties that affect cost at scale but are not visible in the results."""

import re

import pytest

from firmmatch.cli import get_commands
from firmmatch.operators.results import adv_match_and_cleanse
from firmmatch.operators.watchlists import get_watchlist_members
from firmmatch.plans.inputs import read_parsed_responses
from firmmatch.session import temporary_settings
from firmmatch.sources.tables import read_table
from tests.plans import get_final_plan

SLOW_NODES = re.compile("CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow")


def test_grading_stored_responses_parses_once_without_shuffle(spark, small_tables):
    plan = get_final_plan(
        adv_match_and_cleanse(read_parsed_responses(spark, small_tables)).where(
            "accepted"
        )
    )
    assert "Exchange" not in plan
    assert plan.count("from_json") == 1
    assert not SLOW_NODES.search(plan)


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_accounts",
        "threshold_sweep",
        "matcher_service_agreement",
        "family_account_rollup",
    ],
)
def test_responses_are_parsed_at_most_once_with_auto_broadcast_disabled(
    spark, small_tables, name
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(get_commands()[name](spark, small_tables))
    assert plan.count("from_json") <= 1
    assert not SLOW_NODES.search(plan)


def test_best_candidates_applies_window_group_limit_before_shuffle(spark, small_tables):
    plan = get_final_plan(get_commands()["best_candidates"](spark, small_tables))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert not SLOW_NODES.search(plan)


def test_frequent_inquiries_prunes_scan_to_name_column(spark, small_tables):
    plan = get_final_plan(
        get_commands()["approx_frequent_inquiries"](spark, small_tables)
    )
    assert "ReadSchema: struct<name:string>" in plan


def test_watchlist_export_pushes_down_filter(spark, small_tables):
    members_df = read_table(spark, small_tables, "watchlist_members")
    assert "EqualTo(reg_id,wl_x)" in get_final_plan(
        get_watchlist_members(members_df, "wl_x")
    )
