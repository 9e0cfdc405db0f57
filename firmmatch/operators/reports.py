"""Reports on stored responses. Duplicate responses are counted once in every report.

Responses are projected to the required columns before any shuffle. Window functions run only over
aggregates, whose size is bounded by the date range or the number of distinct codes.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from firmmatch.functions import instants, text
from firmmatch.operators.grading import decode_data_profile, decode_match_grade
from firmmatch.operators.inputs import with_inquiry_id
from firmmatch.operators.keyed import aggregate, with_null_row
from firmmatch.operators.replies import with_first_candidate
from firmmatch.operators.results import (
    MINIMUM_CONFIDENCE,
    accept_matches,
    select_graded_candidates,
)
from firmmatch.schemas import GRADE_COMPONENTS, PROFILE_COMPONENTS

_OUTCOME_COUNTS = {
    "replies": "count(1)",
    **{
        outcome: f"count_if(outcome = '{outcome}')"
        for outcome in ("accepted", "rejected", "unmatched", "failed")
    },
}


def compute_match_rates(outcomes: DataFrame) -> DataFrame:
    """Roll up ``results.classify_response_outcomes`` by UTC month and country, month, and total."""
    responses = outcomes.selectExpr(
        "response_id",
        f"{instants.utc_month('requested_at')} AS month_start",
        f"{text.clean_text('country')} AS country",
        "outcome",
    ).distinct()
    country_counts = aggregate(responses, ["month_start", "country"], **_OUTCOME_COUNTS)
    totals = (
        with_null_row(country_counts)
        .rollup("month_start", "country")
        .agg(
            expr(
                "elt(bit_count(grouping_id()) + 1, 'country', 'month', 'total') AS grain"
            ),
            *(
                expr(f"coalesce(sum({column}), 0) AS {column}")
                for column in _OUTCOME_COUNTS
            ),
        )
    )
    return totals.where("replies > 0 OR grain = 'total'").selectExpr(
        "grain",
        "month_start",
        "country",
        *_OUTCOME_COUNTS,
        "try_divide(accepted, replies) AS acceptance_rate",
    )


def compute_daily_trend(outcomes: DataFrame) -> DataFrame:
    """Compute the rolling 7-day acceptance rate and newly matched account count per UTC day."""
    responses = outcomes.selectExpr(
        "response_id",
        "source_id",
        f"{instants.utc_day('requested_at')} AS request_date",
        "accepted",
    ).distinct()
    account_days = aggregate(
        responses,
        ["source_id", "request_date"],
        replies="count(1)",
        accepted="count_if(accepted)",
    ).selectExpr(
        "*",
        "min(if(accepted > 0, request_date, NULL)) OVER (PARTITION BY source_id) AS first_date",
    )
    daily_totals = aggregate(
        account_days,
        ["request_date"],
        replies="sum(replies)",
        accepted="sum(accepted)",
        new_accounts="count(source_id) FILTER (WHERE request_date = first_date)",
    )
    window_7d = "OVER (ORDER BY request_date RANGE 6 PRECEDING)"
    return daily_totals.selectExpr(
        "request_date",
        "replies",
        "accepted",
        f"sum(accepted) {window_7d} / sum(replies) {window_7d} AS rate_7d",
        "new_accounts",
        "sum(new_accounts) OVER (ORDER BY request_date) AS matched_accounts",
    )


def hourly_totals(outcomes: DataFrame) -> DataFrame:
    """Compute outcome counts and the confidence sum per UTC hour.

    Expects deduplicated responses. Use ``add_hourly_totals`` to merge partial results.
    """
    hour_expr = (
        f"{instants.floor_timestamp('requested_at', timedelta(hours=1))} AS hour_start"
    )
    return aggregate(
        outcomes, [hour_expr], **_OUTCOME_COUNTS, confidence_sum="sum(confidence_code)"
    )


def add_hourly_totals(totals: DataFrame) -> DataFrame:
    """Merge partial hourly totals computed from disjoint sets of responses."""
    sum_exprs = {
        column: f"sum({column})" for column in (*_OUTCOME_COUNTS, "confidence_sum")
    }
    return aggregate(totals, ["hour_start"], **sum_exprs)


def compute_hourly_rates(totals: DataFrame) -> DataFrame:
    """Return the hourly totals with the mean confidence of the first candidates."""
    return totals.selectExpr(
        "hour_start",
        *_OUTCOME_COUNTS,
        "try_divide(confidence_sum, accepted + rejected) AS mean_confidence",
    )


def failure_spans(failures: DataFrame, gap: timedelta) -> DataFrame:
    """Compute the time range and count of deduplicated failures per tumbling window of ``gap``.

    Failures in the same window are less than ``gap`` apart, so they belong to the same burst. The
    output has at most one row per window, regardless of the number of failures.
    """
    return aggregate(
        failures,
        [f"{instants.floor_timestamp('requested_at', gap)} AS period"],
        first_at="min(requested_at)",
        last_at="max(requested_at)",
        failures="count(1)",
    )


def add_failure_spans(spans: DataFrame, by: str = "period") -> DataFrame:
    """Merge failure spans, grouping on the ``by`` column."""
    return aggregate(
        spans,
        [by],
        first_at="min(first_at)",
        last_at="max(last_at)",
        failures="sum(failures)",
    )


def error_bursts(spans: DataFrame, gap: timedelta, minimum_failures: int) -> DataFrame:
    """Sessionize ``failure_spans`` by ``gap`` and keep bursts of at least ``minimum_failures``."""
    gap_expr = instants.micros_between(
        "lag(last_at) OVER (ORDER BY first_at)", "first_at"
    )
    sessionized = spans.selectExpr(
        "*", f"{gap_expr} >= {instants.to_micros(gap)} AS opens"
    ).selectExpr("*", "count_if(opens) OVER (ORDER BY first_at) AS burst")
    bursts = add_failure_spans(sessionized, by="burst")
    return bursts.where(col("failures") >= minimum_failures).drop("burst")


def find_repeated_inquiries(responses: DataFrame) -> DataFrame:
    """Find inquiries that were sent more than once and count their distinct top matches."""
    calls = with_inquiry_id(with_first_candidate(responses)).selectExpr(
        "response_id",
        "inquiry_id",
        "name",
        "country",
        "source_id",
        "duns",
        "requested_at",
    )
    inquiries = aggregate(
        calls.distinct(),
        ["inquiry_id", "name", "country"],
        first_response_id="min(response_id)",
        calls="count(1)",
        accounts="count(DISTINCT source_id)",
        answers="count(DISTINCT duns)",
        first_at="min(requested_at)",
        last_at="max(requested_at)",
    )
    return inquiries.where("calls > 1").selectExpr(
        "first_response_id", "* EXCEPT (inquiry_id, first_response_id)"
    )


def build_grade_confidence_matrix(responses: DataFrame) -> DataFrame:
    """Aggregate candidates, companies and mean name score by custom grade and confidence code."""
    cells = aggregate(
        select_graded_candidates(
            responses, "grade", "confidence_code", "duns", "name_score"
        ),
        ["grade", "confidence_code"],
        candidates="count(1)",
        companies="count(DISTINCT duns)",
        mean_name_score="avg(name_score)",
    )
    return cells.selectExpr(
        "* EXCEPT (mean_name_score)",
        "candidates / sum(candidates) OVER (PARTITION BY grade) AS share_of_grade",
        "mean_name_score",
    )


def profile_component_codes(
    responses: DataFrame, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """Compute code frequencies for each of the 25 components, overall and for accepted matches."""
    candidates = select_graded_candidates(
        responses, "match_grade", "data_profile", "confidence_code"
    )
    with_acceptance = accept_matches(candidates, minimum_confidence)
    codes = decode_data_profile(decode_match_grade(with_acceptance)).unpivot(
        "accepted", [*GRADE_COMPONENTS, *PROFILE_COMPONENTS], "component", "code"
    )
    return aggregate(
        codes,
        ["component", "code"],
        candidates="count(1)",
        accepted="count_if(accepted)",
    ).selectExpr(
        "*", "candidates / sum(candidates) OVER (PARTITION BY component) AS share"
    )
