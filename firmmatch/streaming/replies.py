"""Streaming jobs for match responses."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from firmmatch.jobs.results import parsed_once
from firmmatch.operators import reports
from firmmatch.operators.accounts import MATCH_COLUMNS, account_matches
from firmmatch.operators.blocks import append_data, company_data
from firmmatch.operators.keyed import latest
from firmmatch.operators.replies import (
    FAILED_CONDITION,
    parse_match_responses,
    get_unusable_responses,
)
from firmmatch.operators.results import (
    MINIMUM_CONFIDENCE,
    adv_match_and_cleanse,
    classify_response_outcomes,
)
from firmmatch.sources.bucketed import BucketedTable
from firmmatch.sources.output import Output
from firmmatch.sources.scratch import cached
from firmmatch.sources.versioned import MergedTable
from firmmatch.streaming.runner import run_stream, run_deduplicated_stream
from firmmatch.streaming.sides import StaticJoinTable
from firmmatch.validation import (
    require_block_ids,
    require_company_inputs,
    require_confidence,
)


def grade_replies(
    responses: DataFrame,
    output: Output,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    run_date: date | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Append graded candidates to ``results`` and unusable responses to ``quarantine``."""
    require_confidence(minimum_confidence)
    require_company_inputs(responses)
    output.require_same(minimum_confidence=minimum_confidence)
    results = output.table("results")
    quarantine = output.table("quarantine")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with parsed_once(batch_df) as parsed_df:
            quarantine.append(get_unusable_responses(parsed_df), label)
            results.append(
                adv_match_and_cleanse(parsed_df, minimum_confidence, run_date), label
            )

    run_stream(responses, output, process_batch, every)
    return results.read()


def enrich_matches(
    responses: DataFrame,
    blocks: DataFrame,
    output: Output,
    block_ids: Sequence[str],
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    run_date: date | None = None,
    every: timedelta | None = None,
    version: str | None = None,
) -> DataFrame:
    """Enrich each accepted response with the current data blocks and append it to ``enriched``.

    Blocks are not re-aggregated if ``version`` is unchanged since the last run.
    """
    require_block_ids(block_ids)
    outcomes_df = classify_response_outcomes(
        parse_match_responses(responses), minimum_confidence
    )
    accepted_df = outcomes_df.where("accepted").selectExpr(
        "response_id", "source_id", "duns"
    )
    output.require_same(
        minimum_confidence=minimum_confidence, block_ids=sorted(set(block_ids))
    )
    table = BucketedTable(output, "company_data", "duns")
    companies = StaticJoinTable(
        table, blocks, version, partial(company_data, block_ids=block_ids)
    )
    enriched = output.table("enriched")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            batch_df.count()
            enriched.append(
                append_data(batch_df, companies.narrowed_to(batch_df), run_date), label
            )

    run_stream(accepted_df, output, process_batch, every)
    return enriched.read()


def track_current_matches(
    responses: DataFrame,
    output: Output,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    every: timedelta | None = None,
) -> DataFrame:
    """Upsert each account's latest accepted match into ``current_matches``."""
    matches_df = account_matches(
        parse_match_responses(responses), minimum_confidence=minimum_confidence
    )
    state_df = matches_df.selectExpr(
        "*",
        "matched_at AS first_matched_at",
        "duns AS smallest_duns",
        "duns AS greatest_duns",
    )
    output.require_same(minimum_confidence=minimum_confidence)
    run_stream(state_df, output, _open_current_matches(output).merge, every)
    return read_current_matches(output)


def read_current_matches(output: Output) -> DataFrame:
    """Return each account's latest match, first match time and switch flag as of the last batch.

    An account has switched companies if its minimum and maximum company ids differ. This keeps the
    state per account constant in size, regardless of the number of responses and companies.
    """
    state_df = _open_current_matches(output).read()
    return state_df.selectExpr(
        *MATCH_COLUMNS,
        "first_matched_at",
        "smallest_duns != greatest_duns AS ever_switched"
    )


def track_hourly_rates(
    responses: DataFrame,
    output: Output,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    every: timedelta | None = None,
) -> DataFrame:
    """Aggregate response outcomes by UTC hour into ``hourly_totals``."""
    outcomes_df = classify_response_outcomes(
        parse_match_responses(responses), minimum_confidence
    ).selectExpr("response_id", "requested_at", "outcome", "confidence_code")
    output.require_same(minimum_confidence=minimum_confidence)
    table = _open_hourly_totals(output)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        table.merge(reports.hourly_totals(batch_df), label)

    run_deduplicated_stream(outcomes_df, "response_id", output, process_batch, every)
    return read_hourly_rates(output)


def read_hourly_rates(output: Output) -> DataFrame:
    """Return the outcomes and mean confidence per hour as of the last batch."""
    return reports.compute_hourly_rates(_open_hourly_totals(output).read())


def detect_error_bursts(
    responses: DataFrame,
    output: Output,
    gap: timedelta,
    minimum_failures: int,
    every: timedelta | None = None,
) -> DataFrame:
    """Sessionize failed responses less than ``gap`` apart and write the result to ``bursts``.

    A late failure can merge two bursts, so bursts are recomputed after each batch from
    ``failure_spans``, which has at most one row per tumbling window of length ``gap``.
    """
    failures_df = (
        parse_match_responses(responses)
        .where(FAILED_CONDITION)
        .selectExpr("response_id", "requested_at")
    )
    output.require_same(
        gap_seconds=gap.total_seconds(), minimum_failures=minimum_failures
    )
    spans_table = output.merged("failure_spans", ["period"], reports.add_failure_spans)
    bursts_table = output.table("bursts")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        spans_table.merge(reports.failure_spans(batch_df, gap), label)
        bursts_table.replace(
            reports.error_bursts(spans_table.read(), gap, minimum_failures), label
        )

    run_deduplicated_stream(failures_df, "response_id", output, process_batch, every)
    return bursts_table.read()


def _open_current_matches(output: Output) -> MergedTable:
    combine = partial(
        latest,
        keys=["source_id"],
        order=["matched_at", "response_id"],
        first_matched_at="min(first_matched_at)",
        smallest_duns="min(smallest_duns)",
        greatest_duns="max(greatest_duns)",
    )
    return output.merged("current_matches", ["source_id"], combine)


def _open_hourly_totals(output: Output) -> MergedTable:
    return output.merged("hourly_totals", ["hour_start"], reports.add_hourly_totals)
