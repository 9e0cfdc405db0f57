"""Pipelines that read an input table as a stream, process all available data, and stop.

Reruns with the same ``output_dir`` read only new rows. They fail if the parameters have changed or
the input was overwritten rather than appended to. The static side of a stream-static join is also
persisted in the output, and is rebuilt only when its files have changed.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from firmmatch.operators.blocks import COMPANY_INFO, FINANCIALS, expand_payload_columns
from firmmatch.operators.results import MINIMUM_CONFIDENCE
from firmmatch.plans.defaults import RUN_DATE
from firmmatch.sources.arrivals import DEFAULT_BATCHES, read_stream
from firmmatch.sources.output import Output
from firmmatch.sources.tables import fingerprint_files, read_table
from firmmatch.streaming import records, replies, watchlists


def stream_adv_match_and_cleanse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    run_date: date = RUN_DATE,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Accept and grade responses as they arrive, appending to the result table."""
    output = Output(spark, output_dir)
    responses = read_stream(spark, input_dir, "match_responses", output, batches)
    return replies.grade_replies(responses, output, minimum_confidence, run_date)


def stream_append_data(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    block_ids: Sequence[str] = (COMPANY_INFO, FINANCIALS),
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    run_date: date = RUN_DATE,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Enrich accepted matches with stored company data as their responses arrive."""
    output = Output(spark, output_dir)
    blocks = read_table(spark, input_dir, "data_blocks")
    enriched = replies.enrich_matches(
        read_stream(spark, input_dir, "match_responses", output, batches),
        blocks,
        output,
        block_ids,
        minimum_confidence,
        run_date,
        version=fingerprint_files(blocks),
    )
    return expand_payload_columns(enriched, block_ids)


def stream_current_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the latest accepted match per account, handling out-of-order responses."""
    output = Output(spark, output_dir)
    responses = read_stream(spark, input_dir, "match_responses", output, batches)
    return replies.track_current_matches(responses, output, minimum_confidence)


def stream_hourly_match_rates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Monitor response volume, acceptance and failures per hour."""
    output = Output(spark, output_dir)
    responses = read_stream(spark, input_dir, "match_responses", output, batches)
    return replies.track_hourly_rates(responses, output, minimum_confidence)


def stream_error_bursts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    gap_minutes: int = 30,
    minimum_failures: int = 3,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Detect service outages from bursts of failed responses so the inquiries can be retried."""
    output = Output(spark, output_dir)
    responses = read_stream(spark, input_dir, "match_responses", output, batches)
    gap = timedelta(minutes=gap_minutes)
    return replies.detect_error_bursts(responses, output, gap, minimum_failures)


def stream_match_companies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Match incoming records against the directory, emitting each record's result once."""
    output = Output(spark, output_dir)
    company_records = read_stream(spark, input_dir, "company_records", output, batches)
    directory = read_table(spark, input_dir, "company_directory")
    version = fingerprint_files(directory)
    return records.match_records(
        company_records, directory, output, minimum_confidence, version=version
    )


def stream_new_inquiries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Deduplicate inquiries by name and address, and emit those with no stored response."""
    output = Output(spark, output_dir)
    company_records = read_stream(spark, input_dir, "company_records", output, batches)
    responses = read_table(spark, input_dir, "match_responses")
    version = fingerprint_files(responses)
    return records.forward_new_inquiries(
        company_records, responses, output, version=version
    )


def stream_watchlist_state(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain watchlist membership, handling out-of-order add and delete requests."""
    output = Output(spark, output_dir)
    requests = read_stream(spark, input_dir, "watchlist_requests", output, batches)
    members = read_table(spark, input_dir, "watchlist_members")
    return watchlists.track_members(requests, members, output)


def stream_watchlist_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Emit a watchlist alert when a directory update marks a member as deleted or inactive."""
    output = Output(spark, output_dir)
    updates = read_stream(spark, input_dir, "directory_updates", output, batches)
    members = read_table(spark, input_dir, "watchlist_members")
    return watchlists.raise_alerts(
        updates, members, output, version=fingerprint_files(members)
    )
