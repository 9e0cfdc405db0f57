"""Pipelines for company data: directory entries, data blocks and corporate families."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from firmmatch.jobs.account_feed import write_account_changes
from firmmatch.jobs.company_store import CompanyStore
from firmmatch.jobs.corrections import extend_directory, merge_companies
from firmmatch.jobs.enrichment import write_enriched
from firmmatch.jobs.upserts import merge_data_blocks, merge_directory_updates
from firmmatch.operators import blocks, families
from firmmatch.operators.accounts import current_matches
from firmmatch.operators.directory import duplicate_clusters
from firmmatch.operators.results import (
    MINIMUM_CONFIDENCE,
    match_and_cleanse,
    classify_response_outcomes,
)
from firmmatch.plans.defaults import BLOCK_IDS, EXPIRY_DAYS, RUN_DATE
from firmmatch.plans.inputs import read_matched_companies, read_parsed_responses
from firmmatch.plans.matching import match_and_grade_companies
from firmmatch.sources.arrivals import DEFAULT_BATCHES, new_batches
from firmmatch.sources.output import Output
from firmmatch.sources.scratch import checkpointed, staged
from firmmatch.sources.tables import read_stored_table, read_table
from firmmatch.validation import require_block_ids


def append_data(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    block_ids: Sequence[str] = BLOCK_IDS,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Enrich every match result row with the current payloads of the requested blocks."""
    require_block_ids(block_ids)
    output = Output(spark, output_dir)
    ids = checkpointed(
        match_and_cleanse(read_parsed_responses(spark, input_dir)).select("match_duns")
    )
    write_enriched(ids, _blocks(spark, input_dir), output, block_ids, run_date)
    return blocks.expand_payload_columns(
        output.table("enriched").read().drop("match_duns"), block_ids
    )


def append_stored_data(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    block_ids: Sequence[str] = BLOCK_IDS,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return the same rows as ``append_data``, using a bucketed store that persists across runs.

    The store is located in ``store_dir``, which defaults to the output directory. Only unprocessed
    ``data_blocks`` files are read, and the join does not shuffle the payloads.
    """
    output = Output(spark, output_dir)
    store = CompanyStore(Output(spark, store_dir or output.folder))
    files_read = store.refresh(input_dir, block_ids)
    ids = staged(
        match_and_cleanse(read_parsed_responses(spark, input_dir)).selectExpr(
            "match_duns AS duns"
        )
    )
    enriched = output.table("enriched")
    row_count = enriched.replace(store.append_data(ids, block_ids, run_date))
    output.report(result_rows=row_count, block_files_read=files_read)
    return blocks.expand_payload_columns(enriched.read(), block_ids)


def account_data_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    block_ids: Sequence[str] = BLOCK_IDS,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """List accounts whose match or company data changed since the last run, with their payloads.

    The first run on ``output_dir`` lists every matched account. Payloads come from the
    ``append_stored_data`` store in ``store_dir``, which defaults to the output directory.
    """
    output = Output(spark, output_dir)
    store = CompanyStore(Output(spark, store_dir or output.folder))
    store.refresh(input_dir, block_ids)
    matches = current_matches(
        read_parsed_responses(spark, input_dir), minimum_confidence=minimum_confidence
    )
    write_account_changes(matches, store, output, block_ids, run_date)
    return blocks.expand_payload_columns(
        output.table("changes").read().drop("digest"), block_ids
    )


def enrich_result_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    result_table: str | None = None,
    block_ids: Sequence[str] = BLOCK_IDS,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Enrich a stored result table from any job with data blocks, without rematching.

    ``result_table`` is the path to a table, such as ``/data/graded/results``, or to plain Parquet.
    If omitted, ``match_and_grade_companies`` runs first to produce one.
    """
    require_block_ids(block_ids)
    output = Output(spark, output_dir)
    if result_table:
        results = read_stored_table(spark, result_table)
    else:
        results = match_and_grade_companies(spark, input_dir, run_date=run_date)
    write_enriched(results, _blocks(spark, input_dir), output, block_ids, run_date)
    enriched = output.table("enriched").read()
    passthrough_columns = [
        column for column in ("input_id", "accepted") if column in enriched.columns
    ]
    overview = enriched.select(
        "update_date", *passthrough_columns, "duns", "append_data"
    )
    return blocks.expand_payload_columns(overview, block_ids)


def append_data_as_of(
    spark: SparkSession,
    input_dir: str,
    block_id: str = blocks.FINANCIALS,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
) -> DataFrame:
    """Enrich each accepted match with the block version available at match time (as-of join)."""
    outcomes = classify_response_outcomes(
        read_parsed_responses(spark, input_dir), minimum_confidence
    )
    matches = outcomes.where("accepted AND duns IS NOT NULL")
    return blocks.append_data_as_of(matches, _blocks(spark, input_dir), block_id)


def data_block_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert fetched blocks in batches into the store of current data blocks."""
    output = Output(spark, output_dir)
    with new_batches(spark, input_dir, "data_blocks", output, batches) as block_batches:
        return merge_data_blocks(block_batches, output)


def company_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one typed row per company: industry, size, revenue, risk, parent and filings."""
    return blocks.build_company_profiles(_blocks(spark, input_dir))


def block_refresh_list(
    spark: SparkSession,
    input_dir: str,
    run_date: date = RUN_DATE,
    expiry_days: int = EXPIRY_DAYS,
) -> DataFrame:
    """List the missing or expired blocks that must be fetched for a watchlist."""
    return blocks.find_blocks_to_refresh(
        read_table(spark, input_dir, "watchlists"),
        read_table(spark, input_dir, "watchlist_members"),
        _blocks(spark, input_dir),
        expires_before=run_date - timedelta(days=expiry_days),
    )


def block_field_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report changes in a company's headcount, revenue, risk class or parent between fetches."""
    return blocks.detect_field_changes(_blocks(spark, input_dir))


def portfolio_by_industry(
    spark: SparkSession, input_dir: str, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """Summarize all companies matched to accounts by industry and risk class."""
    companies = read_matched_companies(spark, input_dir, minimum_confidence)
    return blocks.summarize_portfolio_by_industry(companies, _blocks(spark, input_dir))


def corporate_family_roots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Traverse parent links to find each company's ultimate parent."""
    return families.find_ultimate_parents(_read_parent_links(spark, input_dir))


def family_account_rollup(
    spark: SparkSession, input_dir: str, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """Count the accounts matched to each company or any of its direct or indirect subsidiaries."""
    companies = read_matched_companies(spark, input_dir, minimum_confidence)
    return families.roll_up_accounts(companies, _read_parent_links(spark, input_dir))


def directory_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge inserts, updates and deletes in batches into a stored copy of the directory."""
    output = Output(spark, output_dir)
    entries = read_table(spark, input_dir, "company_directory")
    with new_batches(spark, input_dir, "directory_updates", output, batches) as updates:
        return merge_directory_updates(entries, updates, output)


def extend_directory_from_replies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    from_empty: bool = False,
) -> DataFrame:
    """Add companies from stored responses to the directory so they can be matched locally.

    If ``from_empty`` is set, the existing directory is not read and the result contains only
    those companies.
    """
    output = Output(spark, output_dir)
    directory = (
        None if from_empty else read_table(spark, input_dir, "company_directory")
    )
    extend_directory(read_parsed_responses(spark, input_dir), output, directory)
    return output.table("company_directory").read()


def directory_duplicate_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find directory entries that describe the same company under different IDs."""
    return duplicate_clusters(read_table(spark, input_dir, "company_directory"))


def merge_duplicate_companies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
) -> DataFrame:
    """Merge duplicate directory entries; remap matches and watchlist members to surviving IDs."""
    responses = read_parsed_responses(spark, input_dir)
    return merge_companies(
        read_table(spark, input_dir, "company_directory"),
        current_matches(
            responses, "confidence_code", "grade", minimum_confidence=minimum_confidence
        ),
        read_table(spark, input_dir, "watchlist_members"),
        Output(spark, output_dir),
    )


def _blocks(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "data_blocks")


def _read_parent_links(spark: SparkSession, input_dir: str) -> DataFrame:
    return blocks.build_company_profiles(_blocks(spark, input_dir), [blocks.HIERARCHY])
