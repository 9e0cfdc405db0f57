"""Streaming jobs for submitted company records."""

from datetime import timedelta
from functools import cache

from pyspark.sql import DataFrame

from firmmatch.operators.blocking import (
    MAX_BLOCK_SIZE,
    DirectoryIndex,
    index_directory,
    generate_blocking_keys,
)
from firmmatch.operators.inputs import (
    select_company_inputs,
    standardize,
    with_inquiry_id,
)
from firmmatch.operators.matching import with_best_entry
from firmmatch.operators.replies import FAILED_CONDITION, parse_match_responses
from firmmatch.operators.results import MINIMUM_CONFIDENCE, accept_matches
from firmmatch.schemas import INQUIRY_FIELDS
from firmmatch.sources.bucketed import BucketedTable
from firmmatch.sources.output import Output
from firmmatch.streaming.runner import run_distinct_stream, run_deduplicated_stream
from firmmatch.streaming.sides import StaticJoinTable
from firmmatch.validation import require_confidence


def match_records(
    records: DataFrame,
    directory: DataFrame,
    output: Output,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    max_block: int = MAX_BLOCK_SIZE,
    every: timedelta | None = None,
    version: str | None = None,
) -> DataFrame:
    """Append each record's best match in the current directory to ``matches``, exactly once.

    The directory index is reused if ``version`` is unchanged since the last run.
    """
    require_confidence(minimum_confidence)
    inputs_df = select_company_inputs(records, "record_id")
    output.require_same(minimum_confidence=minimum_confidence, max_block=max_block)
    get_index = cache(lambda: index_directory(directory, max_block))

    def load_index_table(name: str) -> StaticJoinTable:
        table = BucketedTable(output, name, "key_value")
        return StaticJoinTable(
            table, directory, version, lambda _: getattr(get_index(), name)
        )

    postings = load_index_table("postings")
    hot_keys_df = load_index_table("crowded_keys").rows
    num_oversized_blocks = hot_keys_df.where(f"entries > {max_block}").count()
    matches_table = output.table("matches")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        postings_df = postings.narrowed_to(
            generate_blocking_keys(standardize(batch_df))
        )
        index = DirectoryIndex(
            directory, postings_df, hot_keys_df, max_block, num_oversized_blocks
        )
        best_matches_df = with_best_entry(batch_df, index)
        results_df = accept_matches(best_matches_df, minimum_confidence).selectExpr(
            "record_id",
            "source_id",
            "duns AS match_duns",
            "confidence_code",
            "accepted",
        )
        matches_table.append(results_df, label)

    run_deduplicated_stream(inputs_df, "record_id", output, process_batch, every)
    return matches_table.read()


def forward_new_inquiries(
    records: DataFrame,
    responses: DataFrame,
    output: Output,
    every: timedelta | None = None,
    version: str | None = None,
) -> DataFrame:
    """Append each inquiry not answered by a stored response to ``outgoing`` when first seen.

    Responses are not parsed again if ``version`` is unchanged since the last run.
    """
    table = BucketedTable(output, "answered", "inquiry_id")
    answered_table = StaticJoinTable(
        table, responses, version, _get_answered_inquiry_ids
    )
    outgoing_table = output.table("outgoing")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        inquiry_df = with_inquiry_id(batch_df)
        new_df = inquiry_df.join(
            answered_table.narrowed_to(inquiry_df), "inquiry_id", "left_anti"
        )
        outgoing_table.append(new_df.drop("inquiry_id"), label)

    run_distinct_stream(
        records.selectExpr(*INQUIRY_FIELDS), output, process_batch, every
    )
    return outgoing_table.read()


def _get_answered_inquiry_ids(responses: DataFrame) -> DataFrame:
    answered_df = with_inquiry_id(
        parse_match_responses(responses).where(f"NOT {FAILED_CONDITION}")
    )
    return answered_df.select("inquiry_id").distinct()
