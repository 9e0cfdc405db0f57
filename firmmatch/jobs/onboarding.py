"""End-to-end onboarding pipeline for all accounts: match, accept, enrich and add to a watchlist."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from firmmatch.operators.blocking import index_directory
from firmmatch.operators.blocks import append_data, company_data
from firmmatch.operators.inputs import get_latest_records
from firmmatch.operators.matching import with_best_entry
from firmmatch.operators.results import MINIMUM_CONFIDENCE, accept_matches
from firmmatch.operators.watchlists import MEMBER_KEY, new_members
from firmmatch.schemas import INQUIRY_FIELDS, get_table_columns
from firmmatch.sources.output import Output
from firmmatch.sources.scratch import checkpointed
from firmmatch.sources.tables import content_label
from firmmatch.sources.versioned import make_label
from firmmatch.validation import (
    require_block_ids,
    require_columns,
    require_company_inputs,
    require_confidence,
    require_reg_id,
    require_string_columns,
)


def onboard(
    records: DataFrame,
    directory: DataFrame,
    blocks: DataFrame,
    members: DataFrame,
    output: Output,
    *,
    block_ids: Sequence[str],
    reg_id: str,
    run_date: date,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    identify: Callable[[DataFrame], object] = content_label,
) -> DataFrame:
    """Match each account's latest record, enrich it and add its company to a watchlist.

    Writes ``no_account``, ``matches``, ``enrichment``, ``new_members`` and ``watchlist_members``,
    and returns the enriched accounts with their ``outcome``. A run is identified by its inputs and
    parameters, including the run date, and skips any stage it has already committed to the output
    directory. Inputs are fingerprinted by content; for whole stored tables, pass the cheaper
    ``file_labels`` as ``identify``.
    """
    require_confidence(minimum_confidence)
    require_block_ids(block_ids)
    require_reg_id(reg_id)
    require_company_inputs(records)
    require_columns(records, ["record_id", "submitted_at"])
    require_columns(directory, ["duns", *INQUIRY_FIELDS])
    require_columns(blocks, get_table_columns("data_blocks"))
    require_string_columns(members, MEMBER_KEY)

    input_labels = map(identify, (records, directory, blocks, members))
    run_label = make_label(
        minimum_confidence, list(block_ids), reg_id, run_date, *input_labels
    )
    row_counts = {}

    def run_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        table = output.table(name)
        if not table.exists() or table.commits[-1].label != run_label:
            table.replace(build(), run_label)
        row_counts[name] = table.commits[-1].rows
        return table.read()

    run_stage("no_account", lambda: records.where("source_id IS NULL"))
    matches = run_stage(
        "matches", lambda: _get_accepted_matches(records, directory, minimum_confidence)
    )
    enriched = run_stage(
        "enrichment",
        lambda: append_data(matches, company_data(blocks, block_ids), run_date),
    )
    add_requests = (
        matches.where("duns IS NOT NULL")
        .withColumn("reg_id", lit(reg_id))
        .selectExpr(*MEMBER_KEY, "source_id AS seq")
    )
    added = run_stage("new_members", lambda: new_members(members, add_requests))
    run_stage(
        "watchlist_members",
        lambda: members.selectExpr(*MEMBER_KEY).union(added.drop("seq")),
    )
    output.report(**row_counts)

    added_flags = added.selectExpr("seq AS source_id", "true AS adds")
    return enriched.join(added_flags, "source_id", "left").selectExpr(
        "* EXCEPT (adds)",
        """CASE WHEN duns IS NULL THEN 'unmatched'
                WHEN adds THEN 'added'
                ELSE 'already_registered' END AS outcome""",
    )


def _get_accepted_matches(
    records: DataFrame, directory: DataFrame, minimum_confidence: int
) -> DataFrame:
    best_matches = with_best_entry(
        checkpointed(get_latest_records(records)), index_directory(directory)
    )
    return accept_matches(best_matches, minimum_confidence).selectExpr(
        "source_id",
        "record_id",
        "if(accepted, duns, NULL) AS duns",
        "if(accepted, confidence_code, NULL) AS confidence_code",
    )
