"""Operators for data blocks: JSON payloads fetched per company, stored with full version history.

A block's *current* payload is its latest non-null one. A null payload indicates a failed fetch.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    map_from_arrays,
    max_by,
    struct,
    try_element_at,
    when,
)

from firmmatch.functions import instants, variants
from firmmatch.operators.documents import parse_json_object
from firmmatch.operators.joins import lookup
from firmmatch.operators.keyed import aggregate, latest
from firmmatch.operators.results import with_update_date
from firmmatch.operators.timelines import as_of_join, with_previous
from firmmatch.validation import require_block_ids, require_string_columns

COMPANY_INFO = "companyinfo_L2_v1"
FINANCIALS = "financials_L1_v1"
HIERARCHY = "hierarchy_L1_v1"
FILINGS = "filings_L1_v1"

# Maps each block's payload keys to the SQL expressions for their profile columns.
_PROFILE_EXPRESSIONS = {
    COMPANY_INFO: {
        "industryCode": f"{variants.text_value('doc.industryCode')} AS industry_code",
        "employees": f"{variants.integer_value('doc.employees', 'bigint')} AS employees",
        "startYear": f"{variants.integer_value('doc.startYear', 'int')} AS start_year",
    },
    FINANCIALS: {
        "revenueUsd": f"{variants.integer_value('doc.revenueUsd', 'bigint')} AS revenue_usd",
        "riskClass": f"{variants.integer_value('doc.riskClass', 'int')} AS risk_class",
    },
    HIERARCHY: {
        "parentDuns": f"{variants.text_value('doc.parentDuns')} AS parent_duns"
    },
    FILINGS: {"filings": f"{variants.array_length('doc.filings')} AS filing_count"},
}

# Maps each payload key tracked for changes to the block it belongs to.
_TRACKED_FIELDS = {
    "employees": COMPANY_INFO,
    "revenueUsd": FINANCIALS,
    "riskClass": FINANCIALS,
    "parentDuns": HIERARCHY,
}


def current_blocks(blocks: DataFrame) -> DataFrame:
    """Return the current version of each block for each company."""
    successful_fetches = blocks.where("payload IS NOT NULL").selectExpr(
        "duns", "block_id", "payload", "fetch_id", "fetched_at"
    )
    return latest(successful_fetches, ["duns", "block_id"], ["fetched_at", "fetch_id"])


def company_data(blocks: DataFrame, block_ids: Sequence[str]) -> DataFrame:
    """Build an ``append_data`` map of block ID to current payload for each company.

    Companies with none of the requested blocks are omitted.
    """
    require_block_ids(block_ids)
    unique_ids = list(dict.fromkeys(block_ids))
    payloads = map_from_arrays(
        lit(unique_ids), array(*map(_latest_payload_agg, unique_ids))
    )
    return (
        blocks.where("payload IS NOT NULL")
        .where(col("block_id").isin(unique_ids))
        .groupBy("duns")
        .agg(payloads.alias("payloads"))
        .selectExpr(
            "duns",
            "map_filter(payloads, (id, text) -> text IS NOT NULL) AS append_data",
        )
    )


def get_current_versions(blocks: DataFrame, block_ids: Sequence[str]) -> DataFrame:
    """Return each company's current block versions, one ``version_<n>`` column per block ID.

    Versions are (fetched_at, fetch_id, payload) structs. They sort by fetch time, so the greater of
    two versions from different fetches is the current one.
    """
    version = struct("fetched_at", "fetch_id", "payload")
    latest_version_aggs = (
        F.max(when(col("block_id") == block_id, version)).alias(f"version_{index}")
        for index, block_id in enumerate(block_ids)
    )
    requested_blocks = blocks.where("payload IS NOT NULL").where(
        col("block_id").isin(list(block_ids))
    )
    return requested_blocks.groupBy("duns").agg(*latest_version_aggs)


def append_data(
    matches: DataFrame,
    data: DataFrame,
    run_date: date | None = None,
    join: Callable = lookup,
) -> DataFrame:
    """Left join ``company_data`` output to the matches on ``duns`` and add ``update_date``.

    All rows are preserved, including duplicates, rejected matches and rows with no ID.
    """
    require_string_columns(matches, ["duns"])
    enriched = with_update_date(join(matches, data, ["duns"]), run_date)
    passthrough_columns = [
        column for column in matches.columns if column != "update_date"
    ]
    return enriched.select("update_date", *passthrough_columns, "append_data")


def expand_payload_columns(enriched: DataFrame, block_ids: Sequence[str]) -> DataFrame:
    """Replace ``append_data`` with one column per block.

    Each column is named after the block ID's prefix, or the full ID if the prefix is not unique.
    """
    unique_ids = list(dict.fromkeys(block_ids))
    prefixes = [block_id.partition("_")[0] for block_id in unique_ids]
    columns = {
        prefix if prefixes.count(prefix) == 1 else block_id: try_element_at(
            "append_data", lit(block_id)
        )
        for block_id, prefix in zip(unique_ids, prefixes)
    }
    return enriched.withColumns(columns).drop("append_data")


def append_data_as_of(
    matches: DataFrame, blocks: DataFrame, block_id: str
) -> DataFrame:
    """Join each (response_id, duns, requested_at) to the block version as of ``requested_at``."""
    versions = blocks.where("payload IS NOT NULL").where(col("block_id") == block_id)
    joined = as_of_join(
        matches.selectExpr("response_id", "duns", "requested_at").distinct(),
        versions.selectExpr("duns", "fetch_id", "fetched_at", "payload").distinct(),
        ["duns"],
        asked=("requested_at", "response_id"),
        valid_from=("fetched_at", "fetch_id"),
    )
    return joined.selectExpr(
        "response_id", "duns", "requested_at", "fetch_id", "fetched_at", "payload"
    )


def build_company_profiles(
    blocks: DataFrame, block_ids: Sequence[str] = tuple(_PROFILE_EXPRESSIONS)
) -> DataFrame:
    """Build one typed profile row for each company that has any current payload.

    Columns come from ``block_ids``, which defaults to all four blocks. A value is null if it has
    the wrong type or its payload is missing or malformed.
    """
    payloads = [_latest_payload_agg(block_id).alias(block_id) for block_id in block_ids]
    profiles = blocks.where("payload IS NOT NULL").groupBy("duns").agg(*payloads)
    for block_id in block_ids:
        fields = _PROFILE_EXPRESSIONS[block_id]
        parsed = parse_json_object(
            profiles, block_id, dict.fromkeys(fields, "variant"), "doc"
        )
        profiles = parsed.selectExpr(f"* EXCEPT ({block_id}, doc)", *fields.values())
    return profiles


def detect_field_changes(blocks: DataFrame) -> DataFrame:
    """Return changes to tracked fields between consecutive parseable versions of a block."""
    tracked_blocks = blocks.where(
        col("block_id").isin(sorted(set(_TRACKED_FIELDS.values())))
    )
    versions = (
        parse_json_object(
            tracked_blocks, "payload", dict.fromkeys(_TRACKED_FIELDS, "string"), "doc"
        )
        .where("doc IS NOT NULL")
        .selectExpr("duns", "block_id", "fetched_at", "fetch_id", "doc")
        .distinct()
    )
    stack_args = ", ".join(
        f"'{block_id}', '{key}', previous.{key}, doc.{key}"
        for key, block_id in _TRACKED_FIELDS.items()
    )
    return (
        with_previous(versions, ["duns", "block_id"], ["fetched_at", "fetch_id"], "doc")
        .where("previous IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(_TRACKED_FIELDS)}, {stack_args}) AS (home, field_name, old_value, new_value)",
        )
        .where("home = block_id AND old_value IS DISTINCT FROM new_value")
        .selectExpr(
            "fetch_id", "field_name", "duns", "fetched_at", "old_value", "new_value"
        )
    )


def find_blocks_to_refresh(
    watchlists: DataFrame, members: DataFrame, blocks: DataFrame, expires_before: date
) -> DataFrame:
    """Find the blocks requested for watchlist members that are 'missing' or 'expired'."""
    keys = ["duns", "block_id"]
    watchlist_blocks = watchlists.selectExpr(
        "reg_id", "explode(array_distinct(array_compact(block_ids))) AS block_id"
    )
    member_blocks = lookup(members.distinct(), watchlist_blocks, ["reg_id"], "inner")
    requested_blocks = aggregate(member_blocks, keys, wanted_by="count(1)")
    latest_fetches = aggregate(
        blocks.where("payload IS NOT NULL"), keys, last_fetched_at="max(fetched_at)"
    )
    classified = requested_blocks.join(latest_fetches, keys, "left").selectExpr(
        *keys,
        f"""CASE WHEN last_fetched_at IS NULL THEN 'missing'
                 WHEN last_fetched_at < {instants.utc_day_start(expires_before)} THEN 'expired'
            END AS reason""",
        "last_fetched_at",
        "wanted_by",
    )
    return classified.where("reason IS NOT NULL")


def summarize_portfolio_by_industry(
    companies: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Aggregate (duns, accounts) rows by industry and risk class, counting each company once."""
    profiles = build_company_profiles(blocks, [COMPANY_INFO, FINANCIALS])
    return aggregate(
        companies.join(profiles, "duns", "left"),
        ["industry_code", "risk_class"],
        companies="count(1)",
        accounts="sum(accounts)",
        employees="sum(employees)",
        revenue_usd="sum(revenue_usd)",
    )


def _latest_payload_agg(block_id: str) -> Column:
    """Build an aggregate that selects a block's latest payload from a company's successful fetches.

    Rows for other blocks get a null sort key, so ``max_by`` ignores them.
    """
    sort_key = when(expr("block_id") == block_id, expr("struct(fetched_at, fetch_id)"))
    return max_by("payload", sort_key)
