"""Watchlist operations on a (reg_id, duns) membership table, driven by add and delete requests.

IDs are opaque strings and are compared exactly. A request is valid unless either ID is blank.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from firmmatch.functions import text, variants
from firmmatch.operators.documents import parse_json_object
from firmmatch.operators.joins import lookup, splittable_join
from firmmatch.operators.keyed import aggregate
from firmmatch.validation import require_reg_id, require_string_columns

MEMBER_KEY = ("reg_id", "duns")

# Response codes returned by the service for add-member calls.
ADDED_CODE = "21113"
ALREADY_REGISTERED_CODE = "21012"

VALID_KEY_CONDITION = f"NOT ({text.is_blank('reg_id')} OR {text.is_blank('duns')})"


def build_requests(
    spark: SparkSession, reg_id: str, duns: str | Sequence[str], is_delete: bool = False
) -> DataFrame:
    """Build add or delete requests for one or more companies, numbered in input order."""
    require_reg_id(reg_id)
    ids = [duns] if isinstance(duns, str) else duns
    if not isinstance(ids, (list, tuple)) or any(
        not isinstance(value, str) for value in ids
    ):
        raise TypeError("company ids must be text: give one id or a list of ids")
    arrow_table = pa.table({"seq": range(1, len(ids) + 1), "duns": ids})
    return spark.createDataFrame(arrow_table, "seq bigint, duns string").select(
        "seq",
        lit(reg_id).alias("reg_id"),
        "duns",
        lit(is_delete).alias("is_delete"),
        current_timestamp().alias("requested_at"),
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Return requests with a non-blank watchlist ID and company ID."""
    require_string_columns(requests, MEMBER_KEY)
    return requests.where(VALID_KEY_CONDITION)


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return requests where either ID is null, empty or only spaces."""
    require_string_columns(requests, MEMBER_KEY)
    return requests.where(f"NOT ({VALID_KEY_CONDITION})")


def get_watchlist_members(members: DataFrame, reg_id: str) -> DataFrame:
    """Return the members of a watchlist, or no rows if the watchlist is unknown."""
    return members.where(col("reg_id") == reg_id).selectExpr(*MEMBER_KEY)


def watchlist_add(members: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the members after applying all valid add requests. The operation is idempotent."""
    keys_to_add = _get_valid_add_requests(requests).selectExpr(*MEMBER_KEY)
    return members.selectExpr(*MEMBER_KEY).union(keys_to_add).distinct()


def watchlist_delete(members: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the members remaining after applying all valid delete requests."""
    keys_to_delete = (
        valid_requests(requests).where("is_delete").selectExpr(*MEMBER_KEY).distinct()
    )
    return members.selectExpr(*MEMBER_KEY).join(
        keys_to_delete, [*MEMBER_KEY], "left_anti"
    )


def new_members(members: DataFrame, add_requests: DataFrame) -> DataFrame:
    """Return requested (reg_id, duns) keys that are not yet members, with their lowest ``seq``."""
    return aggregate(add_requests, MEMBER_KEY, seq="min(seq)").join(
        members, [*MEMBER_KEY], "left_anti"
    )


def classify_add_requests(members: DataFrame, requests: DataFrame) -> DataFrame:
    """Classify add requests as 'added', 'already_registered' or 'invalid', with the service code.

    Only the first request for a new member counts as 'added'. These requests are found by
    aggregating and joining back on ``seq``, so frequently requested keys cause no partition skew.
    """
    first_adds = new_members(members, _get_valid_add_requests(requests)).selectExpr(
        "seq", "true AS adds"
    )
    flagged = requests.where("NOT is_delete").join(first_adds, "seq", "left")
    return flagged.selectExpr(
        "seq",
        *MEMBER_KEY,
        f"""CASE WHEN adds THEN 'added' WHEN {VALID_KEY_CONDITION} THEN 'already_registered' ELSE 'invalid' END
            AS outcome""",
        f"""CASE WHEN adds THEN '{ADDED_CODE}' WHEN {VALID_KEY_CONDITION} THEN '{ALREADY_REGISTERED_CODE}' END
            AS code""",
    )


def add_summary(members: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count add outcomes per watchlist, along with its size before and after.

    The ``processed`` count excludes invalid requests.
    """
    counts = _count_outcomes(outcomes, "invalid")
    return counts.join(_sizes(members), "reg_id", "left").selectExpr(
        "* EXCEPT (size)",
        "added + already_registered AS processed",
        "coalesce(size, 0) AS members_before",
        "coalesce(size, 0) + added AS members_after",
    )


def delete_outcomes(members: DataFrame, requests: DataFrame) -> DataFrame:
    """Flag each delete request with ``was_member``: true if it is valid and matches a member."""
    existing_members = members.selectExpr(*MEMBER_KEY, "true AS present")
    return lookup(requests.where("is_delete"), existing_members, MEMBER_KEY).selectExpr(
        "seq", *MEMBER_KEY, f"present IS TRUE AND {VALID_KEY_CONDITION} AS was_member"
    )


def with_outcome(replies: DataFrame) -> DataFrame:
    """Add an ``outcome`` parsed from ``reply_json``: 'added', 'already_registered' or 'failed'."""
    parsed = parse_json_object(
        replies, "reply_json", {"error": "variant", "information": "variant"}, "_reply"
    )
    with_codes = parsed.selectExpr(
        "*",
        f"{variants.object_field('_reply.error', 'errorCode')} AS _error",
        f"{variants.object_field('_reply.information', 'code')} AS _information",
    )
    return with_codes.selectExpr(
        "* EXCEPT (_reply, _error, _information)",
        f"""CASE WHEN {variants.text_value('_error')} = '{ALREADY_REGISTERED_CODE}'
                 THEN 'already_registered'
                 WHEN {variants.text_value('_information')} = '{ADDED_CODE}' THEN 'added'
                 ELSE 'failed' END AS outcome""",
    )


def classify_add_calls(replies: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated add calls with their outcome and any ``extra_columns``."""
    return (
        with_outcome(replies)
        .selectExpr("call_id", *extra_columns, "outcome")
        .distinct()
    )


def summarize_responses(replies: DataFrame) -> DataFrame:
    """Count add call outcomes per watchlist. The ``processed`` count excludes failed calls."""
    return _count_outcomes(classify_add_calls(replies, "reg_id"), "failed").selectExpr(
        "* EXCEPT (failed)", "added + already_registered AS processed", "failed"
    )


def find_discrepancies(members: DataFrame, replies: DataFrame) -> DataFrame:
    """Reconcile members against add call responses and return the valid keys that disagree.

    ``finding`` is 'never_sent' for a member with no calls, 'failed' if every call for the key
    failed, and 'unrecorded' if a call succeeded but the key is missing from ``members``.
    """
    calls = classify_add_calls(valid_requests(replies), *MEMBER_KEY, "replied_at")
    valid_members = valid_requests(members).selectExpr(*MEMBER_KEY, "true AS listed")
    key_stats = aggregate(
        calls.unionByName(valid_members, allowMissingColumns=True),
        MEMBER_KEY,
        is_member="count(listed) > 0",
        calls="count(outcome)",
        successes="count_if(outcome != 'failed')",
        last="max(struct(replied_at, call_id))",
    )
    return key_stats.where("successes = 0 OR NOT is_member").selectExpr(
        *MEMBER_KEY,
        """CASE WHEN calls = 0 THEN 'never_sent'
                WHEN successes = 0 THEN 'failed'
                ELSE 'unrecorded' END AS finding""",
        "is_member",
        "calls",
        "last.call_id AS last_call_id",
        "last.replied_at AS last_replied_at",
    )


def build_sync_plan(members: DataFrame, companies: DataFrame, reg_id: str) -> DataFrame:
    """Return the adds and deletes needed to sync a watchlist to ``companies`` (duns, accounts)."""
    require_reg_id(reg_id)
    existing_members = (
        get_watchlist_members(members, reg_id)
        .selectExpr("duns", "true AS present")
        .distinct()
    )
    return (
        companies.join(existing_members, "duns", "full")
        .where("accounts IS NULL OR present IS NULL")
        .withColumn("reg_id", lit(reg_id))
        .selectExpr(
            *MEMBER_KEY,
            "accounts IS NULL AS is_delete",
            "coalesce(accounts, 0) AS accounts",
        )
    )


def compute_overlap(members: DataFrame) -> DataFrame:
    """Compute the shared company count and Jaccard similarity of overlapping watchlist pairs.

    Companies are pre-aggregated by the set of watchlists they belong to. There are few watchlists,
    so each set is small, and its pairs are generated once rather than once per company.
    """
    companies = aggregate(members, ["duns"], lists="sort_array(collect_set(reg_id))")
    combinations = aggregate(
        companies.where("size(lists) > 1"), ["lists"], companies="count(1)"
    )
    pairs = combinations.selectExpr(
        "*", "posexplode(lists) AS (place, reg_id_a)"
    ).selectExpr(
        "reg_id_a",
        "explode(slice(lists, place + 2, size(lists))) AS reg_id_b",
        "companies",
    )
    overlap = aggregate(pairs, ["reg_id_a", "reg_id_b"], shared="sum(companies)")
    for side in "ab":
        sizes = _sizes(members).selectExpr(
            f"reg_id AS reg_id_{side}", f"size AS members_{side}"
        )
        overlap = overlap.join(sizes, f"reg_id_{side}")
    return overlap.selectExpr(
        "reg_id_a",
        "reg_id_b",
        "members_a",
        "members_b",
        "shared",
        "shared / (members_a + members_b - shared) AS jaccard",
    )


def summarize_health(
    watchlists: DataFrame,
    members: DataFrame,
    directory: DataFrame,
    companies: DataFrame,
) -> DataFrame:
    """Count each watchlist's members by directory status.

    ``without_account`` counts the members missing from ``companies`` (duns, accounts).
    """
    company_info = directory.selectExpr("duns", "status", "true AS listed").join(
        companies, "duns", "full"
    )
    with_empty_lists = splittable_join(members, company_info, ["duns"]).unionByName(
        watchlists.select("reg_id"), allowMissingColumns=True
    )
    return aggregate(
        with_empty_lists,
        ["reg_id"],
        members="count(duns)",
        active="count_if(status = 'Active')",
        not_active="count_if(status != 'Active')",
        status_unknown="count_if(listed AND status IS NULL)",
        not_listed="count(duns) - count(listed)",
        without_account="count(duns) - count(accounts)",
    )


def _get_valid_add_requests(requests: DataFrame) -> DataFrame:
    return valid_requests(requests).where("NOT is_delete")


def _sizes(members: DataFrame) -> DataFrame:
    return aggregate(members, ["reg_id"], size="count(1)")


def _count_outcomes(outcomes: DataFrame, error_label: str) -> DataFrame:
    labels = ("added", "already_registered", error_label)
    count_exprs = {label: f"count_if(outcome = '{label}')" for label in labels}
    return aggregate(outcomes, ["reg_id"], **count_exprs)
