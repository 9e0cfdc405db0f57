"""Derive account matches, work queues and master data from stored replies.

A *match* is a reply that has status ok, belongs to an account, and whose first candidate is
accepted and has an ID. An account's *current match* is its latest one, with timestamp ties broken
by the highest response ID.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from firmmatch.functions import instants, text
from firmmatch.operators.grading import UNCLASSIFIED, grade_matches
from firmmatch.operators.graphs import connected_components
from firmmatch.operators.inputs import get_latest_records, with_inquiry_id
from firmmatch.operators.joins import lookup
from firmmatch.operators.keyed import aggregate, latest
from firmmatch.operators.replies import UNUSABLE_CONDITION, with_first_candidate
from firmmatch.operators.results import MINIMUM_CONFIDENCE, accept_matches
from firmmatch.operators.timelines import as_of_join, runs
from firmmatch.schemas import INPUT_COLUMNS, INQUIRY_FIELDS
from firmmatch.sources.scratch import checkpointed

MATCH_COLUMNS = ("source_id", "response_id", "matched_at", "duns")

# Input fields that a candidate can correct. The candidate's value is in ``match_<field>``.
CORRECTED_FIELDS = ("name", "streetaddress", "city", "postal_code", "country")


def account_matches(
    replies: DataFrame, *keep: str, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """Return ``MATCH_COLUMNS`` and the ``keep`` columns for every match.

    ``keep`` may name input columns, candidate columns or ``grade``.
    """
    candidates = accept_matches(with_first_candidate(replies), minimum_confidence)
    matches = candidates.where(
        "accepted AND source_id IS NOT NULL AND duns IS NOT NULL"
    )
    if "grade" in keep:
        matches = grade_matches(matches).withColumnRenamed("customMatchGrade", "grade")
    return matches.withColumnRenamed("requested_at", "matched_at").selectExpr(
        *MATCH_COLUMNS, *keep
    )


def latest_matches(matches: DataFrame) -> DataFrame:
    """Return the latest of the given matches for each account."""
    return latest(matches, ["source_id"], ["matched_at", "response_id"])


def current_matches(
    replies: DataFrame, *keep: str, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """Return each account's current match, ignoring any later failed or rejected replies."""
    return latest_matches(
        account_matches(replies, *keep, minimum_confidence=minimum_confidence)
    )


def matched_companies(current: DataFrame) -> DataFrame:
    """Count the ``accounts`` currently matched to each company."""
    return aggregate(current, ["duns"], accounts="count(1)")


def build_match_history(matches: DataFrame) -> DataFrame:
    """Build the validity periods during which each account was matched to the same company.

    Switching back to an earlier company starts a new period.
    """
    distinct_matches = matches.selectExpr(*MATCH_COLUMNS).distinct()
    return runs(
        distinct_matches, ["source_id"], ["matched_at", "response_id"], "duns"
    ).selectExpr(
        "source_id",
        "int(run_no) AS period_no",
        "duns",
        "valid_from",
        "valid_to",
        "run_rows AS replies",
    )


def build_rematch_queue(
    records: DataFrame, replies: DataFrame, expires_before: date
) -> DataFrame:
    """Return the latest record for each account that needs rematching, with the ``reason``."""
    requests = with_inquiry_id(replies.where("source_id IS NOT NULL")).selectExpr(
        "source_id",
        "response_id",
        "requested_at",
        "inquiry_id AS sent_inquiry",
        f"{UNUSABLE_CONDITION} OR error_code IS NOT NULL AS failed",
    )
    latest_requests = latest(requests, ["source_id"], ["requested_at", "response_id"])
    joined = with_inquiry_id(get_latest_records(records)).join(
        latest_requests, "source_id", "left"
    )
    return joined.selectExpr(
        *INPUT_COLUMNS,
        "record_id",
        "response_id",
        f"""CASE WHEN response_id IS NULL THEN 'never_sent'
                 WHEN inquiry_id != sent_inquiry THEN 'changed'
                 WHEN failed THEN 'failed'
                 WHEN requested_at < {instants.utc_day_start(expires_before)} THEN 'expired'
            END AS reason""",
    ).where("reason IS NOT NULL")


def find_reusable_responses(
    records: DataFrame, replies: DataFrame, max_age: timedelta
) -> DataFrame:
    """Find the latest usable reply to each record's inquiry as of its submission time.

    Replies requested more than ``max_age`` before submission are not reused.
    """
    inquiries = with_inquiry_id(records).selectExpr(
        "inquiry_id", "record_id", "submitted_at"
    )
    usable_replies = with_inquiry_id(
        with_first_candidate(replies.where("status = 'ok'"))
    ).selectExpr("inquiry_id", "response_id", "requested_at", "duns", "confidence_code")
    joined = as_of_join(
        inquiries.distinct(),
        usable_replies.distinct(),
        ["inquiry_id"],
        asked=("submitted_at", "record_id"),
        valid_from=("requested_at", "response_id"),
    )
    age = instants.micros_between("requested_at", "submitted_at")
    return joined.selectExpr(
        "record_id",
        *(
            f"if({age} <= {instants.to_micros(max_age)}, {column}, NULL) AS {column}"
            for column in ("response_id", "duns", "confidence_code")
        ),
    )


def duplicate_accounts(current: DataFrame) -> DataFrame:
    """Find accounts matched to the same company and select a survivor for each group.

    The survivor has the highest ``confidence_code``, with ties broken by the smallest ID.
    """
    groups = aggregate(
        current,
        ["duns"],
        group_size="count(1)",
        survivor_id="min_by(source_id, struct(-confidence_code, source_id))",
    )
    return lookup(
        current, groups.where("group_size > 1"), ["duns"], "inner"
    ).selectExpr(
        "source_id",
        "duns",
        "group_size",
        "survivor_id",
        "source_id = survivor_id AS is_survivor",
    )


def build_company_master(
    records: DataFrame, current: DataFrame, directory: DataFrame
) -> DataFrame:
    """Build one row per account from its directory entry, falling back to its latest record."""
    accounts = get_latest_records(records.distinct(), records="count(1)")
    fields = ", ".join(INQUIRY_FIELDS)
    entries = directory.selectExpr("duns", f"struct(duns, {fields}, status) AS entry")
    matched = accounts.join(
        current.selectExpr("source_id", "duns"), "source_id", "left"
    )
    return lookup(matched, entries, ["duns"]).selectExpr(
        "source_id",
        "entry IS NOT NULL AS cleansed",
        "entry.duns AS duns",
        *(
            f"if(entry IS NULL, {field}, entry.{field}) AS {field}"
            for field in INQUIRY_FIELDS
        ),
        "entry.status AS status",
        "records",
    )


def get_cleanse_corrections(
    replies: DataFrame, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """Return the fields that each account's current match would fill, reformat or replace."""
    comparison_columns = [
        column for field in CORRECTED_FIELDS for column in (field, f"match_{field}")
    ]
    current = current_matches(
        replies, *comparison_columns, minimum_confidence=minimum_confidence
    )
    stack_args = ", ".join(
        f"'{field}', {field}, match_{field}" for field in CORRECTED_FIELDS
    )
    cleaned_old = text.clean_text("old_value")
    cleaned_new = text.clean_text("new_value")
    return (
        current.selectExpr(
            "source_id",
            f"stack({len(CORRECTED_FIELDS)}, {stack_args}) AS (field_name, old_value, new_value)",
        )
        .where(f"new_value IS DISTINCT FROM old_value AND {cleaned_new} IS NOT NULL")
        .selectExpr(
            "*",
            f"""CASE WHEN {cleaned_old} IS NULL THEN 'filled'
                     WHEN {cleaned_old} = {cleaned_new} THEN 'reformatted'
                     ELSE 'replaced' END AS change_kind""",
        )
    )


def build_review_queue(
    replies: DataFrame, reviews: DataFrame, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """Return the accounts that need manual review.

    An account is queued if its latest usable reply has a grade inconsistent with its confidence
    code and no review decision yet.
    """
    usable_replies = with_first_candidate(
        replies.where("status = 'ok' AND source_id IS NOT NULL")
    )
    graded = grade_matches(usable_replies).selectExpr(
        "source_id",
        "response_id",
        "duns",
        "confidence_code",
        "customMatchGrade AS grade",
        "requested_at",
    )
    latest_replies = latest(graded, ["source_id"], ["requested_at", "response_id"])
    classified = accept_matches(latest_replies, minimum_confidence).selectExpr(
        "* EXCEPT (requested_at, accepted)",
        f"""CASE WHEN accepted AND grade IN ('URL1', 'GEO1', '{UNCLASSIFIED}')
                 THEN 'accepted_without_name'
                 WHEN NOT accepted AND left(grade, 3) IN ('SIT', 'REG')
                 THEN 'rejected_despite_evidence' END AS reason""",
    )
    reviewed = (
        reviews.where("is_match IS NOT NULL")
        .selectExpr("response_id", "duns")
        .distinct()
    )
    flagged = classified.where("reason IS NOT NULL AND duns IS NOT NULL")
    return flagged.join(reviewed, ["response_id", "duns"], "left_anti").selectExpr(
        *classified.columns
    )


def find_stale_matches(
    replies: DataFrame,
    directory: DataFrame,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
) -> DataFrame:
    """Find current matches whose directory entry is missing, inactive, renamed or relocated."""
    address_fields = ("streetaddress", "city", "postal_code")
    current = current_matches(
        replies,
        *(f"match_{field}" for field in ("name", *address_fields)),
        minimum_confidence=minimum_confidence,
    )
    address_changed = " OR ".join(
        f"{field} != match_{field}" for field in address_fields
    )
    classified = lookup(
        current, directory.selectExpr("*", "true AS listed"), ["duns"]
    ).selectExpr(
        "source_id",
        "duns",
        "matched_at",
        f"""CASE WHEN listed IS NULL THEN 'not_listed'
                 WHEN status != 'Active' THEN 'not_active'
                 WHEN name != match_name THEN 'renamed'
                 WHEN {address_changed} THEN 'moved' END AS reason""",
    )
    return classified.where("reason IS NOT NULL")


def cluster_accounts(matches: DataFrame) -> DataFrame:
    """Cluster accounts by the connected components of the account-company match graph."""
    edges = checkpointed(
        matches.selectExpr("source_id AS node", "duns AS link").distinct()
    )
    clustered = lookup(edges, connected_components(edges), ["node"]).selectExpr(
        "node AS source_id", "coalesce(cluster, node) AS cluster_id", "link"
    )
    clustered = checkpointed(clustered)
    cluster_sizes = aggregate(
        clustered,
        ["cluster_id"],
        accounts="count(DISTINCT source_id)",
        companies="count(DISTINCT link)",
    )
    return lookup(
        clustered.drop("link").distinct(), cluster_sizes, ["cluster_id"]
    ).selectExpr("source_id", "cluster_id", "accounts", "companies")
