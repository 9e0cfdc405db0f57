"""Pipelines that maintain company watchlists and report on their history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from firmmatch.jobs import watchlists as jobs
from firmmatch.jobs.upserts import merge_watchlist_requests
from firmmatch.operators import membership, watchlists
from firmmatch.operators.directory import entry_changes
from firmmatch.operators.results import MINIMUM_CONFIDENCE
from firmmatch.plans.defaults import REG_ID
from firmmatch.plans.inputs import read_matched_companies
from firmmatch.sources.arrivals import DEFAULT_BATCHES, new_batches
from firmmatch.sources.output import Output
from firmmatch.sources.tables import read_table


def watchlist_add(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    reg_id: str | None = None,
    duns: str | Sequence[str] | None = None,
) -> DataFrame:
    """Apply stored add requests, or add ``duns`` to one watchlist, and return the members."""
    output = Output(spark, output_dir)
    requests = _load_requests(spark, input_dir, reg_id, duns, is_delete=False)
    jobs.add_members(_read_members(spark, input_dir), requests, output)
    return output.table("watchlist_members").read()


def watchlist_delete(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    reg_id: str | None = None,
    duns: str | Sequence[str] | None = None,
) -> DataFrame:
    """Apply stored delete requests, or delete ``duns`` from one watchlist, and return the members."""
    output = Output(spark, output_dir)
    requests = _load_requests(spark, input_dir, reg_id, duns, is_delete=True)
    jobs.delete_members(_read_members(spark, input_dir), requests, output)
    return output.table("watchlist_members").read()


def watchlist_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    reg_id: str = REG_ID,
) -> DataFrame:
    """Export all members of one watchlist."""
    members = watchlists.get_watchlist_members(_read_members(spark, input_dir), reg_id)
    return Output(spark, output_dir).publish("export", members)


def watchlist_add_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each add request as added, already registered or invalid."""
    return watchlists.classify_add_requests(
        _read_members(spark, input_dir), _load_requests(spark, input_dir)
    )


def watchlist_add_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate add request outcomes per watchlist, with its size before and after."""
    members = _read_members(spark, input_dir)
    outcomes = watchlists.classify_add_requests(
        members, _load_requests(spark, input_dir)
    )
    return watchlists.add_summary(members, outcomes)


def watchlist_reply_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the service's responses to add calls per watchlist."""
    return watchlists.summarize_responses(
        read_table(spark, input_dir, "watchlist_replies")
    )


def watchlist_reconcile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile members against the service's responses and queue unconfirmed adds."""
    output = Output(spark, output_dir)
    responses = read_table(spark, input_dir, "watchlist_replies")
    jobs.reconcile(_read_members(spark, input_dir), responses, output)
    return output.table("findings").read()


def watchlist_replay(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge batches of adds and deletes in timestamp order and return the final members."""
    output = Output(spark, output_dir)
    with new_batches(
        spark, input_dir, "watchlist_requests", output, batches
    ) as requests:
        return merge_watchlist_requests(
            _read_members(spark, input_dir), requests, output
        )


def watchlist_membership_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconstruct the membership periods for each company and watchlist."""
    return membership.build_membership_periods(
        _read_membership_events(spark, input_dir)
    )


def watchlist_daily_size(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily additions, removals and member counts per watchlist."""
    return membership.compute_daily_sizes(_read_membership_events(spark, input_dir))


def watchlist_change_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write watchlist alerts for directory changes made during a company's membership period."""
    output = Output(spark, output_dir)
    changes = entry_changes(
        read_table(spark, input_dir, "company_directory"),
        read_table(spark, input_dir, "directory_updates"),
    )
    jobs.write_alerts(
        membership.build_change_alerts(
            changes, _read_membership_events(spark, input_dir)
        ),
        output,
    )
    return output.table("alerts").read().drop("watchlist")


def watchlist_sync_plan(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    reg_id: str = REG_ID,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
) -> DataFrame:
    """Write the add and delete requests that sync a watchlist with currently matched companies."""
    companies = read_matched_companies(spark, input_dir, minimum_confidence)
    plan = watchlists.build_sync_plan(
        _read_members(spark, input_dir), companies, reg_id
    )
    # Each company appears at most once, so order is irrelevant and seq only needs to be unique.
    requests = plan.selectExpr(
        "monotonically_increasing_id() AS seq",
        "*",
        "current_timestamp() AS requested_at",
    )
    published_requests = Output(spark, output_dir).publish(
        "watchlist_requests", requests
    )
    return published_requests.selectExpr(*plan.columns)


def watchlist_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the companies shared by each pair of watchlists to find lists that can be merged."""
    return watchlists.compute_overlap(_read_members(spark, input_dir))


def watchlist_health(
    spark: SparkSession, input_dir: str, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """Count members per watchlist that are inactive, not in the directory or match no account."""
    return watchlists.summarize_health(
        read_table(spark, input_dir, "watchlists"),
        _read_members(spark, input_dir),
        read_table(spark, input_dir, "company_directory"),
        read_matched_companies(spark, input_dir, minimum_confidence),
    )


def _read_members(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "watchlist_members")


def _load_requests(
    spark: SparkSession,
    input_dir: str,
    reg_id: str | None = None,
    duns: str | Sequence[str] | None = None,
    is_delete: bool = False,
) -> DataFrame:
    if reg_id is None and duns is None:
        return read_table(spark, input_dir, "watchlist_requests")
    return watchlists.build_requests(spark, reg_id, duns, is_delete)


def _read_membership_events(spark: SparkSession, input_dir: str) -> DataFrame:
    return membership.build_membership_events(
        _read_members(spark, input_dir), _load_requests(spark, input_dir)
    )
