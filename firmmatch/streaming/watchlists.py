"""Streaming jobs that maintain watchlist membership and alert owners to updates about members."""

from datetime import timedelta

from pyspark.sql import DataFrame

from firmmatch.operators import membership
from firmmatch.operators.directory import adverse_updates
from firmmatch.operators.joins import lookup
from firmmatch.operators.watchlists import MEMBER_KEY, invalid_requests
from firmmatch.sources.bucketed import BucketedTable
from firmmatch.sources.output import Output
from firmmatch.sources.versioned import MergedTable
from firmmatch.streaming.runner import run_stream, run_deduplicated_stream
from firmmatch.streaming.sides import StaticJoinTable


def track_members(
    requests: DataFrame,
    members: DataFrame,
    output: Output,
    every: timedelta | None = None,
) -> DataFrame:
    """Upsert the latest request per member key into ``membership``, seeded from ``members``.

    Deletes are retained as tombstones so that an older add can never undo them. Invalid requests
    are appended to ``invalid_requests``.
    """
    membership_table = _open_membership(output)
    membership_table.start_from(membership.build_initial_events(members))
    quarantine_table = output.table("invalid_requests")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        quarantine_table.append(invalid_requests(batch_df), label)
        membership_table.merge(membership.request_events(batch_df), label)

    run_stream(requests, output, process_batch, every)
    return read_members(output)


def read_members(output: Output) -> DataFrame:
    """Return the members as of the last batch, each with the ``last_seq`` of its latest event."""
    active_df = _open_membership(output).read().where("NOT is_delete")
    return active_df.selectExpr(*MEMBER_KEY, "seq AS last_seq")


def raise_alerts(
    updates: DataFrame,
    members: DataFrame,
    output: Output,
    every: timedelta | None = None,
    version: str | None = None,
) -> DataFrame:
    """Append each adverse update to ``alerts``, once per watchlist that contains the company.

    The stored members are reused if ``version`` is unchanged since the last run.
    """
    adverse_df = adverse_updates(updates)
    members_table = StaticJoinTable(
        BucketedTable(output, "watched", "duns"), members, version
    )
    alerts_table = output.table("alerts")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        joined_df = lookup(
            batch_df, members_table.narrowed_to(batch_df), ["duns"], "inner"
        )
        alerts_table.append(
            joined_df.selectExpr("reg_id", *adverse_df.columns).distinct(), label
        )

    run_deduplicated_stream(adverse_df, "update_id", output, process_batch, every)
    return alerts_table.read()


def _open_membership(output: Output) -> MergedTable:
    return output.merged("membership", MEMBER_KEY, membership.deciding_events)
