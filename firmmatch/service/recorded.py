"""Service substitutes backed by recorded tables, for dry runs and replays without live calls.

Replies are never synthesized: a request with no recorded reply stays unanswered. Replies are logged
like live ones, so a rerun on the same output reuses them and processes only the remaining requests.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from firmmatch.operators.blocks import current_blocks
from firmmatch.operators.inputs import with_inquiry_id
from firmmatch.operators.keyed import latest
from firmmatch.operators.membership import compute_request_outcomes
from firmmatch.operators.watchlists import MEMBER_KEY
from firmmatch.sources.versioned import VersionedTable


@dataclass(frozen=True)
class RecordedService:
    """Replays the latest of the ``responses`` with the same six inquiry fields, if any."""

    responses: DataFrame

    def answers(self, inquiries: DataFrame, reply_log: VersionedTable) -> DataFrame:
        """Append the recorded reply for each ``inquiry_id`` not yet logged, and return the log."""
        recorded = with_inquiry_id(self.responses).selectExpr(
            "inquiry_id",
            "response_id",
            "response_json AS body",
            "requested_at AS replied_at",
        )
        latest_replies = latest(recorded, ["inquiry_id"], ["replied_at", "response_id"])
        return _replay_replies(
            latest_replies, inquiries.select("inquiry_id"), reply_log
        )


@dataclass(frozen=True)
class RecordedBlocks:
    """Replays the current version of each block in ``blocks``, ignoring failed fetches."""

    blocks: DataFrame

    def answers(self, requests: DataFrame, reply_log: VersionedTable) -> DataFrame:
        """Append the payload for each (duns, block_id) not yet logged, and return the log."""
        current = current_blocks(self.blocks).selectExpr(
            "duns", "block_id", "payload", "fetched_at AS replied_at"
        )
        return _replay_replies(current, requests.select("duns", "block_id"), reply_log)


@dataclass(frozen=True)
class RecordedWatchlists:
    """Replays the latest of the ``replies`` to the same watchlist request, if any.

    Replies are assumed to be for adds unless an ``is_delete`` column marks them as deletes.
    """

    replies: DataFrame

    def answers(self, requests: DataFrame, reply_log: VersionedTable) -> DataFrame:
        """Append the recorded reply for each request not yet logged, and return the log."""
        delete_expr = (
            "is_delete" if "is_delete" in self.replies.columns else "false AS is_delete"
        )
        recorded = self.replies.selectExpr(
            *MEMBER_KEY, delete_expr, "call_id", "reply_json AS body", "replied_at"
        )
        keys = [*MEMBER_KEY, "is_delete"]
        latest_replies = latest(recorded, keys, ["replied_at", "call_id"])
        return _replay_replies(latest_replies, requests.select(keys), reply_log)


@dataclass(frozen=True)
class RecordedMembers:
    """Simulates requests against a snapshot of the service's ``members`` without modifying it."""

    members: DataFrame

    def answers(self, requests: DataFrame, request_log: VersionedTable) -> DataFrame:
        """Append the outcome of each request not yet logged, and return the log.

        As with the live service, they apply after all earlier runs, regardless of their ``seq``.
        """
        run_number = 1
        if request_log.exists():
            processed = request_log.read()
            requests = requests.join(
                processed, ["seq", *MEMBER_KEY, "is_delete"], "left_anti"
            )
            run_number += processed.selectExpr("coalesce(max(run), 0)").first()[0]
        outcomes = compute_request_outcomes(self.members_after(request_log), requests)
        request_log.append(outcomes.selectExpr("*", f"{run_number} AS run"))
        return request_log.read()

    def members_after(self, request_log: VersionedTable) -> DataFrame:
        """Return one (reg_id, duns) row per member after applying the logged requests."""
        events = self.members.selectExpr(
            *MEMBER_KEY, "0 AS run", "0L AS seq", "false AS is_delete"
        )
        if request_log.exists():
            events = events.union(request_log.read().select(events.columns))
        return (
            latest(events, MEMBER_KEY, ["run", "seq"])
            .where("NOT is_delete")
            .select(*MEMBER_KEY)
        )


def _replay_replies(
    recorded: DataFrame, requests: DataFrame, reply_log: VersionedTable
) -> DataFrame:
    join_keys = requests.columns
    if reply_log.exists():
        requests = requests.join(reply_log.read(), join_keys, "left_anti")
    reply_log.append(recorded.join(requests, join_keys, "left_semi"))
    return reply_log.read()
