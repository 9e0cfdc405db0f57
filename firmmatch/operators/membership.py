"""Watchlist membership over time, computed from interleaved, out-of-order adds and deletes.

All results derive from *events*: the valid requests, plus a synthetic add for each initial member.
Synthetic adds have a null timestamp and ``seq``, so they sort before every request.
"""

from pyspark.sql import DataFrame

from firmmatch.functions.instants import utc_day
from firmmatch.operators.joins import lookup
from firmmatch.operators.keyed import aggregate, latest
from firmmatch.operators.timelines import as_of_join, runs, with_previous
from firmmatch.operators.watchlists import MEMBER_KEY, valid_requests

_ORDER_COLUMNS = ("requested_at", "seq")
_SORT_KEY = "struct(requested_at, seq)"


def build_initial_events(members: DataFrame) -> DataFrame:
    """Build a synthetic add event for each initial member."""
    return members.selectExpr(
        *MEMBER_KEY,
        "cast(NULL AS timestamp_ltz) AS requested_at",
        "bigint(NULL) AS seq",
        "false AS is_delete",
    )


def request_events(requests: DataFrame) -> DataFrame:
    """Convert valid requests to membership events."""
    return valid_requests(requests).selectExpr(
        *MEMBER_KEY, *_ORDER_COLUMNS, "is_delete"
    )


def build_membership_events(members: DataFrame, requests: DataFrame) -> DataFrame:
    """Build the full event log from the initial members and the requests."""
    return build_initial_events(members).union(request_events(requests))


def deciding_events(events: DataFrame) -> DataFrame:
    """Return the latest event per member key, which determines current membership."""
    return latest(events, MEMBER_KEY, _ORDER_COLUMNS)


def compute_request_outcomes(members: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each valid request's ``outcome`` when applied in ``seq`` order, ignoring timestamps.

    An add is 'added' or 'already_registered', and a delete is 'deleted' or 'not_registered'.
    """
    events = build_membership_events(members.select(*MEMBER_KEY).distinct(), requests)
    lagged_events = with_previous(
        events.drop("requested_at"), MEMBER_KEY, ["seq"], "is_delete"
    )
    return lagged_events.where("seq IS NOT NULL").selectExpr(
        "seq",
        *MEMBER_KEY,
        "is_delete",
        """CASE WHEN previous IS FALSE THEN if(is_delete, 'deleted', 'already_registered')
                ELSE if(is_delete, 'not_registered', 'added') END AS outcome""",
    )


def since_last_delete(events: DataFrame) -> DataFrame:
    """Compact the event log to each member key's latest delete and all subsequent adds.

    Every subsequent add is retained because a late-arriving delete may fall just before it.
    """
    deletes = deciding_events(events.where("is_delete"))
    cutoffs = deletes.selectExpr(*MEMBER_KEY, f"{_SORT_KEY} AS cut")
    adds = lookup(events.where("NOT is_delete").distinct(), cutoffs, MEMBER_KEY)
    return (
        adds.where(f"cut IS NULL OR {_SORT_KEY} > cut").drop("cut").unionByName(deletes)
    )


def get_current_members(compacted_events: DataFrame) -> DataFrame:
    """Return current members with ``member_since``, given the output of ``since_last_delete``."""
    return aggregate(
        compacted_events.where("NOT is_delete"),
        MEMBER_KEY,
        member_since=f"min({_SORT_KEY}).requested_at",
    )


def build_membership_periods(events: DataFrame) -> DataFrame:
    """Build the continuous membership periods per member key; a null bound is open-ended."""
    # Runs of adds and deletes alternate, so every other run is a membership period.
    periods = runs(events, MEMBER_KEY, _ORDER_COLUMNS, "is_delete").where(
        "NOT is_delete"
    )
    return periods.selectExpr(
        *MEMBER_KEY, "int((run_no + 1) div 2) AS period_no", "valid_from", "valid_to"
    )


def compute_daily_sizes(events: DataFrame) -> DataFrame:
    """Count additions, removals and total members per watchlist for each UTC day with a change."""
    transitions = with_previous(events, MEMBER_KEY, _ORDER_COLUMNS, "is_delete").where(
        "seq IS NULL OR is_delete != coalesce(previous, true)"
    )
    # Initial members have a null date, which sorts first and is excluded from the output.
    daily_counts = aggregate(
        transitions,
        ["reg_id", f"{utc_day('requested_at')} AS change_date"],
        joined="count_if(NOT is_delete)",
        departed="count_if(is_delete)",
    )
    return daily_counts.selectExpr(
        "*",
        "sum(joined - departed) OVER (PARTITION BY reg_id ORDER BY change_date) AS members",
    ).where("change_date IS NOT NULL")


def build_change_alerts(changes: DataFrame, events: DataFrame) -> DataFrame:
    """Build one alert per directory change and watchlist that contained the company at the time.

    Each change is joined to every watchlist that ever contained the company, then an as-of join
    resolves membership. Joining to the periods instead would produce the cross product of each
    company's changes and periods.
    """
    all_time_members = events.where("NOT is_delete").selectExpr(*MEMBER_KEY).distinct()
    changes_with_membership = as_of_join(
        lookup(changes, all_time_members, ["duns"], "inner"),
        events,
        MEMBER_KEY,
        asked=("changed_at", "update_id"),
        valid_from=_ORDER_COLUMNS,
    )
    return changes_with_membership.where("NOT is_delete").selectExpr(
        "reg_id", "update_id", "duns", "changed_at", "change_kind", "changed_fields"
    )
