"""Jobs that apply a batch of requests to the watchlist membership table.

``members`` may be read from the same table a job replaces, as each write creates a new version.
"""

from pyspark.sql import DataFrame

from firmmatch.operators import watchlists
from firmmatch.sources.output import Output
from firmmatch.validation import require_string_columns

# Keeps partition values valid and distinct on any file system, regardless of ID length or case.
_PARTITION_VALUE_EXPR = (
    "concat(left(url_encode(reg_id), 100), '-', left(sha2(reg_id, 256), 16))"
)


def add_members(members: DataFrame, requests: DataFrame, output: Output) -> dict:
    """Write the updated ``watchlist_members``, plus ``invalid_requests`` and ``add_summary``."""
    require_string_columns(members, watchlists.MEMBER_KEY)
    invalid = watchlists.invalid_requests(requests).where("NOT is_delete")
    summary = watchlists.add_summary(
        members, watchlists.classify_add_requests(members, requests)
    )
    return output.report(
        invalid_requests=output.table("invalid_requests").replace(invalid),
        watchlists=output.table("add_summary").replace(summary),
        members=output.table("watchlist_members").replace(
            watchlists.watchlist_add(members, requests)
        ),
    )


def delete_members(members: DataFrame, requests: DataFrame, output: Output) -> dict:
    """Write the updated ``watchlist_members`` and the ``delete_outcomes`` of the requests."""
    require_string_columns(members, watchlists.MEMBER_KEY)
    remaining = watchlists.watchlist_delete(members, requests)
    outcomes = watchlists.delete_outcomes(members, requests)
    return output.report(
        requests=output.table("delete_outcomes").replace(outcomes),
        members=output.table("watchlist_members").replace(remaining),
    )


def reconcile(members: DataFrame, replies: DataFrame, output: Output) -> dict:
    """Write discrepancies to ``findings`` and requeue adds that the service never confirmed.

    Retries are written to ``watchlist_requests``, so the output can be sent directly to the
    service. Each member key appears once, so the order of ``seq`` does not matter.
    """
    findings_table = output.table("findings")
    findings_result = findings_table.replace(
        watchlists.find_discrepancies(members, replies)
    )
    retry_requests = (
        findings_table.read()
        .where("finding != 'unrecorded'")
        .selectExpr(
            "monotonically_increasing_id() + 1 AS seq",
            *watchlists.MEMBER_KEY,
            "false AS is_delete",
            "current_timestamp() AS requested_at",
        )
    )
    requests_result = output.table("watchlist_requests").replace(retry_requests)
    return output.report(findings=findings_result, requests=requests_result)


def write_alerts(alerts: DataFrame, output: Output) -> dict:
    """Write ``alerts`` partitioned by watchlist, so that each owner reads only their own.

    The partition column, ``watchlist``, is the URL-encoded ID truncated to 100 characters,
    followed by a hyphen and the first 16 hex digits of the ID's SHA-256.
    """
    rebalanced = alerts.selectExpr("*", f"{_PARTITION_VALUE_EXPR} AS watchlist").hint(
        "rebalance", "watchlist"
    )
    return output.report(
        alerts=output.table("alerts").replace(rebalanced, partition_by="watchlist")
    )
