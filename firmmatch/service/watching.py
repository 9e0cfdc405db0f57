"""Add companies to one of the service's watchlists, or remove them from it."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from firmmatch.operators.documents import parse_json_object
from firmmatch.operators.keyed import aggregate
from firmmatch.operators.watchlists import (
    MEMBER_KEY,
    build_requests,
    valid_requests,
    with_outcome,
)
from firmmatch.service.calls import read_completed_calls, attempt_calls
from firmmatch.service.client import ServiceConfig
from firmmatch.service.jobs import build_member_calls
from firmmatch.service.recorded import RecordedWatchlists
from firmmatch.sources.output import Output
from firmmatch.sources.scratch import run_with_metrics, staged
from firmmatch.validation import require_reg_id, require_string_columns

_PROCESSED_OUTCOMES = ("added", "already_registered", "deleted")


def watch_companies(
    ids: str | Sequence[str] | DataFrame,
    reg_id: str,
    service: ServiceConfig | RecordedWatchlists,
    output: Output,
    delete: bool = False,
    column: str = "duns",
) -> dict:
    """Add or ``delete`` one id, a list of ids or a DataFrame ``column``, and write ``outcomes``.

    The table has one (reg_id, duns, reply_json, outcome) row per distinct non-blank id. The outcome
    is 'added', 'already_registered', 'deleted', 'failed', or 'unanswered' if no reply was received.
    The last two do not raise. A rerun on the same output sends only ids without a stored reply.

    A list is sent in order over one connection; ids from a DataFrame use all connections.
    """
    requests = staged(_build_requests(ids, reg_id, delete, column, output))
    output.require_same(reg_id=reg_id, delete=delete)
    if isinstance(service, RecordedWatchlists):
        replies = service.answers(requests, output.table("recorded_log"))
    elif isinstance(ids, DataFrame):
        replies = _fetch_live_replies(requests, service, output)
    else:
        replies = _fetch_live_replies(requests, replace(service, connections=1), output)

    replies = replies.selectExpr("duns", "body AS reply_json", "true AS answered")
    joined = requests.select(*MEMBER_KEY).join(replies, "duns", "left")
    outcomes = (_with_delete_outcome if delete else with_outcome)(joined).selectExpr(
        *MEMBER_KEY, "reply_json", "if(answered, outcome, 'unanswered') AS outcome"
    )
    count_exprs = {
        name: f"count_if(outcome = '{name}')"
        for name in (*_PROCESSED_OUTCOMES, "failed", "unanswered")
    }
    _, counts = run_with_metrics(
        output.table("outcomes").replace, outcomes, **count_exprs
    )
    return output.report(
        processed=sum(counts[name] for name in _PROCESSED_OUTCOMES), **counts
    )


def _build_requests(
    ids: str | Sequence[str] | DataFrame,
    reg_id: str,
    delete: bool,
    column: str,
    output: Output,
) -> DataFrame:
    """Build one request per valid id. A DataFrame is unordered, so a hash sequences its ids."""
    require_reg_id(reg_id)
    if isinstance(ids, DataFrame):
        require_string_columns(ids, [column])
        requests = ids.select(col(column).alias("duns")).withColumns(
            {"seq": xxhash64("duns"), "reg_id": lit(reg_id), "is_delete": lit(delete)}
        )
    else:
        requests = build_requests(output.spark, reg_id, ids, delete)
    return aggregate(
        valid_requests(requests), [*MEMBER_KEY, "is_delete"], seq="min(seq)"
    )


def _fetch_live_replies(
    requests: DataFrame, service: ServiceConfig, output: Output
) -> DataFrame:
    """Send pending calls and join replies on path, as an id's position can change between runs."""
    calls = build_member_calls(requests)
    log = output.table("call_log")
    pending = (
        calls.join(read_completed_calls(log), "path", "left_anti")
        if log.exists()
        else calls
    )
    attempt_calls(pending, service, log)
    return calls.select("duns", "path").join(read_completed_calls(log), "path")


def _with_delete_outcome(replies: DataFrame) -> DataFrame:
    """Add ``outcome``: 'deleted' if the reply is a JSON object with no error, else 'failed'."""
    parsed = parse_json_object(replies, "reply_json", {"error": "string"}, "reply")
    is_deleted = "reply IS NOT NULL AND reply.error IS NULL"
    return parsed.selectExpr("*", f"if({is_deleted}, 'deleted', 'failed') AS outcome")
