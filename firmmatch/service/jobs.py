"""Service jobs for matching companies, fetching data blocks and updating watchlists.

Each job logs every raw response to ``call_log`` and writes a response table in the input schema
that downstream jobs expect. If any call is still pending, it skips that write and raises
``PendingCallsError``. Rerunning with the same output sends only the pending calls. To repeat
completed calls, use a new output.

When replaying recorded responses, requests that have none are written to ``unanswered``.
"""

from datetime import date

from pyspark.sql import DataFrame

from firmmatch.operators import results
from firmmatch.operators.inputs import (
    select_company_inputs,
    deduplicate_records,
    with_inquiry_id,
)
from firmmatch.operators.joins import lookup
from firmmatch.operators.keyed import aggregate
from firmmatch.operators.replies import parse_match_responses
from firmmatch.operators.watchlists import MEMBER_KEY, invalid_requests, valid_requests
from firmmatch.schemas import INPUT_COLUMNS, INQUIRY_FIELDS
from firmmatch.service.calls import send_calls
from firmmatch.service.client import ServiceConfig
from firmmatch.service.recorded import RecordedBlocks, RecordedMembers, RecordedService
from firmmatch.sources.output import Output
from firmmatch.sources.scratch import checkpointed, run_with_metrics, staged
from firmmatch.validation import require_confidence

# Endpoint path templates, with a %s placeholder for each value.
MATCH_PATH = "/match/cleanseMatch?%s"
BLOCK_PATH = "/data/duns/%s?blockIDs=%s"
MEMBER_PATH = "/monitoring/registrations/%s/duns/%s"
MEMBER_LIST_PATH = "/monitoring/registrations/%s/subjects"

# Query parameters of a match call, mapped to the SQL expressions for their values.
MATCH_PARAMETERS = {
    "candidateMaximumQuantity": "'1'",
    "name": "name",
    "streetAddressLine1": "streetaddress",
    "addressLocality": "city",
    "addressRegion": "state",
    "postalCode": "postal_code",
    "countryISOAlpha2Code": "country",
}

_NULL_HTTP_STATUS = "int(NULL) AS http_status"
_OUTCOMES = ("added", "already_registered", "deleted", "not_registered")


def match_records(
    records: DataFrame, service: ServiceConfig | RecordedService, output: Output
) -> DataFrame:
    """Request each record's best candidate and write ``match_responses``, one row per record.

    Records with identical fields share one call, which omits null fields. A record resubmitted on
    another day gets a new ``response_id``, so its new response is not treated as a duplicate.
    """
    keyed_records = with_inquiry_id(deduplicate_records(records))
    inquiry_responses = _fetch_inquiry_replies(records, service, output)
    responses = lookup(
        keyed_records, inquiry_responses, ["inquiry_id"], "inner"
    ).selectExpr(
        "xxhash64(record_id, replied_at) AS response_id",
        *INPUT_COLUMNS,
        "body AS response_json",
        "replied_at AS requested_at",
        "record_id",
        "http_status",
    )
    requests = keyed_records.drop("inquiry_id")
    return _write_replies(output, "match_responses", responses, requests, ["record_id"])


def match_and_cleanse(
    companies: DataFrame,
    service: ServiceConfig | RecordedService,
    output: Output,
    minimum_confidence: int = results.MINIMUM_CONFIDENCE,
    run_date: date | None = None,
    graded: bool = True,
) -> dict:
    """Match rows of ``source_id`` and the six inquiry fields, and write standard ``results``.

    Rows with an unusable response are quarantined in ``unusable`` with the response and its status.
    Rows go to ``unanswered`` if no response is recorded, or if the live service fails on them while
    responding to others; the next run retries them. An outage raises ``PendingCallsError``.
    """
    require_confidence(minimum_confidence)
    inputs = select_company_inputs(companies)
    inquiry_responses = _fetch_inquiry_replies(
        inputs, service, output, skip_failing=True
    ).selectExpr("inquiry_id", "body AS response_json", "true AS answered")
    joined = staged(
        lookup(with_inquiry_id(inputs), inquiry_responses, ["inquiry_id"]).drop(
            "inquiry_id"
        )
    )
    unanswered = joined.where("answered IS NULL").select(*INPUT_COLUMNS)
    parsed_responses = parse_match_responses(joined.where("answered").drop("answered"))
    unusable = parsed_responses.where("status != 'ok'").drop(
        "response", "candidate_count"
    )
    pipeline = results.adv_match_and_cleanse if graded else results.match_and_cleanse
    return output.report(
        unanswered=output.table("unanswered").replace(unanswered),
        unusable=output.table("unusable").replace(unusable),
        result_rows=output.table("results").replace(
            pipeline(parsed_responses, minimum_confidence, run_date)
        ),
    )


def fetch_blocks(
    requested_blocks: DataFrame, service: ServiceConfig | RecordedBlocks, output: Output
) -> DataFrame:
    """Fetch requested (duns, block_id) pairs with one call per company and write ``data_blocks``.

    A live response contains the fields of all requested blocks and is used as the payload of each.
    The payload is null unless the fetch succeeded, so an error never overwrites valid data.
    """
    block_keys = staged(requested_blocks.select("duns", "block_id").dropna().distinct())
    if isinstance(service, RecordedBlocks):
        recorded_responses = service.answers(
            block_keys, output.table("recorded_block_log")
        )
        responses = block_keys.join(recorded_responses, block_keys.columns).selectExpr(
            "*", _NULL_HTTP_STATUS
        )
    else:
        responses = _fetch_live_blocks(block_keys, service, output)
    blocks = responses.selectExpr(
        "xxhash64(duns, block_id, replied_at) AS fetch_id",
        "duns",
        "block_id",
        "payload",
        "replied_at AS fetched_at",
        "http_status",
    )
    return _write_replies(output, "data_blocks", blocks, block_keys, block_keys.columns)


def update_watchlists(
    requests: DataFrame, service: ServiceConfig, output: Output
) -> DataFrame:
    """Send adds and deletes in list order, download the members, and return all responses.

    Requests for the same member run in order; independent requests run concurrently. Add responses
    are written to ``watchlist_replies``, delete responses to ``delete_replies``, invalid requests
    to ``invalid_requests`` and each watchlist's raw member list to ``member_lists``.
    """
    output.table("invalid_requests").replace(invalid_requests(requests))
    calls = build_member_calls(valid_requests(requests))
    responses = send_calls(calls, service, output.table("call_log")).selectExpr(
        "call_id",
        *MEMBER_KEY,
        "body AS reply_json",
        "replied_at",
        "is_delete",
        "http_status",
    )
    adds_table = output.table("watchlist_replies")
    deletes_table = output.table("delete_replies")
    counts = {
        "add_replies": adds_table.replace(responses.where("NOT is_delete")),
        "delete_replies": deletes_table.replace(responses.where("is_delete")),
    }
    stored_responses = adds_table.read().union(deletes_table.read())
    _download_members(stored_responses, service, output)
    output.report(**counts)
    return stored_responses


def dry_run_watchlist_updates(
    requests: DataFrame, service: RecordedMembers, output: Output
) -> DataFrame:
    """Simulate ``update_watchlists`` without calling the service; write and return ``outcomes``.

    Each valid request gets one outcome, keyed by ``call_id``. The resulting watchlists are written
    to ``members``, one row per member, and invalid requests to ``invalid_requests``.
    """
    invalid_count = output.table("invalid_requests").replace(invalid_requests(requests))
    log_table = output.table("rehearsal_log")
    outcomes_table = output.table("outcomes")
    request_keys = valid_requests(requests).select("seq", *MEMBER_KEY, "is_delete")
    responses = service.answers(requests, log_table).join(
        request_keys, request_keys.columns, "left_semi"
    )
    _, outcome_counts = run_with_metrics(
        outcomes_table.replace,
        responses.selectExpr("seq AS call_id", *MEMBER_KEY, "is_delete", "outcome"),
        **{outcome: f"count_if(outcome = '{outcome}')" for outcome in _OUTCOMES},
    )
    member_count = output.table("members").replace(service.members_after(log_table))
    output.report(**outcome_counts, invalid=invalid_count, members=member_count)
    return outcomes_table.read()


def build_member_calls(requests: DataFrame) -> DataFrame:
    """Build the HTTP call for each valid watchlist request."""
    return requests.selectExpr(
        "seq AS call_id",
        "if(is_delete, 'DELETE', 'POST') AS method",
        f"format_string('{MEMBER_PATH}', {', '.join(map(_encode_path_segment, MEMBER_KEY))}) AS path",
        *MEMBER_KEY,
        "is_delete",
    )


def _fetch_inquiry_replies(
    companies: DataFrame,
    service: ServiceConfig | RecordedService,
    output: Output,
    skip_failing: bool = False,
) -> DataFrame:
    """Fetch the response ``body`` and timestamp for each distinct ``inquiry_id``."""
    inquiries = with_inquiry_id(companies.selectExpr(*INQUIRY_FIELDS).distinct())
    if isinstance(service, RecordedService):
        return service.answers(inquiries, output.table("recorded_log")).selectExpr(
            "*", _NULL_HTTP_STATUS
        )
    query_param_exprs = (
        f"concat('{key}=', url_encode({value}))"
        for key, value in MATCH_PARAMETERS.items()
    )
    calls = inquiries.selectExpr(
        "inquiry_id",
        "inquiry_id AS call_id",
        "'GET' AS method",
        f"format_string('{MATCH_PATH}', concat_ws('&', {', '.join(query_param_exprs)})) AS path",
    )
    return send_calls(calls, service, output.table("call_log"), skip_failing)


def _fetch_live_blocks(
    block_keys: DataFrame, service: ServiceConfig, output: Output
) -> DataFrame:
    companies = aggregate(
        block_keys, ["duns"], block_ids="sort_array(collect_set(block_id))"
    )
    block_ids_expr = "url_encode(array_join(block_ids, ','))"
    path_expr = f"format_string('{BLOCK_PATH}', {_encode_path_segment('duns')}, {block_ids_expr})"
    calls = checkpointed(
        companies.selectExpr(
            "*", f"{path_expr} AS path", "path AS call_id", "'GET' AS method"
        )
    )
    return send_calls(calls, service, output.table("call_log")).selectExpr(
        "*",
        "explode(block_ids) AS block_id",
        "if(http_status = 200, body, NULL) AS payload",
    )


def _download_members(
    responses: DataFrame, service: ServiceConfig, output: Output
) -> None:
    # The call id includes the response count, so a watchlist is downloaded again after it changes.
    calls = aggregate(responses, ["reg_id"], answers="count(http_status)").selectExpr(
        "concat(answers, ' ', reg_id) AS call_id",
        "'GET' AS method",
        f"format_string('{MEMBER_LIST_PATH}', {_encode_path_segment('reg_id')}) AS path",
        "reg_id",
    )
    member_lists = send_calls(calls, service, output.table("download_log")).selectExpr(
        "reg_id", "body AS members_json", "replied_at", "http_status"
    )
    output.table("member_lists").replace(member_lists)


def _write_replies(
    output: Output,
    table_name: str,
    responses: DataFrame,
    requests: DataFrame,
    keys: list[str],
) -> DataFrame:
    """Write the responses, then write requests with no match on ``keys`` to ``unanswered``."""
    table = output.table(table_name)
    response_count = table.replace(responses)
    unanswered_count = output.table("unanswered").replace(
        requests.join(table.read(), keys, "left_anti")
    )
    output.report(replies=response_count, unanswered=unanswered_count)
    return table.read()


def _encode_path_segment(value: str) -> str:
    """Return SQL that encodes an id as one URL path segment, escaping dots to prevent traversal."""
    return f"replace(replace(url_encode({value}), '+', '%20'), '.', '%2E')"
