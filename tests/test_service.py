"""Test the service client and jobs offline, using fake addresses, credentials and responses."""

import http.client
import io
import json
from dataclasses import replace
from functools import partial
from types import SimpleNamespace
from urllib.parse import parse_qsl

import pytest
from pyspark import cloudpickle

from firmmatch.plans.service import service_match_calls
from firmmatch.schemas import INPUT_COLUMNS, RESULT_COLUMNS
from firmmatch.service import client, jobs
from firmmatch.service.calls import PendingCallsError
from firmmatch.service.client import (
    Connection,
    HttpTransport,
    AuthenticationError,
    ServiceResponse,
    ServiceConfig,
)
from firmmatch.service.recorded import RecordedService, RecordedWatchlists
from firmmatch.service.watching import watch_companies
from firmmatch.sources.output import Output
from tests import fake_service
from tests.conftest import Stopped
from tests.rows import (
    add,
    make_response,
    assert_rows,
    timestamp_at,
    candidate,
    delete,
    error,
    frame,
    table,
    values,
)

cloudpickle.register_pickle_by_value(fake_service)

SERVICE = ServiceConfig(
    "https://service.invalid/", "https://service.invalid/token", "me", "hush"
)
TOKEN_REPLY = ServiceResponse(200, '{"access_token": "t"}')


@pytest.fixture
def remote(tmp_path):
    (tmp_path / "down").write_text("")
    transport = partial(fake_service.RecordingTransport, str(tmp_path))
    return SimpleNamespace(
        service=replace(
            SERVICE,
            connections=2,
            attempts=1,
            first_wait_seconds=0,
            transport=transport,
        ),
        fail_on=(tmp_path / "down").write_text,
        calls=lambda: (tmp_path / "calls").read_text().splitlines(),
    )


@pytest.fixture
def scripted(monkeypatch):
    """Build connections that replay responses in order. The fake clock advances only on sleep."""
    sent_requests, delays = [], []
    fake_clock = SimpleNamespace(sleep=delays.append, monotonic=lambda: sum(delays))
    monkeypatch.setattr(client, "time", fake_clock)

    def connect(*responses: ServiceResponse, **overrides):
        response_iter = iter(responses)

        def send(*request_args) -> ServiceResponse:
            sent_requests.append(request_args)
            return next(response_iter)

        service = replace(
            SERVICE, transport=lambda: SimpleNamespace(send=send), **overrides
        )
        return Connection(service), sent_requests, delays

    return connect


def test_connection_reuses_token_and_refreshes_on_expiry(scripted):
    refresh_response = ServiceResponse(200, '{"access_token": "u"}')
    connection, sent_requests, _ = scripted(
        TOKEN_REPLY,
        ServiceResponse(200),
        ServiceResponse(401),
        refresh_response,
        ServiceResponse(404, "none"),
    )
    connection.call("GET", "/one")
    assert connection.call("GET", "/two") == ServiceResponse(404, "none")
    assert [headers["Authorization"] for _, _, headers, _ in sent_requests] == [
        "Basic bWU6aHVzaA==",
        "Bearer t",
        "Bearer t",
        "Basic bWU6aHVzaA==",
        "Bearer u",
    ]
    assert json.loads(sent_requests[0][3]) == {"grant_type": "client_credentials"}
    assert "hush" not in repr(SERVICE)


def test_connection_uses_backoff_or_retry_after_until_max_attempts(scripted):
    failures = (
        ServiceResponse(503),
        ServiceResponse(),
        ServiceResponse(429, retry_after=30),
        ServiceResponse(500),
    )
    connection, _, delays = scripted(TOKEN_REPLY, *failures, attempts=4)
    assert not connection.call("GET", "/").answered
    assert delays == [1, 2, 30]


def test_rate_limit_is_split_across_connections(scripted):
    connection, _, delays = scripted(
        TOKEN_REPLY, *[ServiceResponse(200)] * 3, connections=8, calls_per_second=16
    )
    for _ in range(3):
        connection.call("GET", "/")
    assert delays == [0.5, 0.5]


def test_invalid_credentials_fail_without_retry(scripted):
    with pytest.raises(AuthenticationError):
        scripted(ServiceResponse(401))[0].call("GET", "/")


def test_http_transport_reuses_connection_and_handles_disconnect(monkeypatch):
    raw_responses = [
        b"HTTP/1.1 429 Slow\r\nRetry-After: 7\r\nContent-Length: 2\r\n\r\n\xc3\xa9",
        b"",
    ]
    connected_hosts, raw_requests = [], []

    def fake_connect(connection) -> None:
        connected_hosts.append(connection.host)
        connection.sock = SimpleNamespace(
            sendall=raw_requests.append,
            makefile=lambda _: io.BytesIO(raw_responses.pop(0)),
            close=lambda: None,
        )

    monkeypatch.setattr(http.client.HTTPSConnection, "connect", fake_connect)
    transport = HttpTransport()
    assert transport.send(
        "GET", "https://service.invalid/a?b=c", {}, None
    ) == ServiceResponse(429, "é", 7)
    assert (
        transport.send("DELETE", "https://service.invalid/d", {}, None)
        == ServiceResponse()
    )
    assert [request.split(b" HTTP")[0] for request in raw_requests] == [
        b"GET /a?b=c",
        b"DELETE /d",
    ]
    assert connected_hosts == ["service.invalid"]


def test_live_run_reports_missing_config_keys(spark, small_tables):
    with pytest.raises(ValueError, match="spark.firmmatch.service.apiUrl"):
        service_match_calls(spark, small_tables, live=True)


def test_match_records_deduplicates_calls_and_omits_null_fields(spark, output, remote):
    company = {"name": "A&B 100% Ölwerk", "postal_code": ""}
    records_df = table("company_records", company, company, {**company, "record_id": 1})
    responses_df = jobs.match_records(records_df, remote.service, output)
    (call,) = remote.calls()
    assert dict(parse_qsl(call.partition("?")[2], keep_blank_values=True)) == {
        "candidateMaximumQuantity": "1",
        "name": "A&B 100% Ölwerk",
        "streetAddressLine1": "1 High St",
        "addressLocality": "Leeds",
        "postalCode": "",
        "countryISOAlpha2Code": "GB",
    }
    expected_json = json.dumps({"call": call})
    assert_rows(
        responses_df,
        [(1, expected_json), (2, expected_json)],
        "record_id",
        "response_json",
    )
    rerun_df = jobs.match_records(records_df, remote.service, Output(spark))
    assert len(set(values(responses_df.union(rerun_df), "response_id"))) == 4


def test_interrupted_run_repeats_at_most_one_batch(
    spark, output, remote, stop_before_commit
):
    records_df = table("company_records", *({"name": str(i)} for i in range(12)))
    stop_before_commit("call_log", write=2)
    service = replace(remote.service, calls_per_task=2)
    with pytest.raises(Stopped):
        jobs.match_records(records_df, service, output)
    jobs.match_records(records_df, service, output)
    assert output.last_report() == {"replies": 12, "unanswered": 0}
    assert (len(set(remote.calls())), len(remote.calls())) == (12, 16)


def test_fetch_blocks_retries_only_unanswered_and_returns_null_payload_on_error(
    spark, output, remote
):
    ids = ["a", "a", "slow", "unknown", None]
    requested_df = frame("duns string, block_id string", [(duns, "x") for duns in ids])
    remote.fail_on("slow")
    with pytest.raises(PendingCallsError, match="^1 calls"):
        jobs.fetch_blocks(requested_df, remote.service, output)
    remote.fail_on("")
    blocks_df = jobs.fetch_blocks(requested_df, remote.service, output)
    assert remote.calls()[3:] == ["GET /data/duns/slow?blockIDs=x"]
    assert_rows(
        blocks_df,
        [("a", False), ("slow", False), ("unknown", True)],
        "duns",
        "payload IS NULL",
    )


def test_fetch_blocks_makes_one_call_per_company(spark, output, remote):
    requested_df = frame(
        "duns string, block_id string", [("a", "y"), ("a", "x"), ("a", "x")]
    )
    blocks_df = jobs.fetch_blocks(requested_df, remote.service, output)
    assert remote.calls() == ["GET /data/duns/a?blockIDs=x%2Cy"]
    assert_rows(blocks_df, [("x", False), ("y", False)], "block_id", "payload IS NULL")


def test_outage_fails_run_without_recording_responses_for_unsent_calls(
    spark, output, remote
):
    records_df = table("company_records", *({"name": str(i)} for i in range(200)))
    service = replace(remote.service, calls_per_task=50)
    remote.fail_on("GET")
    with pytest.raises(PendingCallsError, match="^200 calls"):
        jobs.match_records(records_df, service, output)
    assert len(remote.calls()) <= 20
    assert not output.table("match_responses").exists()

    remote.fail_on("")
    columns = "record_id", "response_json", "http_status"
    baseline_rows = values(
        jobs.match_records(records_df, service, Output(spark)), *columns
    )
    assert_rows(
        jobs.match_records(records_df, service, output), baseline_rows, *columns
    )


def test_match_and_cleanse_with_recorded_service_writes_results_after_restart(
    spark, output, stop_before_commit
):
    recorded_df = table(
        "match_responses",
        make_response(candidate("outdated")),
        make_response(candidate("a", 9), candidate("b", 2), source_id=77),
        make_response(candidate("outdated"), state=""),
        error(state="", requested_at=timestamp_at(1)),
    )
    rows = {}, {"source_id": None}, {"state": ""}, {"name": "Never asked"}
    companies_df = table("company_records", *rows).select(*INPUT_COLUMNS)
    stop_before_commit("results")
    with pytest.raises(Stopped):
        jobs.match_and_cleanse(companies_df, RecordedService(recorded_df), output)

    report = jobs.match_and_cleanse(
        companies_df, RecordedService(recorded_df.limit(0)), output
    )
    assert report == {"unanswered": 1, "unusable": 1, "result_rows": 4}
    results_df = output.table("results").read()
    assert results_df.dtypes == list(RESULT_COLUMNS.items())
    expected = [
        (input_id, duns, duns == "a") for input_id in (1, None) for duns in "ab"
    ]
    assert_rows(results_df, expected, "input_id", "match_duns", "accepted")


def test_live_service_is_called_once_per_inquiry_after_input_validation(
    spark, output, remote
):
    companies_df = table("company_records", {}, {}).select(*INPUT_COLUMNS)
    with pytest.raises(ValueError, match="minimum_confidence"):
        jobs.match_and_cleanse(
            companies_df, remote.service, output, minimum_confidence=11
        )
    with pytest.raises(ValueError, match="city"):
        jobs.match_and_cleanse(companies_df.drop("city"), remote.service, output)
    assert (
        jobs.match_and_cleanse(companies_df, remote.service, output, graded=False)[
            "unusable"
        ]
        == 2
    )
    (call,) = remote.calls()
    assert "candidateMaximumQuantity=1&" in call


def test_persistently_failing_inquiry_is_quarantined_but_outage_raises(
    spark, output, remote
):
    names = [f"Firm {i}" for i in range(49)] + ["Poison"]
    companies_df = table("company_records", *({"name": name} for name in names))
    remote.fail_on("GET")
    with pytest.raises(PendingCallsError, match="^50 calls"):
        jobs.match_and_cleanse(companies_df, remote.service, output, graded=False)
    remote.fail_on("Poison")
    report = jobs.match_and_cleanse(companies_df, remote.service, output, graded=False)
    assert report == {"unanswered": 1, "unusable": 49, "result_rows": 0}
    assert values(output.table("unanswered").read(), "name") == [("Poison",)]


def test_watch_companies_sends_ids_in_order_and_retries_only_unanswered(
    spark, output, remote
):
    ids = ["z", "slow", " ", "a", "z", "m"]
    remote.fail_on("slow")
    report = watch_companies(ids, "r", remote.service, output, delete=True)
    assert (report["processed"], report["deleted"], report["unanswered"]) == (3, 3, 1)
    remote.fail_on("")
    assert (
        watch_companies(ids[::-1], "r", remote.service, output, delete=True)["deleted"]
        == 4
    )
    expected_calls = [
        f"DELETE /monitoring/registrations/r/duns/{duns}"
        for duns in "z slow a m slow".split()
    ]
    assert remote.calls() == expected_calls

    with pytest.raises(ValueError, match="new output folder"):
        watch_companies("a", "r", remote.service, output)
    for invalid_ids in (7, ["a", 7], frame("duns long", [(7,)])):
        with pytest.raises(TypeError, match="must be text"):
            watch_companies(invalid_ids, "r", remote.service, Output(spark))
    assert remote.calls() == expected_calls


def test_watch_companies_replays_recorded_responses_for_id_column(spark, output):
    added_json = '{"information": {"code": "21113"}}'
    already_registered_json = '{"error": {"errorCode": "21012"}}'
    calls = zip(
        "rrrrs", "aabcd", ["{", added_json, already_registered_json, None, added_json]
    )
    columns = "reg_id", "duns", "reply_json"
    recorded_df = table(
        "watchlist_replies", *(dict(zip(columns, call)) for call in calls)
    )
    ids_df = frame("match_duns string", zip([*"aabcdA ", "", None]))
    report = watch_companies(
        ids_df, "r", RecordedWatchlists(recorded_df), output, column="match_duns"
    )
    assert (report["added"], report["already_registered"], report["processed"]) == (
        1,
        1,
        2,
    )
    expected = [
        ("a", added_json, "added"),
        ("b", already_registered_json, "already_registered"),
        ("c", None, "failed"),
    ]
    expected += [(duns, None, "unanswered") for duns in "dA"]
    assert_rows(output.table("outcomes").read(), [("r", *row) for row in expected])


def test_unanswered_request_blocks_later_requests_for_same_member(
    spark, output, remote
):
    requests_df = table(
        "watchlist_requests",
        add("r", "a"),
        delete("r", "a"),
        add("r", "a"),
        add("r", "../b c"),
        delete("r", "a"),
        add("r", None),
    )
    remote.fail_on("DELETE")
    with pytest.raises(PendingCallsError, match="^3 calls"):
        jobs.update_watchlists(
            requests_df, replace(remote.service, calls_per_task=2), output
        )
    assert not output.table("watchlist_replies").exists()
    remote.fail_on("")
    for _ in range(2):
        responses_df = jobs.update_watchlists(requests_df, remote.service, output)

    methods = [call.split()[0] for call in remote.calls() if call.endswith("/duns/a")]
    assert methods == ["POST", "DELETE", "DELETE", "POST", "DELETE"]
    assert "POST /monitoring/registrations/r/duns/%2E%2E%2Fb%20c" in remote.calls()
    assert_rows(
        responses_df, [(seq, 200) for seq in range(1, 6)], "call_id", "http_status"
    )
    assert_rows(output.table("delete_replies").read(), [(2,), (5,)], "call_id")
    assert_rows(output.table("watchlist_replies").read(), [(1,), (3,), (4,)], "call_id")
    download_call = "GET /monitoring/registrations/r/subjects"
    assert (
        remote.calls()[-1] == download_call and remote.calls().count(download_call) == 1
    )
    member_lists_df = output.table("member_lists").read()
    assert values(member_lists_df, "reg_id", "members_json") == [
        ("r", json.dumps({"call": download_call}))
    ]
    assert values(output.table("invalid_requests").read(), "seq") == [(6,)]
