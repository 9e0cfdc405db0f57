"""Per-task service client with authentication, rate limiting and retries.

Uses only the standard library, because the module is serialized to executors with the tasks.
"""

import base64
import http.client
import json
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import urlsplit

# These statuses mean the service did not process the call, so it can be retried.
RETRY_STATUSES = (401, 408, 429, 500, 502, 503, 504)

_MAX_WAIT_SECONDS = 60


class AuthenticationError(Exception):
    """The service rejected the key and secret."""


class ServiceResponse(NamedTuple):
    """The HTTP response to a call. ``status`` is None if no response was received."""

    status: int | None = None
    body: str | None = None
    retry_after: float | None = None

    @property
    def answered(self) -> bool:
        return self.status is not None and self.status not in RETRY_STATUSES


class HttpTransport:
    """HTTP(S) transport with one keep-alive connection per host."""

    def __init__(self, timeout_seconds: float = 30):
        self._timeout = timeout_seconds
        self._connections: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def send(
        self, method: str, url: str, headers: Mapping[str, str], body: str | None
    ) -> ServiceResponse:
        parsed_url = urlsplit(url)
        connection = self._connection(parsed_url.scheme, parsed_url.netloc)
        path = (
            f"{parsed_url.path}?{parsed_url.query}"
            if parsed_url.query
            else parsed_url.path
        )
        try:
            connection.request(method, path, body, dict(headers))
            response = connection.getresponse()
            text = response.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            connection.close()
            return ServiceResponse()
        retry_after = response.getheader("Retry-After", "")
        return ServiceResponse(
            response.status,
            text,
            float(retry_after) if retry_after.isdecimal() else None,
        )

    def close(self) -> None:
        for connection in self._connections.values():
            connection.close()

    def _connection(self, scheme: str, host: str) -> http.client.HTTPConnection:
        if (scheme, host) not in self._connections:
            connection_cls = (
                http.client.HTTPConnection
                if scheme == "http"
                else http.client.HTTPSConnection
            )
            self._connections[scheme, host] = connection_cls(
                host, timeout=self._timeout
            )
        return self._connections[scheme, host]


@dataclass(frozen=True)
class ServiceConfig:
    """Service endpoints, credentials, and cluster-wide concurrency and rate limits.

    Responses are persisted after roughly every ``calls_per_task`` calls per connection.
    """

    api_url: str
    token_url: str
    key: str = field(repr=False)
    secret: str = field(repr=False)
    connections: int = 8
    calls_per_second: float | None = None
    calls_per_task: int = 20_000
    attempts: int = 5
    first_wait_seconds: float = 1.0
    transport: Callable[[], HttpTransport] = HttpTransport


class Connection:
    """Sends calls sequentially, throttled to its share of the service's rate limit."""

    def __init__(self, service: ServiceConfig):
        self._service = service
        self._transport = service.transport()
        self._token = None
        rate_limit = service.calls_per_second
        self._interval = service.connections / rate_limit if rate_limit else 0
        self._next_turn = 0.0

    def call(self, method: str, path: str) -> ServiceResponse:
        """Send a call with retries. Return the response, or the last failure if all attempts fail."""
        for attempt in range(self._service.attempts):
            response = self._attempt(method, path)
            if response.answered:
                break
            if response.status == 401:
                self._token = None
            backoff_seconds = (
                response.retry_after or self._service.first_wait_seconds * 2**attempt
            )
            self._hold(min(backoff_seconds, _MAX_WAIT_SECONDS))
        return response

    def close(self) -> None:
        self._transport.close()

    def _attempt(self, method: str, path: str) -> ServiceResponse:
        if (wait_seconds := self._next_turn - time.monotonic()) > 0:
            time.sleep(wait_seconds)
        self._hold(self._interval)
        self._token = self._token or self._log_in()
        if not self._token:
            return ServiceResponse()
        url = self._service.api_url.rstrip("/") + path
        return self._transport.send(
            method, url, {"Authorization": f"Bearer {self._token}"}, None
        )

    def _hold(self, seconds: float) -> None:
        self._next_turn = max(self._next_turn, time.monotonic() + seconds)

    def _log_in(self) -> str | None:
        """Return an OAuth client-credentials token, or None if the service is unavailable."""
        credentials = base64.b64encode(
            f"{self._service.key}:{self._service.secret}".encode()
        )
        response = self._transport.send(
            "POST",
            self._service.token_url,
            {
                "Authorization": f"Basic {credentials.decode()}",
                "Content-Type": "application/json",
            },
            json.dumps({"grant_type": "client_credentials"}),
        )
        if response.status == 200:
            return json.loads(response.body)["access_token"]
        if response.answered or response.status == 401:
            raise AuthenticationError(
                f"the service refused the login with status {response.status}"
            )
        return None
