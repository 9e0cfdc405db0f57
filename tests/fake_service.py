"""Fake service for tests that logs calls to a file without opening a network connection."""

import json
from pathlib import Path

from firmmatch.service.client import ServiceResponse


class RecordingTransport:
    """Transport that echoes each call, or returns 503 if it contains a line of the ``down`` file."""

    def __init__(self, folder: str):
        self.folder = Path(folder)

    def send(self, method, url, headers, body) -> ServiceResponse:
        if url.endswith("/token"):
            return ServiceResponse(200, '{"access_token": "made-up"}')
        call = f"{method} {url.removeprefix('https://service.invalid')}"
        with open(self.folder / "calls", "a") as call_log:
            call_log.write(f"{call}\n")
        if any(
            pattern in call
            for pattern in (self.folder / "down").read_text().splitlines()
        ):
            return ServiceResponse(503, "try later")
        return ServiceResponse(
            404 if "unknown" in call else 200, json.dumps({"call": call})
        )

    def close(self) -> None:
        pass
