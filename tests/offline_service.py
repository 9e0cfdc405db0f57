"""A stub transport that returns a synthetic response to every request without network access."""

import json
import zlib
from urllib.parse import parse_qsl, urlsplit

from firmmatch.service.client import ServiceResponse


class OfflineTransport:
    def send(self, method, url, headers, body):
        parsed_url = urlsplit(url)
        params = dict(parse_qsl(parsed_url.query, keep_blank_values=True))
        return ServiceResponse(
            200, json.dumps(_build_reply(method, parsed_url.path, params))
        )

    def close(self):
        pass


def _build_reply(method, path, params):
    if path.endswith("/token"):
        return {"access_token": "offline"}
    if path.startswith("/match/"):
        return {
            "inquiryDetail": params,
            "matchCandidates": (
                [_build_echo_candidate(params)] if "name" in params else []
            ),
        }
    if path.startswith("/data/"):
        return {"duns": path.rpartition("/")[2], "blockID": params["blockIDs"]}
    if method == "GET":
        return {"subjects": []}
    return {
        "information": {"code": "21113"} if method == "POST" else {"message": "removed"}
    }


def _build_echo_candidate(params):
    duns = f"{zlib.crc32(params['name'].encode()) % 10**9:09d}"
    return {
        "organization": {
            "duns": duns,
            "primaryName": params["name"],
            "primaryAddress": {},
        },
        "matchQualityInformation": {"confidenceCode": len(params)},
    }
