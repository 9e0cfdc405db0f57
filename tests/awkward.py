"""Synthetic input tables with a high rate of edge cases.

Values have low cardinality, so keys collide, timestamps tie and fall on boundaries, and hierarchies
contain cycles. Strings are null, blank or unusual, and JSON is deliberately malformed. In tables
that allow redelivery, duplicates of a single row make up over a fifth of the rows.
"""

import json
import random
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from firmmatch.operators.blocks import COMPANY_INFO, FILINGS, FINANCIALS, HIERARCHY
from tests.rows import timestamp_at, table

COMPANY_IDS = [
    *map(str, range(60)),
    "007",
    "07",
    "",
    " ",
    " 1",
    "A",
    "a",
    "é",
    "￮",
    "𠀀",
]
SKEWED_IDS = COMPANY_IDS + ["1"] * 35
WATCHLIST_IDS = ["wl_suppliers"] * 4 + ["a", "A", "b", "é", "007", "", " "]
BLOCK_IDS = [COMPANY_INFO, FINANCIALS, HIERARCHY, FILINGS, "other"]

FIELD_VALUES = {
    "name": [
        None,
        "",
        "-",
        "Co",
        "Acme",
        "Acme Ltd",
        "ACME  co ltd",
        "Acne",
        "Straße",
        "STRASSE",
        "A",
        "AB",
        "Abc d",
        "Acme Tools",
        "Tools Acme",
        "Acme Toolz",
        "é",
        "é",
        "日本𠀀",
    ],
    "streetaddress": [None, "", "1", "1 High St", "High St 1 2", "01 High Str"],
    "city": [None, "Leeds", "leads"],
    "state": [None, None, "", "N"],
    "postal_code": [None, "", "1 A", "1a", "2"],
    "country": [None, "GB", "GB", "GB", " gb", "NL", "", "GB\n"],
}
NON_OBJECT_JSON = [None, "", "null", "[]", '{"a":', "{} x"]
EDGE_CASE_REPLIES = [
    "{}",
    '{"matchCandidates": []}',
    '{"matchCandidates": [null]}',
    '{"error": {}}',
    '{"error": {"errorCode": ""}}',
    '{"error": {"errorCode": "1"}}',
]
WATCHLIST_REPLIES = [
    '{"error": {"errorCode": "21012"}}',
    '{"error": {"errorCode": 21012}}',
    '{"information": {"code": "21113"}, "error": null}',
    '{"information": []}',
]


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.companies = [
            {field: self.pick(options) for field, options in FIELD_VALUES.items()}
            for _ in range(120)
        ]
        self.candidates = []

    def write(self, folder: Path) -> None:
        members = sorted(
            {(self.pick(WATCHLIST_IDS), self.pick(COMPANY_IDS)) for _ in range(120)}
        )
        blocks = {
            "wl_suppliers": BLOCK_IDS,
            "a": [None, *BLOCK_IDS[:1] * 2],
            "b": [],
            "empty": None,
        }
        tables = {
            "company_records": self.delivered(300, self.record),
            "company_directory": [self.entry(duns) for duns in COMPANY_IDS[8:]],
            "directory_updates": self.delivered(90, self.update),
            "match_responses": self.delivered(260, self.response),
            "match_reviews": self.numbered(500, self.review),
            "data_blocks": self.delivered(900, self.fetch),
            "watchlists": [
                {"reg_id": reg_id, "block_ids": ids} for reg_id, ids in blocks.items()
            ],
            "watchlist_members": [
                {"reg_id": reg_id, "duns": duns} for reg_id, duns in members
            ],
            "watchlist_requests": self.numbered(600, self.request),
            "watchlist_replies": self.delivered(100, self.call),
        }
        for name, rows in tables.items():
            pq.write_table(table(name, *rows).toArrow(), folder / f"{name}.parquet")

    def numbered(self, count: int, make_row: Callable[[int], dict]) -> list[dict]:
        return [
            make_row(row_id)
            for row_id in self.random.sample(range(-20, 2 * count), count)
        ]

    def delivered(self, count: int, make_row: Callable[[int], dict]) -> list[dict]:
        rows = self.numbered(count, make_row)
        rows += self.random.choices(rows, k=count // 6) + rows[:1] * (count // 3)
        return self.random.sample(rows, len(rows))

    def instant(self) -> datetime:
        return timestamp_at(
            self.pick([-91, -61, -60, -60, -60, -54, -53, -31, -30, 0]),
            minutes=self.pick([0, 0, 0, 29, 30, 60, self.random.randrange(1440)]),
            microseconds=self.pick([0, 0, 0, -1, 1]),
        )

    def with_holes(self, values: dict, missing_rate: float = 0.06) -> dict:
        """Return a copy with some keys randomly dropped and others set to null."""
        return {
            key: None if self.random.random() < missing_rate else value
            for key, value in values.items()
            if self.random.random() > missing_rate
        }

    def inquiry(self) -> dict:
        return {
            **self.pick(self.companies),
            "source_id": self.pick([None, *range(-1, 130)]),
        }

    def record(self, record_id: int) -> dict:
        systems = [None, "", "crm" if record_id % 2 else "billing"]
        submission = {
            "source_system": self.pick(systems),
            "submitted_at": self.instant(),
        }
        return {"record_id": record_id, **self.inquiry(), **submission}

    def entry(self, duns: str) -> dict:
        registration_numbers = [f"R{self.random.randrange(40)}" for _ in range(2)]
        return {
            "duns": duns,
            **self.pick(self.companies),
            "status": self.pick([None, "Active", "Active", "active", "", "Inactive"]),
            "registration_numbers": self.pick(
                [None, [], [None], [""], registration_numbers]
            ),
        }

    def update(self, update_id: int) -> dict:
        change = {"is_delete": self.random.random() < 0.3, "changed_at": self.instant()}
        return {"update_id": update_id, **self.entry(self.pick(SKEWED_IDS)), **change}

    def candidate(self, response_id: int) -> dict:
        entry = self.entry(self.pick(COMPANY_IDS))
        self.candidates.append({"response_id": response_id, "duns": entry["duns"]})
        address = {
            "streetAddress": {"line1": entry["streetaddress"]},
            "addressLocality": {"name": entry["city"]},
            "addressCountry": {"isoAlpha2Code": entry["country"]},
            "postalCode": entry["postal_code"],
        }
        organization = {
            "duns": entry["duns"],
            "primaryName": entry["name"],
            "registrationNumbers": entry["registration_numbers"],
            "dunsControlStatus": {"operatingStatus": {"description": entry["status"]}},
            "primaryAddress": self.with_holes(address),
        }
        component = {
            "componentType": "Name",
            "componentRating": "A",
            "componentValue": "00",
        }
        components = [None, self.with_holes(component), component]
        codes = ["00", "01", "03", "20", "9"]
        quality = {
            "confidenceCode": self.pick([0, 11] + [*range(1, 11)] * 4),
            "nameMatchScore": self.pick([0, 59.9, 60, 69.5, 70, 100.0]),
            "matchGrade": "".join(
                self.random.choices("AABFZa", k=self.pick([0, 1, 7, 11, 13]))
            ),
            "matchGradeComponentsCount": self.pick([6, 7, 8, 11]),
            "matchDataProfile": "".join(
                self.random.choices(codes, k=self.pick([0, 1, 14, 16]))
            ),
            "matchGradeComponents": self.random.choices(
                components, k=self.pick([0, 1, 3])
            ),
            "matchDataProfileComponents": self.random.choices(
                components, k=self.pick([0, 2])
            ),
        }
        return {
            "organization": self.with_holes(organization, 0.03),
            "matchQualityInformation": self.with_holes(quality, 0.03),
        }

    def response(self, response_id: int) -> dict:
        candidates = [
            self.candidate(response_id) for _ in range(self.pick([1, 1, 1, 2, 4]))
        ]
        error = self.pick([None] * 20 + [{"errorCode": "9"}])
        payload = json.dumps(
            {"matchCandidates": candidates, "error": error},
            ensure_ascii=response_id % 2,
        )
        if self.random.random() < 0.15:
            payload = self.pick(NON_OBJECT_JSON + EDGE_CASE_REPLIES)
        response_fields = {"response_json": payload, "requested_at": self.instant()}
        return {"response_id": response_id, **self.inquiry(), **response_fields}

    def review(self, review_id: int) -> dict:
        candidate = (
            self.pick(self.candidates)
            if review_id
            else {"response_id": 9999, "duns": "9"}
        )
        decision = {
            "is_match": self.pick([None, True, True, False]),
            "reviewed_at": self.instant(),
        }
        return {"review_id": review_id, **candidate, **decision}

    def fetch(self, fetch_id: int) -> dict:
        fields = {
            "industryCode": self.pick(["01", "1"]),
            "employees": self.pick([0, 5, -2]),
            "startYear": 1999,
            "revenueUsd": self.pick([1, 2**53 + 1]),
            "riskClass": self.pick([1, 2]),
            "parentDuns": self.pick([*COMPANY_IDS, "nobody"]),
        }
        payload = json.dumps(
            {**self.with_holes(fields), "filings": [{}] * self.pick([0, 1, 2])}
        )
        return {
            "fetch_id": fetch_id,
            "duns": self.pick(SKEWED_IDS),
            "block_id": self.pick(BLOCK_IDS),
            "payload": self.pick([payload] * 25 + NON_OBJECT_JSON),
            "fetched_at": self.instant(),
        }

    def request(self, seq: int) -> dict:
        return {
            "seq": seq,
            "reg_id": self.pick([*WATCHLIST_IDS, None, "\t"]),
            "duns": self.pick([*SKEWED_IDS, None]),
            "is_delete": self.random.random() < 0.4,
            "requested_at": self.instant(),
        }

    def call(self, call_id: int) -> dict:
        body = self.pick(WATCHLIST_REPLIES + NON_OBJECT_JSON)
        return {
            "call_id": call_id,
            "reg_id": self.pick([*WATCHLIST_IDS, None]),
            "reply_json": body,
        }
