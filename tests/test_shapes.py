"""Test the schema audit. The edge-case responses are synthetic and most are deliberately malformed."""

import json
from collections import Counter, defaultdict
from datetime import UTC
from pathlib import Path

import pyarrow.parquet as pq

from firmmatch.operators.shapes import SchemaAudit
from firmmatch.plans.results import reply_shape_audit
from tests.rows import assert_rows, timestamp_at, write_input_file, table, values

QUALITY_PATH = "$.matchCandidates[].matchQualityInformation"
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
    int: "integer",
    float: "number",
}

READABLE_JSON = [
    '{"matchCandidates": [{"matchQualityInformation":'
    ' {"confidenceCode": 7.0, "nameMatchScore": 9}},'
    ' {"matchQualityInformation": {"confidenceCode": 1e1, "matchGrade": null}}, 3]}',
    '{"error": {"errorCode": 5}, "inquiryDetail": [{"a": true}], "inquiryDetails": {}}',
    ' {"a": {"gone": 1}, "a": [[], [-0, 0.5, 2E-3]], "A": "x\\": 1", "\\u0061 \\"9\\"": ""}\n',
    '{"": 1' + "0" * 50 + ', "long": "' + "\\n9" * 50_000 + '", "error.errorCode": []}',
    '{"deep":' * 11 + "{}" + "}" * 11,
]
UNREADABLE_JSON = [
    None,
    "",
    "[]",
    "null",
    "9",
    "{} x",
    "{},9",
    "{},9]",
    "{}{}",
    '{"a": 01}',
    '{"a": "\\q"}',
    '{"a": "\t"}',
    '{"a": "cut',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 1,}',
    '{"a": "\\u12"}',
]


def count_path_types(text: str | None) -> Counter:
    def walk_json(path: str, value: object):
        yield path, JSON_TYPE_NAMES[type(value)]
        if isinstance(value, dict):
            for key, child in value.items():
                yield from walk_json(f"{path}.{key}", child)
        elif isinstance(value, list):
            for element in value:
                yield from walk_json(f"{path}[]", element)

    try:
        document = json.loads(text or "", parse_constant=int)
    except ValueError:
        document = None
    return Counter(
        walk_json("$", document)
        if isinstance(document, dict)
        else [("$", "unreadable")]
    )


def test_schema_audit_matches_python_json_traversal(spark, tables, tmp_path, output):
    rows = pq.read_table(Path(tables, "match_responses.parquet")).to_pylist()
    rows += [
        {
            "response_id": -n,
            "response_json": text,
            "requested_at": timestamp_at(microseconds=-(n % 2)),
        }
        for n, text in enumerate(READABLE_JSON + UNREADABLE_JSON, 1)
    ] * 2
    write_input_file(tmp_path, "match_responses", *rows)
    counts_by_key = defaultdict(dict)
    for row in rows:
        for path_and_type, count in count_path_types(row["response_json"]).items():
            counts_by_key[row["requested_at"].astimezone(UTC).date(), *path_and_type][
                row["response_id"]
            ] = count
    expected = [
        (*key, sum(counts_by_id.values()), len(counts_by_id), min(counts_by_id))
        for key, counts_by_id in counts_by_key.items()
    ]

    audit_df = reply_shape_audit(spark, str(tmp_path), output.folder)
    assert_rows(audit_df.drop("finding"), expected)
    findings = {
        row[:2]: row[2] for row in values(audit_df, "path", "json_type", "finding")
    }
    assert findings.items() >= {
        (("$", "object"), "declared"),
        (("$", "unreadable"), "wrong_type"),
        ((f"{QUALITY_PATH}.confidenceCode", "number"), "wrong_type"),
        ((f"{QUALITY_PATH}.nameMatchScore", "integer"), "declared"),
        ((f"{QUALITY_PATH}.matchGrade", "null"), "declared"),
        (
            (f"{QUALITY_PATH}.matchGradeComponents[].componentRating", "string"),
            "declared",
        ),
        (("$.error.errorCode", "integer"), "wrong_type"),
        (("$.inquiryDetail[].a", "boolean"), "declared"),
        (("$.inquiryDetails", "object"), "unknown"),
    }
    type_mismatches = [
        (response_id, *key[1:])
        for key, counts_by_id in counts_by_key.items()
        if findings[key[1:]] == "wrong_type"
        for response_id in Counter(counts_by_id).elements()
    ]
    assert_rows(output.table("wrong_values").read(), type_mismatches)


def test_schema_audit_returns_no_rows_for_empty_input(spark):
    assert SchemaAudit(table("match_responses")).daily_counts().isEmpty()
