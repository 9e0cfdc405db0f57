"""Builders for small tables. All companies, addresses and replies in the tests are made up."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmmatch.operators.replies import parse_match_responses
from firmmatch.schemas import TABLE_SCHEMAS, get_table_columns

ACME = {
    "name": "Acme Ltd",
    "streetaddress": "1 High St",
    "city": "Leeds",
    "state": None,
    "postal_code": "LS1 1AA",
    "country": "GB",
}

_SEQUENTIAL_ID_COLUMNS = (
    "record_id",
    "response_id",
    "review_id",
    "fetch_id",
    "update_id",
    "seq",
    "call_id",
)


def timestamp_at(days: float = 0, **more: float) -> datetime:
    """An instant, counted from the start of 2024 in UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=days, **more)


def frame(schema: str, rows) -> DataFrame:
    """A DataFrame of tuples."""
    struct = StructType.fromDDL(schema)
    arrow = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return SparkSession.active().createDataFrame(arrow, struct)


def table(name: str, *rows: dict) -> DataFrame:
    """An input table. By default ids count from 1, times are ``at(0)`` and all are ``ACME``."""
    columns = get_table_columns(name)
    defaults = {**ACME, "source_id": 1, "is_delete": False, "status": "Active"}
    defaults |= {
        column: timestamp_at(0) for column in columns if column.endswith("_at")
    }
    filled = []
    for number, row in enumerate(rows, start=1):
        assert set(row) <= set(columns)
        own = (
            defaults
            | ({columns[0]: number} if columns[0] in _SEQUENTIAL_ID_COLUMNS else {})
            | row
        )
        filled.append([own.get(column) for column in columns])
    return frame(TABLE_SCHEMAS[name], filled)


def write_input_file(input_dir: Path, name: str, *rows: dict) -> None:
    """Add one file with these rows to an input table's folder."""
    folder = input_dir / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    number = len(list(folder.iterdir()))
    # A running stream must not see half a file, and ignores names that begin with an underscore.
    draft = folder / "_draft"
    pq.write_table(table(name, *rows).toArrow(), draft)
    draft.rename(folder / f"part-{number:03d}.parquet")


def candidate(duns: str | None = "a", confidence: int | None = 8, **details) -> dict:
    """A candidate as the service describes it; other details go into its quality information."""
    return {
        "organization": {
            "duns": duns,
            "primaryName": details.pop("name", "Other"),
            "registrationNumbers": details.pop("registrations", None),
            "primaryAddress": {
                "streetAddress": {"line1": details.pop("street", None)},
                "addressLocality": {"name": details.pop("city", None)},
                "addressCountry": {"isoAlpha2Code": details.pop("country", None)},
                "postalCode": details.pop("postal_code", None),
            },
        },
        "matchQualityInformation": {"confidenceCode": confidence, **details},
    }


def make_response(*candidates: dict, **columns) -> dict:
    """A row of ``match_responses`` whose reply lists these candidates."""
    return {"response_json": json.dumps({"matchCandidates": candidates}), **columns}


def error(**columns) -> dict:
    """A row of ``match_responses`` whose reply is an error."""
    return {"response_json": '{"error": {"errorCode": "10002"}}', **columns}


def replies(*rows: dict) -> DataFrame:
    return parse_match_responses(table("match_responses", *rows))


def members(*pairs: tuple[str, str]) -> DataFrame:
    return frame(TABLE_SCHEMAS["watchlist_members"], pairs)


def add(reg_id: str | None, duns: str | None, days: float = 0, **columns) -> dict:
    return {
        "reg_id": reg_id,
        "duns": duns,
        "requested_at": timestamp_at(days),
        **columns,
    }


def delete(reg_id: str | None, duns: str | None, days: float = 0, **columns) -> dict:
    return add(reg_id, duns, days, is_delete=True, **columns)


def values(result: DataFrame, *columns: str) -> list[tuple]:
    """The rows as tuples of all or the given columns, with instants in UTC."""
    arrow = (result.selectExpr(*columns) if columns else result).toArrow()
    return list(zip(*(column.to_pylist() for column in arrow.columns)))


def assert_rows(result: DataFrame, expected, *columns: str) -> None:
    """The same rows equally often, in any order."""
    assert Counter(values(result, *columns)) == Counter(expected)
