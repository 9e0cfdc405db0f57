import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from firmmatch.operators import inputs
from firmmatch.schemas import INQUIRY_FIELDS
from tests import brute_force
from tests.rows import assert_rows, timestamp_at, table, values

TEXT_FRAGMENTS = [
    "a",
    "Ltd",
    "co",
    "gmbh",
    "12",
    "007",
    "3b",
    "٣",
    "ß",
    "é",
    "é",
    "ς",
    "ŉ",
    "日本",
    "𠀀",
    "²",
    " ",
    " ",
    " ",
    "-",
    ".",
    "\t",
    "\n",
    " ",
]
TEXTS = st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=7).map("".join)
COMPANIES = st.fixed_dictionaries(dict.fromkeys(INQUIRY_FIELDS, TEXTS))


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(COMPANIES, min_size=10, max_size=30))
def test_standardize_matches_reference_for_arbitrary_text(spark, companies):
    result = inputs.standardize(table("company_records", *companies))
    assert_rows(result, map(brute_force.standardized, companies))


def test_standardize_normalizes_names_and_splits_street_addresses(spark):
    records = table(
        "company_records",
        {"name": "Acme & Co., Ltd.", "streetaddress": "Unit 3b, 007 Große Str. 12"},
        {"name": " Limited\n", "streetaddress": "12"},
        {"name": "--", "streetaddress": "Mill Lane"},
    )
    assert_rows(
        inputs.standardize(records),
        [
            ("ACME CO", "007", "UNIT 3B GROSSE STR 12"),
            ("LIMITED", "12", None),
            (None, None, "MILL LANE"),
        ],
        "std_name",
        "street_number",
        "street_name",
    )


def test_source_id_must_be_an_integer(spark):
    records = table("company_records", {})
    with pytest.raises(TypeError, match="source_id must be an integer"):
        inputs.select_company_inputs(
            records.withColumn("source_id", records.source_id.cast("string"))
        )
    upcast_df = inputs.select_company_inputs(
        records.withColumn("source_id", records.source_id.cast("int"))
    )
    assert upcast_df.dtypes[0] == ("source_id", "bigint")


def test_inquiry_ids_differ_unless_all_six_fields_are_equal(spark):
    distinct_inquiries = [
        {"state": None},
        {"state": ""},
        {"state": "null"},
        {"city": None, "state": "Leeds"},
        {"city": 'a","b', "state": "c"},
        {"city": "a", "state": 'b","c'},
    ]
    records = inputs.with_inquiry_id(
        table("company_records", *distinct_inquiries, *distinct_inquiries)
    )
    assert records.select("inquiry_id").distinct().count() == len(distinct_inquiries)


def test_latest_record_is_selected_by_timestamp_then_id(spark):
    records = table(
        "company_records",
        {"submitted_at": timestamp_at(2)},
        {"submitted_at": timestamp_at(2), "name": None},
        {"submitted_at": timestamp_at(1)},
        {"source_id": None},
    )
    assert values(inputs.get_latest_records(records), "record_id", "name") == [
        (2, None)
    ]


def test_quality_profile_distinguishes_null_from_blank(spark):
    duplicate = {"record_id": 9, "city": "𠀀é"}
    records = table(
        "company_records",
        {"city": None},
        {"city": "-"},
        {"city": ""},
        duplicate,
        duplicate,
    )
    profile = inputs.profile_data_quality(records).where(
        "field_name IN ('city', 'state')"
    )
    assert_rows(
        profile,
        [(None, "city", 4, 1, 2, 3, 2, 0.25), (None, "state", 4, 4, 0, 0, None, 0)],
    )
