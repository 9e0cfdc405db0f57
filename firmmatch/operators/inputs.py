"""Select, validate, standardize and profile submitted company records."""

from pyspark.sql import DataFrame

from firmmatch.functions import text
from firmmatch.operators.keyed import aggregate, latest
from firmmatch.schemas import INPUT_COLUMNS, INQUIRY_FIELDS
from firmmatch.validation import require_company_inputs

STANDARD_FIELDS = (
    "std_name",
    "street_number",
    "street_name",
    "std_city",
    "std_state",
    "std_postcode",
    "std_country",
)


def select_company_inputs(rows: DataFrame, *keep_columns: str) -> DataFrame:
    """Select ``keep_columns``, ``source_id`` and the six inquiry fields, without deduplicating."""
    require_company_inputs(rows)
    return rows.selectExpr(
        *keep_columns, "bigint(source_id) AS source_id", *INQUIRY_FIELDS
    )


def with_validation_error(inputs: DataFrame) -> DataFrame:
    """Add ``problem``: the row's first validation error, or null if it is valid for matching."""
    return inputs.selectExpr(
        "*",
        rf"""CASE WHEN NOT {text.has_alphanumeric('name')} THEN 'no_name'
                  WHEN {text.is_blank('country')} THEN 'no_country'
                  WHEN trim(country) NOT RLIKE r'\A[A-Za-z]{{2}}\z' THEN 'bad_country'
                  WHEN source_id IS NULL THEN 'no_source_id' END AS problem""",
    )


def standardize(companies: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``keep_columns`` and the standardized name and address of each record or entry."""
    with_street = companies.selectExpr(
        "*", f"{text.clean_text('streetaddress')} AS _street"
    )
    return with_street.selectExpr(
        *keep_columns,
        f"{text.standardize_name('name')} AS std_name",
        f"{text.street_number('_street')} AS street_number",
        f"{text.street_name('_street')} AS street_name",
        f"{text.clean_text('city')} AS std_city",
        f"{text.clean_text('state')} AS std_state",
        f"{text.standardize_postcode('postal_code')} AS std_postcode",
        f"{text.clean_text('country')} AS std_country",
    )


def with_inquiry_id(rows: DataFrame) -> DataFrame:
    """Add ``inquiry_id``, which is shared by rows whose six inquiry fields are identical."""
    return rows.selectExpr("*", f"{text.inquiry_id()} AS inquiry_id")


def standardize_inquiries(companies: DataFrame) -> DataFrame:
    """Return the ``inquiry_id`` and standardized fields of each distinct inquiry."""
    return standardize(
        with_inquiry_id(companies.select(*INQUIRY_FIELDS).distinct()), "inquiry_id"
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of the same record."""
    return select_company_inputs(records, "record_id").distinct()


def get_latest_records(records: DataFrame, /, **extra: str) -> DataFrame:
    """Return the latest submitted record for each account, plus any ``extra`` aggregates."""
    submitted = select_company_inputs(records, "record_id", "submitted_at").where(
        "source_id IS NOT NULL"
    )
    latest_records = latest(
        submitted, ["source_id"], ["submitted_at", "record_id"], **extra
    )
    return latest_records.selectExpr("record_id", *INPUT_COLUMNS, *extra)


def profile_data_quality(records: DataFrame) -> DataFrame:
    """Profile the completeness and cardinality of the six inquiry fields per source system."""
    field_values = (
        records.selectExpr("record_id", "source_system", *INQUIRY_FIELDS)
        .distinct()
        .unpivot("source_system", list(INQUIRY_FIELDS), "field_name", "value")
    )
    value_counts = aggregate(
        field_values, ["source_system", "field_name", "value"], holders="count(1)"
    )
    return aggregate(
        value_counts,
        ["source_system", "field_name"],
        records="sum(holders)",
        null_values="sum(if(value IS NULL, holders, 0))",
        blank_values=f"sum(if(value IS NULL OR {text.has_alphanumeric('value')}, 0, holders))",
        distinct_values="count(value)",
        max_length="max(length(value))",
    ).selectExpr(
        "*", "(records - null_values - blank_values) / records AS filled_share"
    )
