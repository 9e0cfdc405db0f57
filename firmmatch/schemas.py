"""Schemas of the input tables and the standard result table."""

# Company fields in a match inquiry and in a directory entry.
INQUIRY_FIELDS = ("name", "streetaddress", "city", "state", "postal_code", "country")
INPUT_COLUMNS = ("source_id", *INQUIRY_FIELDS)
ENTRY_FIELDS = (*INQUIRY_FIELDS, "status", "registration_numbers")

_INQUIRY_SCHEMA = ", ".join(f"{field} string" for field in INQUIRY_FIELDS)
_ENTRY_SCHEMA = f"{_INQUIRY_SCHEMA}, status string, registration_numbers array<string>"

TABLE_SCHEMAS = {
    "company_records": (
        f"record_id bigint, source_id bigint, {_INQUIRY_SCHEMA}, source_system string, "
        "submitted_at timestamp"
    ),
    "company_directory": f"duns string, {_ENTRY_SCHEMA}",
    "directory_updates": (
        f"update_id bigint, duns string, is_delete boolean, {_ENTRY_SCHEMA}, changed_at timestamp"
    ),
    "match_responses": (
        f"response_id bigint, source_id bigint, {_INQUIRY_SCHEMA}, response_json string, "
        "requested_at timestamp"
    ),
    "match_reviews": (
        "review_id bigint, response_id bigint, duns string, is_match boolean, "
        "reviewed_at timestamp"
    ),
    "data_blocks": (
        "fetch_id bigint, duns string, block_id string, payload string, fetched_at timestamp"
    ),
    "watchlists": "reg_id string, block_ids array<string>",
    "watchlist_members": "reg_id string, duns string",
    "watchlist_requests": (
        "seq bigint, reg_id string, duns string, is_delete boolean, requested_at timestamp"
    ),
    "watchlist_replies": (
        "call_id bigint, reg_id string, duns string, reply_json string, replied_at timestamp"
    ),
}

# The one-letter components of a match grade, from left to right.
GRADE_COMPONENTS = (
    "MG_Name",
    "MG_StreetNumber",
    "MG_StreetName",
    "MG_City",
    "MG_State",
    "MG_PObox",
    "MG_Phone",
    "MG_PostCode",
    "MG_Density",
    "MG_Uniqueness",
    "MG_SIC",
)

# The two-character components of a match data profile, from left to right.
PROFILE_COMPONENTS = (
    "MDP_Name",
    "MDP_StreetNumber",
    "MDP_StreetName",
    "MDP_City",
    "MDP_State",
    "MDP_PObox",
    "MDP_Phone",
    "MDP_PostCode",
    "MDP_DUNS",
    "MDP_SIC",
    "MDP_Density",
    "MDP_Uniqueness",
    "MDP_NationalID",
    "MDP_URL",
)

QUALITY_METRICS = {
    "nameMatchScore": "double",
    "matchGradeComponentsCount": "int",
    "confidenceCode": "int",
}

IDENTITY_FLAGS = (
    "isPrimary",
    "phoneMatch",
    "isExec",
    "urlMatch",
    "exactName",
    "strongName",
    "closeName",
    "regNoMatch",
    "isRegistered",
)
ADDRESS_FLAGS = ("postCodeMatch", "addressMatchStrong", "addressMatchLoose")

# The 56 columns of the standard result table with their types, in order.
RESULT_COLUMNS = {
    "update_date": "date",
    "accepted": "boolean",
    "input_id": "bigint",
    "input_company_name": "string",
    "input_streetaddress": "string",
    "input_city": "string",
    "input_country": "string",
    "match_duns": "string",
    "match_name": "string",
    "match_nameMatchScore": "double",
    "match_status": "string",
    "match_streetaddress": "string",
    "match_city": "string",
    "match_country": "string",
    "match_confidenceCode": "bigint",
    **dict.fromkeys(GRADE_COMPONENTS + PROFILE_COMPONENTS, "string"),
    **QUALITY_METRICS,
    **dict.fromkeys(IDENTITY_FLAGS + ADDRESS_FLAGS, "boolean"),
    "customMatchGrade": "string",
}


def get_table_columns(table: str) -> list[str]:
    """Return the column names of an input table, in schema order."""
    return [column.split()[0] for column in TABLE_SCHEMAS[table].split(",")]
