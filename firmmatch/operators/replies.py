"""Parse raw JSON responses from the matching service into a status and flattened candidates.

Parsing and flattening are row-wise, require no shuffle and support streaming DataFrames.
"""

from pyspark.sql import DataFrame

from firmmatch.operators.documents import parse_json_object
from firmmatch.validation import require_columns

_ORGANIZATION_SCHEMA = """struct<
    duns string,
    primaryName string,
    registrationNumbers array<string>,
    primaryAddress struct<
        streetAddress struct<line1 string>,
        addressLocality struct<name string>,
        addressCountry struct<isoAlpha2Code string>,
        postalCode string>,
    dunsControlStatus struct<operatingStatus struct<description string>>>"""

_QUALITY_SCHEMA = """struct<
    confidenceCode int,
    nameMatchScore double,
    matchGrade string,
    matchGradeComponentsCount int,
    matchDataProfile string,
    matchGradeComponents array<struct<{}>>,
    matchDataProfileComponents array<struct<{}>>>"""

_COMPONENT_SCHEMAS = (
    "componentType string, componentRating string",
    "componentType string, componentValue string",
)

# Components make up over half of a response's values. Validate their structure but skip the values.
_PLACEHOLDER_COMPONENT_SCHEMAS = ("unread string", "unread string")

# Maps each flattened candidate column to its source expression on the candidate struct.
CANDIDATE_COLUMNS = {
    "duns": "candidate.organization.duns",
    "match_name": "candidate.organization.primaryName",
    "match_streetaddress": "candidate.organization.primaryAddress.streetAddress.line1",
    "match_city": "candidate.organization.primaryAddress.addressLocality.name",
    "match_country": "candidate.organization.primaryAddress.addressCountry.isoAlpha2Code",
    "match_postal_code": "candidate.organization.primaryAddress.postalCode",
    "match_status": "candidate.organization.dunsControlStatus.operatingStatus.description",
    "registration_count": "array_size(candidate.organization.registrationNumbers)",
    "confidence_code": "candidate.matchQualityInformation.confidenceCode",
    "name_score": "candidate.matchQualityInformation.nameMatchScore",
    "match_grade": "candidate.matchQualityInformation.matchGrade",
    "component_count": "candidate.matchQualityInformation.matchGradeComponentsCount",
    "data_profile": "candidate.matchQualityInformation.matchDataProfile",
}

STATUSES = ("malformed", "no_candidates", "invalid_candidate", "ok")

# Predicates on response status. Unusable means malformed or invalid; failed also includes errors.
UNUSABLE_CONDITION = "status IN ('malformed', 'invalid_candidate')"
FAILED_CONDITION = (
    f"({UNUSABLE_CONDITION} OR (status = 'no_candidates' AND error_code IS NOT NULL))"
)


def parse_match_responses(
    responses: DataFrame,
    json_column: str = "response_json",
    strict: bool = False,
    components: bool = False,
) -> DataFrame:
    """Parse the JSON into a typed ``response`` column (null if malformed) and add its status.

    Keys outside the schema are ignored. Grade and profile component values are parsed only if
    ``components`` is true, which does not affect the status.
    """
    require_columns(responses, [json_column])
    parsed = parse_json_object(
        responses, json_column, get_response_fields(components), "response"
    )
    return with_status(parsed, strict)


def get_response_fields(components: bool) -> dict[str, str]:
    """Return the response schema as a mapping of top-level keys to SQL types."""
    quality_schema = _QUALITY_SCHEMA.format(
        *(_COMPONENT_SCHEMAS if components else _PLACEHOLDER_COMPONENT_SCHEMAS)
    )
    candidate_schema = f"struct<organization {_ORGANIZATION_SCHEMA}, matchQualityInformation {quality_schema}>"
    return {
        "error": "struct<errorCode string, errorMessage string>",
        "matchCandidates": f"array<{candidate_schema}>",
    }


def with_status(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``status``, ``candidate_count`` and ``error_code`` from the typed ``response`` column.

    The status is 'malformed', 'no_candidates', 'invalid_candidate' (any candidate lacks its
    organization, address or confidence) or 'ok'. If ``strict``, an unusable response fails the job.
    """

    def unusable_status_expr(status: str) -> str:
        return (
            f"raise_error('unusable match reply: {status}')"
            if strict
            else f"'{status}'"
        )

    count_expr = "coalesce(array_size(response.matchCandidates), 0)"
    return responses.selectExpr(
        "*",
        f"""CASE WHEN response IS NULL THEN {unusable_status_expr('malformed')}
                 WHEN {count_expr} = 0 THEN 'no_candidates'
                 WHEN exists(response.matchCandidates,
                             one -> one.organization.primaryAddress IS NULL
                                    OR one.matchQualityInformation.confidenceCode IS NULL)
                 THEN {unusable_status_expr('invalid_candidate')}
                 ELSE 'ok' END AS status""",
        f"if(response IS NULL, NULL, {count_expr}) AS candidate_count",
        "response.error.errorCode AS error_code",
    )


def get_unusable_responses(responses: DataFrame) -> DataFrame:
    """Return malformed and invalid responses with their original columns and status."""
    return responses.where(UNUSABLE_CONDITION).drop(
        "response", "candidate_count", "error_code"
    )


def explode_candidates(responses: DataFrame) -> DataFrame:
    """Return one row per ``candidate`` with a 1-based ``candidate_no``; drop responses with none."""
    return _explode_with_position(responses, "response.matchCandidates")


def flatten_candidates(candidates: DataFrame) -> DataFrame:
    """Add ``CANDIDATE_COLUMNS`` from the ``candidate`` struct, with nulls for missing values."""
    return candidates.selectExpr(
        "*", *(f"{source} AS {column}" for column, source in CANDIDATE_COLUMNS.items())
    )


def get_usable_candidates(responses: DataFrame) -> DataFrame:
    """Return one flattened row per candidate for responses with status 'ok'."""
    return flatten_candidates(explode_candidates(responses.where("status = 'ok'")))


def get_candidates_with_unusable(responses: DataFrame) -> DataFrame:
    """Like ``get_usable_candidates``, plus one null-candidate row per unusable response."""
    candidates_expr = f"if({UNUSABLE_CONDITION}, array(NULL), response.matchCandidates)"
    return flatten_candidates(_explode_with_position(responses, candidates_expr))


def get_candidates_outer(responses: DataFrame) -> DataFrame:
    """Like ``get_usable_candidates``, plus one null-candidate row per response that is not 'ok'."""
    candidates_expr = "if(status = 'ok', response.matchCandidates, array(NULL))"
    return flatten_candidates(_explode_with_position(responses, candidates_expr))


def with_first_candidate(responses: DataFrame) -> DataFrame:
    """Add the flattened columns of each response's first candidate, null unless status is 'ok'."""
    first_candidate_expr = (
        "if(status = 'ok', response.matchCandidates[0], NULL) AS candidate"
    )
    return flatten_candidates(
        responses.selectExpr("* EXCEPT (response)", first_candidate_expr)
    )


def get_typed_candidates(responses: DataFrame) -> DataFrame:
    """Return the deduplicated candidates of well-formed responses, without filling in defaults."""
    return (
        flatten_candidates(explode_candidates(responses))
        .selectExpr(
            "response_id",
            "candidate_no",
            "duns",
            "match_name AS primary_name",
            "match_streetaddress AS street",
            "match_city AS city",
            "match_country AS country",
            "match_postal_code AS postal_code",
            "match_status AS operating_status",
            "registration_count",
            "confidence_code",
            "name_score",
            "match_grade",
            "component_count",
            "data_profile",
        )
        .distinct()
    )


def explode_match_components(responses: DataFrame) -> DataFrame:
    """Return one row per grade or profile component of each usable candidate."""
    quality_path = "candidate.matchQualityInformation"
    components_type = "array<struct<component_type string, component_value string>>"
    candidates = get_usable_candidates(
        parse_match_responses(responses, components=True)
    ).selectExpr(
        "response_id",
        "candidate_no",
        f"cast({quality_path}.matchGradeComponents AS {components_type}) AS grade",
        f"cast({quality_path}.matchDataProfileComponents AS {components_type}) AS profile",
    )
    return (
        candidates.distinct()
        .unpivot(
            ["response_id", "candidate_no"], ["grade", "profile"], "kind", "components"
        )
        .selectExpr("*", "posexplode(components) AS (place, component)")
        .selectExpr(
            "response_id",
            "candidate_no",
            "kind",
            "place + 1 AS element_no",
            "component.*",
        )
    )


def _explode_with_position(responses: DataFrame, candidates_expr: str) -> DataFrame:
    exploded = responses.selectExpr(
        "* EXCEPT (response)", f"posexplode({candidates_expr}) AS (_place, candidate)"
    )
    return exploded.selectExpr("* EXCEPT (_place)", "_place + 1 AS candidate_no")
