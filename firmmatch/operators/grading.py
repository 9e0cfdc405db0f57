"""Grade flattened match candidates by the evidence supporting each match.

Three projection stages decode the service's codes, derive twelve flags from them and assign one
of sixteen grades. None of the added columns is ever null.
"""

from pyspark.sql import DataFrame

from firmmatch.functions.similarity import is_match_rating
from firmmatch.schemas import GRADE_COMPONENTS, PROFILE_COMPONENTS

_STREET_NUMBER_MATCHES = is_match_rating("MG_StreetNumber")
_STREET_NAME_MATCHES = is_match_rating("MG_StreetName")
_CITY_MATCHES = is_match_rating("MG_City")
_STATE_MATCHES = is_match_rating("MG_State")
_POSTCODE_MATCHES = is_match_rating("MG_PostCode")

# SQL predicates that derive the company identity flags from the service's codes.
IDENTITY_RULES = {
    "isPrimary": "MDP_Name IN ('00', '01')",
    "phoneMatch": "MG_Phone = 'A'",
    "isExec": "MDP_Name = '03'",
    "urlMatch": "MDP_URL = '00'",
    "exactName": "upper(name) <=> upper(coalesce(match_name, ''))",
    "strongName": """matchGradeComponentsCount >= 7
                     AND nameMatchScore >= if(matchGradeComponentsCount = 7, 70, 60)""",
    "closeName": is_match_rating("MG_Name"),
    "regNoMatch": "MDP_Name = '20' OR (MG_Name = 'Z' AND confidenceCode = 10)",
    "isRegistered": "coalesce(registration_count, 0) > 0",
}

_SAME_POSTCODE = "(postal_code <=> match_postal_code)"

# A GB or NL postcode covers only a few houses, so a strong address match needs less evidence there.
ADDRESS_RULES = {
    "postCodeMatch": _SAME_POSTCODE,
    "addressMatchStrong": f"""
        (MG_StreetNumber = 'A' AND MG_StreetName = 'A' AND {_CITY_MATCHES})
        OR ((match_country IN ('GB', 'NL')) IS TRUE AND {_STREET_NUMBER_MATCHES}
            AND ({_SAME_POSTCODE} OR {_STATE_MATCHES} OR ({_POSTCODE_MATCHES} AND ({_CITY_MATCHES} OR {_STREET_NAME_MATCHES}))))""",
    "addressMatchLoose": f"""
        int({_STREET_NUMBER_MATCHES}) + int({_STREET_NAME_MATCHES}) + int({_CITY_MATCHES}) + int({_POSTCODE_MATCHES} OR {_SAME_POSTCODE})
        >= 2""",
}

_ANY_NAME = "(exactName OR strongName OR closeName)"
_ANY_ADDRESS = "(addressMatchStrong OR addressMatchLoose)"

# Grades ordered from strongest to weakest evidence: same site (SIT), registration number (REG),
# company (CMP), web address (URL) or location only (GEO). There is no CMP6.
GRADE_RULES = {
    "SIT1": f"regNoMatch AND {_ANY_NAME} AND {_ANY_ADDRESS}",
    "SIT2": f"exactName AND {_ANY_ADDRESS}",
    "REG1": f"regNoMatch AND {_ANY_NAME}",
    "SIT3": f"strongName AND {_ANY_ADDRESS}",
    "SIT4": "closeName AND addressMatchStrong",
    "CMP1": "(strongName OR exactName) AND phoneMatch",
    "CMP2": "closeName AND phoneMatch",
    "CMP3": "exactName AND isRegistered",
    "CMP4": "exactName",
    "CMP5": f"strongName AND ({_CITY_MATCHES} OR {_POSTCODE_MATCHES})",
    "REG2": "regNoMatch",
    "CMP7": "strongName",
    "CMP8": "closeName",
    "URL1": "urlMatch",
    "GEO1": _ANY_ADDRESS,
}
UNCLASSIFIED = "UNC"


def decode_match_grade(candidates: DataFrame) -> DataFrame:
    """Split ``match_grade`` into eleven single-letter ``MG_`` columns."""
    return _split_fixed_width_code(candidates, "match_grade", GRADE_COMPONENTS, width=1)


def decode_data_profile(candidates: DataFrame) -> DataFrame:
    """Split ``data_profile`` into fourteen two-character ``MDP_`` columns."""
    return _split_fixed_width_code(
        candidates, "data_profile", PROFILE_COMPONENTS, width=2
    )


def add_quality_metrics(candidates: DataFrame) -> DataFrame:
    """Add the three quality metrics used for grading, defaulting nulls to 0."""
    return candidates.selectExpr(
        "*",
        "coalesce(name_score, 0) AS nameMatchScore",
        "coalesce(component_count, 0) AS matchGradeComponentsCount",
        "coalesce(confidence_code, 0) AS confidenceCode",
    )


def decode_match_codes(candidates: DataFrame) -> DataFrame:
    """Add all 25 component columns and the quality metrics."""
    return add_quality_metrics(decode_data_profile(decode_match_grade(candidates)))


def add_match_flags(decoded: DataFrame, *flags: str) -> DataFrame:
    """Add the given flags (default: all twelve). Some read the input's name or postal_code."""
    rules = IDENTITY_RULES | ADDRESS_RULES
    return decoded.selectExpr(
        "*", *(f"{rules[flag]} AS {flag}" for flag in flags or rules)
    )


def add_custom_match_grade(flagged: DataFrame) -> DataFrame:
    """Add ``customMatchGrade`` using the first matching rule in ``GRADE_RULES``."""
    cases = " ".join(
        f"WHEN {rule} THEN '{grade}'" for grade, rule in GRADE_RULES.items()
    )
    return flagged.selectExpr(
        "*", f"CASE {cases} ELSE '{UNCLASSIFIED}' END AS customMatchGrade"
    )


def grade_matches(candidates: DataFrame) -> DataFrame:
    """Add all 41 grading columns of the standard result."""
    return add_custom_match_grade(add_match_flags(decode_match_codes(candidates)))


def _split_fixed_width_code(
    candidates: DataFrame, code_column: str, components: tuple[str, ...], width: int
) -> DataFrame:
    """Split a fixed-width code into columns. Pad short or null codes with F; truncate long ones."""
    padded = f"rpad(coalesce({code_column}, ''), {width * len(components)}, 'F')"
    return candidates.selectExpr(
        "*",
        *(
            f"substring({padded}, {1 + index * width}, {width}) AS {component}"
            for index, component in enumerate(components)
        ),
    )
