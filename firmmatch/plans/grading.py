"""Diagnostic pipelines that expose the components and flags behind each candidate's grade.

Each pipeline returns one row per candidate in a usable response, keyed by ``response_id`` and
``candidate_no``. Column pruning ensures that Spark computes only the selected columns.
"""

from pyspark.sql import DataFrame, SparkSession

from firmmatch import schemas
from firmmatch.operators import grading
from firmmatch.operators.replies import get_usable_candidates
from firmmatch.plans.inputs import read_parsed_responses

_DECODED_COLUMNS = (
    *schemas.GRADE_COMPONENTS,
    *schemas.PROFILE_COMPONENTS,
    *schemas.QUALITY_METRICS,
)


def grade_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all 41 grading columns: components, quality metrics, flags and the grade."""
    flags = (*schemas.IDENTITY_FLAGS, *schemas.ADDRESS_FLAGS)
    return _read_grading_columns(
        spark, input_dir, *_DECODED_COLUMNS, *flags, "customMatchGrade"
    )


def custom_match_grade(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each candidate one of 16 grades based on its match evidence."""
    return _read_grading_columns(spark, input_dir, "customMatchGrade")


def decode_match_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode the match grade and data profile into 25 components, plus the quality metrics."""
    return _read_grading_columns(spark, input_dir, *_DECODED_COLUMNS)


def decode_match_grade(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode the match grade into its eleven letters."""
    return _read_grading_columns(spark, input_dir, *schemas.GRADE_COMPONENTS)


def decode_data_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode the data profile into its fourteen codes."""
    return _read_grading_columns(spark, input_dir, *schemas.PROFILE_COMPONENTS)


def quality_defaults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the name score, component count and confidence used in grading, defaulting to 0."""
    return _read_grading_columns(spark, input_dir, *schemas.QUALITY_METRICS)


def identity_match_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the match flags for name, phone, executive, URL and registration number."""
    return _read_grading_columns(spark, input_dir, *schemas.IDENTITY_FLAGS)


def address_match_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the flags for exact postcode, strong address and loose address matches."""
    return _read_grading_columns(spark, input_dir, *schemas.ADDRESS_FLAGS)


def is_primary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the candidates that matched on a primary name."""
    return _read_grading_columns(spark, input_dir, "isPrimary")


def phone_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the candidates whose phone number is graded as equal."""
    return _read_grading_columns(spark, input_dir, "phoneMatch")


def is_exec(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the candidates that matched on the name of an executive."""
    return _read_grading_columns(spark, input_dir, "isExec")


def url_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the candidates that matched on their URL."""
    return _read_grading_columns(spark, input_dir, "urlMatch")


def exact_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the candidates whose name equals the input name, ignoring case."""
    return _read_grading_columns(spark, input_dir, "exactName")


def strong_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the candidates whose name score is high for their component count."""
    return _read_grading_columns(spark, input_dir, "strongName")


def close_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the candidates whose name is graded as equal or close."""
    return _read_grading_columns(spark, input_dir, "closeName")


def reg_no_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the candidates that matched on a registration number."""
    return _read_grading_columns(spark, input_dir, "regNoMatch")


def is_registered(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the candidates that have a registration number."""
    return _read_grading_columns(spark, input_dir, "isRegistered")


def post_code_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the candidates whose postcode equals the input postcode, using null-safe equality."""
    return _read_grading_columns(spark, input_dir, "postCodeMatch")


def address_match_strong(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the candidates whose address matches at the building level."""
    return _read_grading_columns(spark, input_dir, "addressMatchStrong")


def address_match_loose(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the candidates that match on two of street number, street name, city and postcode."""
    return _read_grading_columns(spark, input_dir, "addressMatchLoose")


def _read_grading_columns(
    spark: SparkSession, input_dir: str, *columns: str
) -> DataFrame:
    graded = grading.grade_matches(
        get_usable_candidates(read_parsed_responses(spark, input_dir))
    )
    return graded.selectExpr("response_id", "candidate_no", *columns)
