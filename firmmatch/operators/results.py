"""Build the standard result table: one row per accepted or rejected candidate, with its input.

The pipelines take responses with a status column, from ``replies.parse_match_responses`` or
``matching.match_companies``. They require no shuffle and support streaming DataFrames.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_date, lit

from firmmatch.operators.grading import grade_matches
from firmmatch.operators.replies import (
    FAILED_CONDITION,
    get_candidates_outer,
    with_first_candidate,
    get_usable_candidates,
)
from firmmatch.schemas import RESULT_COLUMNS
from firmmatch.validation import require_company_inputs, require_confidence

MINIMUM_CONFIDENCE = 5

# Maps flattened candidate columns to their names in the result schema.
_RESULT_COLUMN_MAPPING = {
    "source_id": "input_id",
    "name": "input_company_name",
    "streetaddress": "input_streetaddress",
    "city": "input_city",
    "country": "input_country",
    "duns": "match_duns",
    "name_score": "match_nameMatchScore",
    "confidence_code": "match_confidenceCode",
}


def accept_matches(
    candidates: DataFrame, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """Add ``accepted``, true when the confidence code is non-null and meets the minimum."""
    require_confidence(minimum_confidence)
    return candidates.selectExpr(
        "*", f"coalesce(confidence_code >= {minimum_confidence}, false) AS accepted"
    )


def split_matches(results: DataFrame, accepted: bool) -> DataFrame:
    """Filter the results to either accepted or rejected rows."""
    return results.where("accepted" if accepted else "NOT accepted")


def with_update_date(df: DataFrame, run_date: date | Column | None = None) -> DataFrame:
    """Set ``update_date`` to a date or a date column, defaulting to the current date."""
    return df.withColumn(
        "update_date", current_date() if run_date is None else lit(run_date)
    )


def conform_to_result_schema(df: DataFrame, *keep: str) -> DataFrame:
    """Select and cast the 56 result columns in order (null if missing), followed by ``keep``."""
    existing_columns = set(df.columns)
    columns = [
        f"cast({column if column in existing_columns else 'NULL'} AS {sql_type}) AS {column}"
        for column, sql_type in RESULT_COLUMNS.items()
    ]
    return df.selectExpr(*columns, *keep)


def result_count(results: DataFrame) -> DataFrame:
    """Count total and accepted rows. The latter is null if there is no ``accepted`` column."""
    accepted_expr = (
        "count_if(accepted)" if "accepted" in results.columns else "bigint(NULL)"
    )
    return results.selectExpr(
        "count(1) AS result_rows", f"{accepted_expr} AS accepted_rows"
    )


def match_and_cleanse(
    replies: DataFrame,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    run_date: date | Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the basic result (input, candidate and acceptance) with the 41 grading columns null."""
    require_company_inputs(replies)
    return build_result(
        get_usable_candidates(replies), minimum_confidence, run_date, keep
    )


def adv_match_and_cleanse(
    replies: DataFrame,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    run_date: date | Column | None = None,
    keep: Sequence[str] = (),
    every_reply: bool = False,
) -> DataFrame:
    """Build the full result with every candidate graded. The grade never affects ``accepted``.

    If ``every_reply`` is true, responses with no usable candidate are kept as unaccepted rows.
    """
    require_company_inputs(replies)
    candidates = (
        get_candidates_outer(replies) if every_reply else get_usable_candidates(replies)
    )
    return build_result(grade_matches(candidates), minimum_confidence, run_date, keep)


def classify_response_outcomes(
    replies: DataFrame, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """Add the first candidate, ``accepted`` and ``outcome`` to every response.

    Responses with status 'ok' are 'accepted' or 'rejected' based on their first candidate.
    Malformed responses and errors are 'failed'. If the service found nothing, the outcome is
    'unmatched'.
    """
    return accept_matches(with_first_candidate(replies), minimum_confidence).selectExpr(
        "*",
        f"""CASE WHEN accepted THEN 'accepted'
                 WHEN status = 'ok' THEN 'rejected'
                 WHEN {FAILED_CONDITION} THEN 'failed'
                 ELSE 'unmatched' END AS outcome""",
    )


def select_graded_candidates(replies: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns or expressions for every usable candidate, dropping duplicates.

    The custom grade is available as ``grade``. Columns are pruned before the shuffle.
    """
    graded = grade_matches(get_usable_candidates(replies))
    renamed = graded.withColumnRenamed("customMatchGrade", "grade")
    return renamed.selectExpr("response_id", "candidate_no", *columns).distinct()


def build_result(
    candidates: DataFrame,
    minimum_confidence: int,
    run_date: date | Column | None,
    keep: Sequence[str],
) -> DataFrame:
    """Convert flattened candidates, graded or not, to accepted or rejected result rows."""
    flagged = with_update_date(accept_matches(candidates, minimum_confidence), run_date)
    return conform_to_result_schema(
        flagged.withColumnsRenamed(_RESULT_COLUMN_MAPPING), *keep
    )
