"""Dry runs of the individual steps that build the standard result table. No output is written."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmmatch.operators import inputs, replies, results
from firmmatch.operators.results import MINIMUM_CONFIDENCE
from firmmatch.plans.defaults import RUN_DATE
from firmmatch.plans.inputs import read_parsed_responses
from firmmatch.schemas import INPUT_COLUMNS
from firmmatch.sources.tables import read_table

_CANDIDATE_KEY = ("response_id", "candidate_no")


def company_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the account ID and the six matching fields from each submitted record."""
    return inputs.select_company_inputs(read_table(spark, input_dir, "company_records"))


def explode_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode well-formed responses into one row per candidate, with the response status."""
    candidates = replies.explode_candidates(read_parsed_responses(spark, input_dir))
    return candidates.selectExpr(
        *_CANDIDATE_KEY, "status", "candidate.organization.duns"
    )


def flatten_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each usable candidate's flattened fields along with its input columns."""
    candidates = replies.get_usable_candidates(read_parsed_responses(spark, input_dir))
    return candidates.selectExpr(
        *_CANDIDATE_KEY, *INPUT_COLUMNS, *replies.CANDIDATE_COLUMNS
    )


def accept_matches(
    spark: SparkSession, input_dir: str, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """Flag the usable candidates that meet the confidence threshold."""
    candidates = replies.get_usable_candidates(read_parsed_responses(spark, input_dir))
    flagged_candidates = results.accept_matches(candidates, minimum_confidence)
    return flagged_candidates.selectExpr(
        *_CANDIDATE_KEY, "duns", "confidence_code", "accepted"
    )


def stamp_date(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each candidate's request timestamp along with the run's ``update_date``."""
    candidates = replies.get_usable_candidates(read_parsed_responses(spark, input_dir))
    dated_candidates = results.with_update_date(candidates, run_date)
    return dated_candidates.selectExpr(*_CANDIDATE_KEY, "requested_at", "update_date")


def conform_result(
    spark: SparkSession,
    input_dir: str,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return ungraded candidates in the 56-column result schema, as the basic job writes them."""
    return results.match_and_cleanse(
        read_parsed_responses(spark, input_dir), minimum_confidence, run_date
    )


def result_count(
    spark: SparkSession, input_dir: str, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """Count the total and accepted rows that a match or enrichment run would produce."""
    return results.result_count(accept_matches(spark, input_dir, minimum_confidence))
