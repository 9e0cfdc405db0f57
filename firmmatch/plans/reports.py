"""Match rate and match quality reports."""

from pyspark.sql import DataFrame, SparkSession

from firmmatch.operators import reports, reviews, sketches
from firmmatch.operators.blocking import MAX_BLOCK_SIZE
from firmmatch.operators.results import MINIMUM_CONFIDENCE, classify_response_outcomes
from firmmatch.plans.inputs import read_index, read_parsed_responses
from firmmatch.sources.output import Output
from firmmatch.sources.tables import read_table


def match_rate_report(
    spark: SparkSession, input_dir: str, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """Count accepted, rejected, unmatched and failed inquiries by month and country."""
    return reports.compute_match_rates(
        classify_response_outcomes(
            read_parsed_responses(spark, input_dir), minimum_confidence
        )
    )


def daily_match_trend(
    spark: SparkSession, input_dir: str, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """Compute the acceptance rate and the number of matched accounts by day."""
    return reports.compute_daily_trend(
        classify_response_outcomes(
            read_parsed_responses(spark, input_dir), minimum_confidence
        )
    )


def repeated_inquiry_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report inquiries that were sent more than once and whether the response changed."""
    return reports.find_repeated_inquiries(read_parsed_responses(spark, input_dir))


def grade_confidence_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross-tabulate custom match grades against the service's confidence codes."""
    return reports.build_grade_confidence_matrix(
        read_parsed_responses(spark, input_dir)
    )


def component_code_profile(
    spark: SparkSession, input_dir: str, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """Profile the codes of the 25 match components to show which fields drive rejections."""
    return reports.profile_component_codes(
        read_parsed_responses(spark, input_dir), minimum_confidence
    )


def threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate the matches accepted at each confidence threshold against the review labels."""
    return reviews.threshold_sweep(
        read_parsed_responses(spark, input_dir), _read_reviews(spark, input_dir)
    )


def grade_precision(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute precision per grade to determine which grades can be accepted without review."""
    return reviews.compute_grade_precision(
        read_parsed_responses(spark, input_dir), _read_reviews(spark, input_dir)
    )


def matcher_review_quality(
    spark: SparkSession,
    input_dir: str,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    max_block: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Measure the directory matcher's precision and recall on the reviewed pairs."""
    return reviews.evaluate_matcher(
        read_table(spark, input_dir, "match_responses"),
        _read_reviews(spark, input_dir),
        read_index(spark, input_dir, max_block),
        minimum_confidence,
    )


def matcher_service_agreement(
    spark: SparkSession,
    input_dir: str,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    max_block: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Compute the agreement rate between the directory matcher and the service by country."""
    responses = read_table(spark, input_dir, "match_responses")
    index = read_index(spark, input_dir, max_block)
    return reviews.compute_service_agreement(responses, index, minimum_confidence)


def approx_distinct_companies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
) -> DataFrame:
    """Estimate distinct matched accounts and companies, monthly and overall, from stored sketches."""
    outcomes = classify_response_outcomes(
        read_parsed_responses(spark, input_dir), minimum_confidence
    )
    monthly_sketches = Output(spark, output_dir).publish(
        "sketches", sketches.build_monthly_sketches(outcomes)
    )
    return sketches.estimate_distinct_counts(monthly_sketches)


def approx_name_score_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate name score quantiles per grade to evaluate the thresholds of 60 and 70."""
    return sketches.estimate_name_score_quantiles(
        read_parsed_responses(spark, input_dir)
    )


def approx_frequent_inquiries(
    spark: SparkSession, input_dir: str, minimum_share: float = 0.001
) -> DataFrame:
    """Find the company names, often placeholders, that account for the most match calls."""
    return sketches.find_frequent_names(
        read_table(spark, input_dir, "match_responses"), minimum_share
    )


def _read_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "match_reviews")
