"""Account maintenance pipelines based on stored match responses."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from firmmatch.jobs.corrections import apply_reviews
from firmmatch.jobs.upserts import merge_current_matches
from firmmatch.operators import accounts
from firmmatch.operators.directory import apply_updates
from firmmatch.operators.results import MINIMUM_CONFIDENCE
from firmmatch.plans.defaults import EXPIRY_DAYS, RUN_DATE
from firmmatch.plans.inputs import read_parsed_responses
from firmmatch.sources.arrivals import DEFAULT_BATCHES, new_batches
from firmmatch.sources.output import Output
from firmmatch.sources.tables import read_table


def current_match_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert responses in batches into a table of each account's latest accepted match."""
    output = Output(spark, output_dir)
    with new_batches(spark, input_dir, "match_responses", output, batches) as responses:
        return merge_current_matches(responses, output, minimum_confidence)


def match_history(
    spark: SparkSession, input_dir: str, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """List the periods during which each account was matched to each company."""
    return accounts.build_match_history(
        _read_account_matches(spark, input_dir, minimum_confidence)
    )


def rematch_queue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    expiry_days: int = EXPIRY_DAYS,
) -> DataFrame:
    """Queue the accounts that need rematching: new, edited, failed or expired.

    The queue is written as ``company_records``, so the output can be used as input to a match run.
    """
    queue = accounts.build_rematch_queue(
        read_table(spark, input_dir, "company_records"),
        read_parsed_responses(spark, input_dir),
        expires_before=run_date - timedelta(days=expiry_days),
    )
    published = Output(spark, output_dir).publish("company_records", queue)
    return published.selectExpr("source_id", "record_id", "response_id", "reason")


def reuse_stored_responses(
    spark: SparkSession, input_dir: str, max_age_hours: int = 720
) -> DataFrame:
    """Reuse recent stored responses for records with the same inquiry to avoid service calls."""
    return accounts.find_reusable_responses(
        read_table(spark, input_dir, "company_records"),
        read_parsed_responses(spark, input_dir),
        max_age=timedelta(hours=max_age_hours),
    )


def duplicate_accounts(
    spark: SparkSession, input_dir: str, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """Find accounts matched to the same company and select the surviving account."""
    matches = _read_account_matches(
        spark, input_dir, minimum_confidence, "confidence_code"
    )
    return accounts.duplicate_accounts(accounts.latest_matches(matches))


def account_clusters(
    spark: SparkSession, input_dir: str, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """Cluster accounts into connected components linked by current or past company matches."""
    return accounts.cluster_accounts(
        _read_account_matches(spark, input_dir, minimum_confidence)
    )


def cleansed_company_master(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
) -> DataFrame:
    """Build one cleansed master record per account, using directory data for accepted matches."""
    master = accounts.build_company_master(
        read_table(spark, input_dir, "company_records"),
        accounts.latest_matches(
            _read_account_matches(spark, input_dir, minimum_confidence)
        ),
        read_table(spark, input_dir, "company_directory"),
    )
    return Output(spark, output_dir).publish("master", master)


def cleanse_corrections(
    spark: SparkSession, input_dir: str, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """List each account's cleansing corrections for write-back to the source systems."""
    return accounts.get_cleanse_corrections(
        read_parsed_responses(spark, input_dir), minimum_confidence
    )


def review_queue(
    spark: SparkSession, input_dir: str, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """Queue matches for manual review when their confidence and grade conflict."""
    reviews = read_table(spark, input_dir, "match_reviews")
    return accounts.build_review_queue(
        read_parsed_responses(spark, input_dir), reviews, minimum_confidence
    )


def apply_match_reviews(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
) -> DataFrame:
    """Resolve each account's final match as confirmed, corrected, withdrawn or unreviewed."""
    output = Output(spark, output_dir)
    responses = read_parsed_responses(spark, input_dir)
    auto_matches = accounts.current_matches(
        responses, minimum_confidence=minimum_confidence
    )
    apply_reviews(
        auto_matches, responses, read_table(spark, input_dir, "match_reviews"), output
    )
    return output.table("final_matches").read()


def stale_matches(
    spark: SparkSession, input_dir: str, minimum_confidence: int = MINIMUM_CONFIDENCE
) -> DataFrame:
    """Find matches whose company is missing, inactive, renamed or moved in the latest directory."""
    directory = apply_updates(
        read_table(spark, input_dir, "company_directory"),
        read_table(spark, input_dir, "directory_updates"),
    )
    return accounts.find_stale_matches(
        read_parsed_responses(spark, input_dir), directory, minimum_confidence
    )


def _read_account_matches(
    spark: SparkSession, input_dir: str, minimum_confidence: int, *keep: str
) -> DataFrame:
    responses = read_parsed_responses(spark, input_dir)
    return accounts.account_matches(
        responses, *keep, minimum_confidence=minimum_confidence
    )
