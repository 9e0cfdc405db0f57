"""Pipelines that transform archived match responses into accepted and graded results."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmmatch.jobs import results as jobs
from firmmatch.jobs.backfill import backfill_results, reconcile_row_counts
from firmmatch.operators import replies
from firmmatch.operators.results import MINIMUM_CONFIDENCE
from firmmatch.operators.shapes import SchemaAudit
from firmmatch.plans.defaults import RUN_DATE
from firmmatch.sources.output import Output
from firmmatch.sources.tables import read_table


def match_and_cleanse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build the standard result table from stored responses, accepting candidates by confidence."""
    output = Output(spark, output_dir)
    responses = read_table(spark, input_dir, "match_responses")
    jobs.write_results(responses, output, minimum_confidence, run_date, graded=False)
    return output.table("results").read()


def adv_match_and_cleanse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build the standard result table from stored responses, with every candidate fully graded."""
    output = Output(spark, output_dir)
    responses = read_table(spark, input_dir, "match_responses")
    jobs.write_results(responses, output, minimum_confidence, run_date)
    return output.table("results").read()


def split_matches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write accepted and rejected candidates to separate tables and return their destinations."""
    output = Output(spark, output_dir)
    responses = read_table(spark, input_dir, "match_responses")
    jobs.write_split_results(responses, output, minimum_confidence, run_date)

    def read_with_destination(table: str) -> DataFrame:
        return (
            output.table(table)
            .read()
            .selectExpr(
                f"'{table}' AS destination",
                "response_id",
                "candidate_no",
                "input_id",
                "match_duns",
                "confidenceCode AS confidence_code",
            )
        )

    return read_with_destination("accepted").union(read_with_destination("rejected"))


def daily_result_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    redo: Sequence[date] = (),
) -> DataFrame:
    """Backfill graded results by day from archived responses and reconcile the row counts."""
    output = Output(spark, output_dir)
    responses = read_table(spark, input_dir, "match_responses")
    backfill_results(responses, output, minimum_confidence, redo)
    return reconcile_row_counts(output)


def response_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Classify each stored response as usable or unusable, and quarantine malformed ones."""
    output = Output(spark, output_dir)
    jobs.write_statuses(read_table(spark, input_dir, "match_responses"), output, strict)
    return output.table("statuses").read()


def parse_responses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw JSON responses into a typed candidate table without filling in defaults."""
    output = Output(spark, output_dir)
    jobs.write_typed_candidates(read_table(spark, input_dir, "match_responses"), output)
    return output.table("candidates").read()


def match_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each match's per-field ratings and profile values, which the result table omits."""
    return replies.explode_match_components(
        read_table(spark, input_dir, "match_responses")
    )


def reply_shape_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each JSON path and type in the responses by day, and report type mismatches."""
    output = Output(spark, output_dir)
    audit = SchemaAudit(read_table(spark, input_dir, "match_responses"))
    output.report(
        wrong_values=output.table("wrong_values").replace(audit.wrong_values())
    )
    return output.publish("paths", audit.daily_counts())
