"""Shared readers that load and prepare pipeline inputs."""

from pyspark.sql import DataFrame, SparkSession

from firmmatch.operators.accounts import current_matches, matched_companies
from firmmatch.operators.blocking import DirectoryIndex, index_directory
from firmmatch.operators.replies import parse_match_responses
from firmmatch.sources.tables import read_table


def read_parsed_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and parse the stored match responses, including their status."""
    return parse_match_responses(read_table(spark, input_dir, "match_responses"))


def read_matched_companies(
    spark: SparkSession, input_dir: str, minimum_confidence: int
) -> DataFrame:
    """Return the currently matched companies, each with its ``accounts`` count."""
    responses = read_parsed_responses(spark, input_dir)
    return matched_companies(
        current_matches(responses, minimum_confidence=minimum_confidence)
    )


def read_index(spark: SparkSession, input_dir: str, max_block: int) -> DirectoryIndex:
    """Read the company directory and build its blocking index."""
    return index_directory(read_table(spark, input_dir, "company_directory"), max_block)
