"""Pipelines that match input records against the company directory without a remote service."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmmatch.jobs import matching as jobs
from firmmatch.operators import blocking, inputs, matching, names
from firmmatch.operators.blocking import MAX_BLOCK_SIZE
from firmmatch.operators.results import MINIMUM_CONFIDENCE
from firmmatch.plans.defaults import RUN_DATE
from firmmatch.plans.inputs import read_index
from firmmatch.sources.output import Output
from firmmatch.sources.tables import read_table


def validate_company_inputs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate records for matching and write valid and invalid records to separate tables."""
    output = Output(spark, output_dir)
    jobs.write_checked_inputs(_read_records(spark, input_dir), output)
    valid_records = output.table("fit").read()
    invalid_records = output.table("unfit").read()
    return valid_records.unionByName(invalid_records, allowMissingColumns=True)


def input_quality_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile name and address completeness for each source system."""
    return inputs.profile_data_quality(_read_records(spark, input_dir))


def standardize_companies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardize each record's name and address for matching."""
    return inputs.standardize(
        inputs.deduplicate_records(_read_records(spark, input_dir)), "record_id"
    )


def candidate_pairs(
    spark: SparkSession, input_dir: str, max_block: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """List each record's candidate directory entries and the blocking keys they matched on."""
    pairs = _build_record_pairs(spark, input_dir, max_block)
    return pairs.selectExpr(
        "record_id", "duns", "by_name", "by_postcode", "by_city_name"
    )


def score_candidates(
    spark: SparkSession, input_dir: str, max_block: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Score each record against each of its candidate entries, field by field."""
    scored = matching.score_candidates(_build_record_pairs(spark, input_dir, max_block))
    return scored.selectExpr("record_id", "duns", *matching.SCORE_COLUMNS)


def best_candidates(
    spark: SparkSession, input_dir: str, k: int = 3, max_block: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return the top ``k`` candidates per record for manual review."""
    index = read_index(spark, input_dir, max_block)
    return matching.shortlist_candidates(_read_records(spark, input_dir), index, k)


def match_companies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    max_block: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Find the best directory entry for every input record."""
    output = Output(spark, output_dir)
    records = _read_records(spark, input_dir)
    directory = _read_directory(spark, input_dir)
    jobs.write_matches(records, directory, output, minimum_confidence, max_block)
    return (
        output.table("matches")
        .read()
        .selectExpr(
            "record_id",
            "source_id",
            "match_duns",
            "match_name",
            "confidence_code",
            "name_score",
            "match_grade",
            "accepted",
        )
    )


def match_and_grade_companies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    run_date: date = RUN_DATE,
    max_block: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Match records to the directory, apply the confidence threshold and write graded results."""
    output = Output(spark, output_dir)
    records = _read_records(spark, input_dir)
    directory = _read_directory(spark, input_dir)
    jobs.write_graded_matches(
        records, directory, output, minimum_confidence, run_date, max_block
    )
    return output.table("results").read()


def rematch_after_updates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    max_block: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Refresh stored matches after directory updates and return the changes.

    ``output_dir`` is the output directory of ``match_companies``, which runs first if the
    ``matches`` table does not exist.
    """
    output = Output(spark, output_dir)
    if not output.table("matches").exists():
        match_companies(spark, input_dir, output.folder, minimum_confidence, max_block)
    updates = read_table(spark, input_dir, "directory_updates")
    jobs.update_matches(
        _read_directory(spark, input_dir),
        updates,
        output,
        minimum_confidence,
        max_block,
    )
    return output.table("changes").read()


def unresolved_records(
    spark: SparkSession,
    input_dir: str,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    max_block: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """List records without an unambiguous accepted match, along with the reason."""
    index = read_index(spark, input_dir, max_block)
    return matching.find_unresolved_records(
        _read_records(spark, input_dir), index, minimum_confidence
    )


def match_key_sizes(
    spark: SparkSession, input_dir: str, max_block: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Report high-frequency blocking keys and how many records oversized blocks affect."""
    return blocking.compute_block_sizes(
        _read_records(spark, input_dir), _read_directory(spark, input_dir), max_block
    )


def near_name_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find every directory name within edit distance 2 of an input name in the same country."""
    return names.near_name_pairs(_read_distinct_names(spark, input_dir))


def approx_similar_names(
    spark: SparkSession, input_dir: str, minimum_jaccard: float = 0.7
) -> DataFrame:
    """Find directory names similar to input names, allowing reordered, added or missing words."""
    return names.similar_name_pairs(
        _read_distinct_names(spark, input_dir), minimum_jaccard
    )


def _read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "company_records")


def _read_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "company_directory")


def _read_distinct_names(spark: SparkSession, input_dir: str) -> DataFrame:
    return names.distinct_names(
        _read_records(spark, input_dir), _read_directory(spark, input_dir)
    )


def _build_record_pairs(
    spark: SparkSession, input_dir: str, max_block: int
) -> DataFrame:
    records = inputs.deduplicate_records(_read_records(spark, input_dir))
    return blocking.generate_candidate_pairs(
        records, read_index(spark, input_dir, max_block), "record_id"
    )
