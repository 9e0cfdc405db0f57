"""Jobs that build result tables from stored responses.

Bad responses are quarantined instead of failing the run or being silently dropped. Results and
quarantine are written in a single pass over the archive, without caching it.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame

from firmmatch.operators.grading import grade_matches
from firmmatch.operators.replies import (
    UNUSABLE_CONDITION,
    get_candidates_with_unusable,
    parse_match_responses,
    get_typed_candidates,
    get_unusable_responses,
)
from firmmatch.operators.results import MINIMUM_CONFIDENCE, build_result
from firmmatch.schemas import RESULT_COLUMNS
from firmmatch.sources.output import Output
from firmmatch.sources.scratch import cached
from firmmatch.sources.tables import select_declared_columns
from firmmatch.validation import require_company_inputs, require_confidence


@contextmanager
def parsed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Parse and cache a batch of bounded size, keeping raw JSON only for unusable responses."""
    parsed = _parse_responses(batch).selectExpr(
        "* EXCEPT (response_json)",
        f"if({UNUSABLE_CONDITION}, response_json, NULL) AS response_json",
    )
    with cached(parsed):
        yield parsed


def write_results(
    responses: DataFrame,
    output: Output,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    run_date: date | None = None,
    graded: bool = True,
) -> dict:
    """Write standard ``results``, optionally graded, and unusable responses to ``quarantine``."""
    df = _build_results_with_quarantine(responses, minimum_confidence, run_date, graded)
    counts = _publish(df, output, "'results'", results=list(RESULT_COLUMNS))
    return output.report(
        quarantined=counts["quarantine"], result_rows=counts["results"]
    )


def write_split_results(
    responses: DataFrame,
    output: Output,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    run_date: date | None = None,
) -> dict:
    """Split graded results into ``accepted`` and ``rejected``, writing both even if one is empty.

    The standard columns are followed by ``response_id`` and ``candidate_no``. Unusable responses
    are written to ``quarantine``.
    """
    extra_columns = ["response_id", "candidate_no"]
    df = _build_results_with_quarantine(
        responses, minimum_confidence, run_date, True, extra_columns
    )
    columns = [*RESULT_COLUMNS, *extra_columns]
    destination_expr = "if(accepted, 'accepted', 'rejected')"
    counts = _publish(df, output, destination_expr, accepted=columns, rejected=columns)
    return output.report(quarantined=counts.pop("quarantine"), **counts)


def write_statuses(responses: DataFrame, output: Output, strict: bool = False) -> dict:
    """Write every response's status to ``statuses`` and unusable responses to ``quarantine``.

    If ``strict``, an unusable response fails the job and neither table is modified.
    """
    columns = ["response_id", "status", "candidate_count", "error_code"]
    fan_out_expr = (
        "explode(if(unusable IS NULL, array(NULL), array(NULL, unusable))) AS unusable"
    )
    df = _with_quarantine_record(_parse_responses(responses, strict)).selectExpr(
        *columns, fan_out_expr
    )
    counts = _publish(df, output, "'statuses'", statuses=columns)
    return output.report(quarantined=counts["quarantine"], replies=counts["statuses"])


def write_typed_candidates(responses: DataFrame, output: Output) -> dict:
    """Write ``candidates`` from well-formed responses, and all other responses to ``malformed``.

    This takes two scans, because only the candidates are shuffled for deduplication.
    """
    parsed = _parse_responses(responses)
    malformed = get_unusable_responses(parsed).where("status = 'malformed'")
    return output.report(
        malformed=output.table("malformed").replace(malformed),
        candidates=output.table("candidates").replace(get_typed_candidates(parsed)),
    )


def _parse_responses(responses: DataFrame, strict: bool = False) -> DataFrame:
    return parse_match_responses(
        select_declared_columns(responses, "match_responses"), strict=strict
    )


def _with_quarantine_record(parsed: DataFrame) -> DataFrame:
    """Add an ``unusable`` struct holding the quarantine record, or null for usable responses."""
    columns = ", ".join(get_unusable_responses(parsed).columns)
    return parsed.selectExpr(
        "*", f"if({UNUSABLE_CONDITION}, struct({columns}), NULL) AS unusable"
    )


def _build_results_with_quarantine(
    responses: DataFrame,
    minimum_confidence: int,
    run_date: date | None,
    graded: bool,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    require_confidence(minimum_confidence)
    require_company_inputs(responses)
    candidates = get_candidates_with_unusable(
        _with_quarantine_record(_parse_responses(responses))
    )
    if graded:
        candidates = grade_matches(candidates)
    return build_result(
        candidates, minimum_confidence, run_date, [*extra_columns, "unusable"]
    )


def _publish(
    df: DataFrame, output: Output, destination_expr: str, **table_columns: Sequence[str]
) -> dict:
    """Route ``unusable`` records to ``quarantine`` and other rows to their destination table."""
    quarantine_columns = df.schema["unusable"].dataType.names
    base_columns = [column for column in df.columns if column != "unusable"]
    flattened = df.selectExpr(
        f"if(unusable IS NULL, {destination_expr}, 'quarantine') AS destination",
        *base_columns,
        *(
            f"unusable.{column}"
            for column in quarantine_columns
            if column not in base_columns
        ),
    )
    return output.publish_divided(
        flattened, quarantine=quarantine_columns, **table_columns
    )
