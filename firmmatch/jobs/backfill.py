"""Backfill that regrades the response archive into a result table partitioned by UTC day."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from firmmatch.functions.instants import is_in_dates, utc_day_start, utc_day
from firmmatch.jobs.results import parsed_once
from firmmatch.operators.keyed import aggregate
from firmmatch.operators.replies import STATUSES, get_unusable_responses
from firmmatch.operators.results import MINIMUM_CONFIDENCE, adv_match_and_cleanse
from firmmatch.sources.output import Output
from firmmatch.validation import (
    require_company_inputs,
    require_confidence,
    require_positive,
)

# A failure loses at most one batch of work. Each batch's parsed responses are cached.
ROWS_PER_BATCH = 500_000_000

_REQUEST_DATE_EXPR = utc_day("requested_at")


def backfill_results(
    responses: DataFrame,
    output: Output,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    reprocess_days: Iterable[date] = (),
    rows_per_step: int = ROWS_PER_BATCH,
) -> dict:
    """Write ``results`` and ``quarantine`` by day, plus a ``ledger`` of daily input counts.

    A day is complete once the ledger, which is written last, accounts for all its rows.
    Late-arriving rows or a different minimum confidence make it incomplete again. Each run
    overwrites incomplete days and ``reprocess_days`` in batches, so a failure loses at most one
    batch.
    """
    require_confidence(minimum_confidence)
    require_company_inputs(responses)
    require_positive(rows_per_step=rows_per_step)
    results, quarantine, ledger = map(output.table, ("results", "quarantine", "ledger"))
    config_label = f"minimum confidence {minimum_confidence}"

    def write_batch(df: DataFrame, days: Sequence[date]) -> None:
        with parsed_once(df) as parsed:
            dated_responses = parsed.selectExpr(
                "*", f"{_REQUEST_DATE_EXPR} AS update_date"
            )
            graded = adv_match_and_cleanse(
                dated_responses, minimum_confidence, col("update_date")
            )
            # Rebalance to avoid small files while still splitting large days across tasks.
            rebalanced = graded.hint("rebalance", "update_date")
            results.replace_days(
                rebalanced, "update_date", days, config_label, divided=True
            )
            quarantine.replace_days(
                get_unusable_responses(dated_responses), "update_date", days
            )
            status_counts = {
                status: f"count_if(status = '{status}')" for status in STATUSES
            }
            totals = aggregate(
                dated_responses, ["update_date"], input_rows="count(1)", **status_counts
            )
            ledger.replace_days(totals, "update_date", days)

    # Both are safe to collect: they have one row per calendar day.
    row_counts = dict(
        aggregate(responses, [_REQUEST_DATE_EXPR], size="count(1)").collect()
    )
    ledger_rows = ledger.read().collect() if ledger.exists() else []
    labels_by_day = results.day_labels()
    completed_days = {
        day
        for day, input_rows, *_ in ledger_rows
        if input_rows >= row_counts.get(day, 0) and labels_by_day[day] == config_label
    }
    pending_days = sorted((row_counts.keys() - completed_days).union(reprocess_days))
    for days in _batch_days(pending_days, row_counts, rows_per_step):
        write_batch(_filter_by_days(responses, days), days)
    if not ledger.exists():
        write_batch(responses, days=())
    return output.report(days=len(row_counts), days_written=len(pending_days))


def reconcile_row_counts(output: Output) -> DataFrame:
    """Return daily input counts by status alongside the result table's actual row counts."""
    results = output.table("results").read()
    ledger = output.table("ledger").read()
    result_counts = aggregate(
        results, ["update_date"], written="count(1)", accepted="count_if(accepted)"
    )
    return ledger.join(result_counts, "update_date", "left").selectExpr(
        *ledger.columns,
        "coalesce(written, 0) AS result_rows",
        "coalesce(accepted, 0) AS accepted_rows",
    )


def _filter_by_days(responses: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter to the given days. The range predicate enables file and row group skipping."""
    start = utc_day_start(days[0])
    end = utc_day_start(days[-1] + timedelta(days=1))
    in_range = responses.where(f"requested_at >= {start} AND requested_at < {end}")
    return in_range.where(is_in_dates(_REQUEST_DATE_EXPR, days))


def _batch_days(
    days: Sequence[date], row_counts: Mapping[date, int], target_rows: int
) -> Iterator[list[date]]:
    """Yield batches of days in order, ending each batch once it reaches ``target_rows``."""
    batch, num_rows = [], 0
    for day in days:
        batch.append(day)
        num_rows += row_counts.get(day, 0)
        if num_rows >= target_rows or day == days[-1]:
            yield batch
            batch, num_rows = [], 0
