"""Approximate aggregates from fixed-size sketches, for archives too large for exact daily counts."""

from pyspark.sql import DataFrame

from firmmatch.functions import instants, text
from firmmatch.operators.documents import with_pushdown_barrier
from firmmatch.operators.keyed import aggregate
from firmmatch.operators.results import select_graded_candidates

# 2**14 registers estimate a distinct count with a standard error below 1%.
_HLL_PRECISION = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# Per-task sketches are first merged into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def build_monthly_sketches(outcomes: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of accepted accounts and companies per UTC month (``period``)."""
    return aggregate(
        outcomes.where("accepted"),
        [f"left(string({instants.utc_day('requested_at')}), 7) AS period"],
        account_sketch=f"hll_sketch_agg(source_id, {_HLL_PRECISION})",
        company_sketch=f"hll_sketch_agg(duns, {_HLL_PRECISION})",
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts and companies per month and overall (period 'all')."""
    merged = sketches.selectExpr(
        "'all' AS period",
        "hll_union_agg(account_sketch) AS account_sketch",
        "hll_union_agg(company_sketch) AS company_sketch",
    )
    return sketches.unionByName(merged).selectExpr(
        "period",
        "hll_sketch_estimate(account_sketch) AS accounts",
        "hll_sketch_estimate(company_sketch) AS companies",
    )


def estimate_name_score_quantiles(responses: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 name scores per custom grade from parsed responses."""
    scores = select_graded_candidates(responses, "grade", "name_score").where(
        "name_score IS NOT NULL"
    )
    return aggregate(
        scores,
        ["grade"],
        scored="count(1)",
        found=f"percentile_approx(name_score, array(0.1, 0.5, 0.9), {_QUANTILE_ACCURACY})",
    ).selectExpr(
        "grade", "scored", "found[0] AS p10", "found[1] AS p50", "found[2] AS p90"
    )


def find_frequent_names(
    responses: DataFrame, minimum_share: float = 0.001
) -> DataFrame:
    """Find the standardized names that account for at least ``minimum_share`` of the calls.

    The result may include less frequent names, but none with half that share or less.

    Each merge group builds a frequent-items sketch with ``20 / minimum_share`` counters and reports
    the top half. The error in a summed count is less than a quarter of the share, so the cutoff is
    set at three quarters. Only the sketches are shuffled.
    """
    if not 0.0001 <= minimum_share <= 1:
        raise ValueError(
            f"minimum_share is {minimum_share!r}; use a share from 0.0001 to 1"
        )
    num_counters = round(20 / minimum_share)
    names = with_pushdown_barrier(responses, std_name=text.standardize_name("name"))
    grouped = names.where("std_name IS NOT NULL").selectExpr(
        "std_name", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
    )
    group_top_k = aggregate(
        grouped,
        ["merge_group"],
        leaders=f"approx_top_k(std_name, {num_counters // 2}, {num_counters})",
        size="count(1)",
    )
    partial_counts = group_top_k.selectExpr(
        "leaders", "sum(size) OVER () AS total"
    ).selectExpr("total", "inline(leaders)")
    estimates = aggregate(
        partial_counts, ["item AS std_name", "total"], calls="sum(count)"
    )
    return estimates.where(f"calls >= {0.75 * minimum_share}D * total").drop("total")
