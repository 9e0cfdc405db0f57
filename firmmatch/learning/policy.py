"""Per-grade acceptance thresholds with a statistical guarantee on the rate of false accepts.

A threshold passes if a one-sided binomial test on the reviews at or above it shows that the rate
is below the limit, at significance level *alpha*. Ten thresholds are tested, so each uses a tenth
of alpha (Bonferroni correction). Fixed-sequence testing instead starts at the strictest threshold
and stops at the first failure, so each test can use the full alpha. It has more power when the
strict thresholds have many reviews.

The guarantee applies to candidates distributed like the reviewed ones. Spark aggregates all of
them to counts per grade and confidence code, at most 176 rows, and the tests run on those counts.

Angelopoulos, Bates, Candès, Jordan and Lei: Learn then test, 2021.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import takewhile
from math import exp, lgamma, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from firmmatch.learning.logistic import split_reviews
from firmmatch.operators.joins import splittable_join
from firmmatch.operators.keyed import aggregate
from firmmatch.operators.reviews import (
    REVIEW_KEY,
    get_candidates_with_verdicts,
    get_latest_verdicts,
)
from firmmatch.validation import CONFIDENCE_CODES, require_columns

MAX_FALSE_PERCENTS = (5, 10, 20)
# Upper bound on the probability that a grade's threshold violates the guarantee.
SIGNIFICANCE_LEVEL = 0.05

_POLICY_SCHEMA = pa.schema(
    {"grade": pa.string()}
    | dict.fromkeys(("max_false_percent", "minimum_confidence"), pa.int32())
    | dict.fromkeys(
        ("candidates", "accepted", "later_reviewed", "later_false"), pa.int64()
    )
)


def choose_policy(
    replies: DataFrame,
    reviews: DataFrame,
    learn_before: date,
    max_false_percents: Sequence[int] = MAX_FALSE_PERCENTS,
    alpha: float = SIGNIFICANCE_LEVEL,
    fixed_sequence: bool = False,
) -> DataFrame:
    """Per grade and rate, the lowest passing ``minimum_confidence``; null accepts nothing.

    Only reviews from before ``learn_before`` choose it. The rows also count the grade's candidates,
    the accepted ones, and of those the ones first reviewed later and found false then.
    """
    if not 0 < alpha < 0.5 or any(
        percent not in range(1, 100) for percent in max_false_percents
    ):
        raise ValueError(
            "use whole percentages from 1 to 99, and a risk between 0 and 0.5"
        )
    # Per grade, counts of candidates at or above each threshold; threshold 0 holds the totals.
    counts_by_grade = defaultdict(lambda: defaultdict(Counter))
    for row in _count_reviews(replies, reviews, learn_before).collect():
        counts = row.asDict()
        grade = counts.pop("grade")
        code = counts.pop("code")
        for threshold in range(code + 1):
            counts_by_grade[grade][threshold].update(counts)

    rows = []
    for grade, cumulative_counts in counts_by_grade.items():
        for percent in dict.fromkeys(max_false_percents):
            min_confidence = _find_lowest_passing_threshold(
                cumulative_counts, percent / 100, alpha, fixed_sequence
            )
            metrics = (
                cumulative_counts[min_confidence][key]
                for key in ("candidates", "later", "later_false")
            )
            rows.append(
                (
                    grade,
                    percent,
                    min_confidence,
                    cumulative_counts[0]["candidates"],
                    *metrics,
                )
            )
    table = pa.Table.from_pylist(
        [dict(zip(_POLICY_SCHEMA.names, row)) for row in rows], _POLICY_SCHEMA
    )
    return replies.sparkSession.createDataFrame(table).coalesce(1)


def accept_by_policy(
    results: DataFrame, policy: DataFrame, max_false_percent: int
) -> DataFrame:
    """Set ``accepted`` on graded results using the policy's thresholds for ``max_false_percent``.

    Grades missing from the policy are not accepted. ``results`` is not shuffled.
    """
    require_columns(results, ["customMatchGrade", "confidenceCode"])
    rules = policy.select("grade", "max_false_percent", "minimum_confidence").collect()
    if rules and max_false_percent not in (
        rates := sorted({rate for _, rate, _ in rules})
    ):
        raise ValueError(
            f"max_false_percent is {max_false_percent}; the policy has {rates}"
        )
    min_confidence = lit(None).cast("int")
    for grade, rate, threshold in rules:
        if rate == max_false_percent:
            min_confidence = when(
                col("customMatchGrade") == grade, threshold
            ).otherwise(min_confidence)
    accepted = coalesce(col("confidenceCode") >= min_confidence, lit(False))
    return results.withColumn("accepted", accepted)


def passes_binomial_test(errors: int, trials: int, rate: float, alpha: float) -> bool:
    """Return whether P(X <= errors) is at most ``alpha`` for X ~ Binomial(trials, rate).

    The CDF is summed from the largest term down, until further terms no longer change it.
    """
    if errors >= trials * rate:
        return False
    log_coefficient = (
        lgamma(trials + 1) - lgamma(errors + 1) - lgamma(trials - errors + 1)
    )
    term = exp(log_coefficient + errors * log(rate) + (trials - errors) * log(1 - rate))
    p_value = 0.0
    while p_value + term > p_value:
        p_value += term
        term *= errors * (1 - rate) / ((trials - errors + 1) * rate)
        errors -= 1
    return p_value <= alpha


def _find_lowest_passing_threshold(
    counts: Mapping[int, Counter], rate: float, alpha: float, fixed_sequence: bool
) -> int | None:
    alpha_per_test = alpha if fixed_sequence else alpha / len(CONFIDENCE_CODES)

    def passes(threshold: int) -> bool:
        return passes_binomial_test(
            counts[threshold]["early_false"],
            counts[threshold]["early"],
            rate,
            alpha_per_test,
        )

    # Skip thresholds with too few reviews to pass even with no errors, so they don't end a sequence.
    testable = (
        n
        for n in CONFIDENCE_CODES[::-1]
        if passes_binomial_test(0, counts[n]["early"], rate, alpha_per_test)
    )
    return min(
        (takewhile if fixed_sequence else filter)(passes, testable), default=None
    )


def _count_reviews(
    replies: DataFrame, reviews: DataFrame, learn_before: date
) -> DataFrame:
    train_labels = get_latest_verdicts(
        split_reviews(reviews, learn_before)[0]
    ).withColumnRenamed("verdict", "first")
    candidates = get_candidates_with_verdicts(
        replies, reviews, "grade", "confidence_code"
    )
    return aggregate(
        splittable_join(candidates, train_labels, REVIEW_KEY),
        [
            "grade",
            f"least(greatest(confidence_code, 0), {CONFIDENCE_CODES[-1]}) AS code",
        ],
        candidates="count(1)",
        early="count(first)",
        early_false="count_if(NOT first)",
        later="count_if(first IS NULL AND verdict IS NOT NULL)",
        later_false="count_if(first IS NULL AND NOT verdict)",
    )
