import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate
from math import comb

import pytest

from firmmatch.learning import policy
from tests.rows import values


@pytest.mark.parametrize("percent", [5, 20, 90])
def test_binomial_test_matches_exact_arithmetic(percent):
    rate = Fraction(percent, 100)
    for trials in (0, 1, 23, 24, 103, 104, 400):
        pmf = (
            comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
            for n in range(trials + 1)
        )
        for errors, p_value in enumerate(accumulate(pmf)):
            assert policy.passes_binomial_test(
                errors, trials, percent / 100, 0.005
            ) == (200 * p_value <= 1)


def test_binomial_test_handles_large_counts_without_overflow_or_underflow():
    error_counts = 0, 99_970_000, 99_980_000, 10**9
    outcomes = [
        policy.passes_binomial_test(errors, 10**9, 0.1, 0.005)
        for errors in error_counts
    ]
    assert outcomes == [True, True, False, False]


@pytest.mark.parametrize("fixed_sequence", [False, True])
def test_selected_threshold_rarely_exceeds_target_error_rate(fixed_sequence):
    # Error rate per confidence code, from 10 down; the cumulative rate exceeds 10% at code 5.
    error_rates = [0, 0.02, 0.05, 0.08, 0.15, 0.32, 0.4, 0.5, 0.7, 0.9]
    rng, thresholds = random.Random(0), []
    for _ in range(200):
        cumulative_errors = accumulate(
            rng.binomialvariate(100, rate) for rate in error_rates
        )
        counts_by_threshold = defaultdict(Counter)
        for step, count in enumerate(cumulative_errors):
            counts_by_threshold[10 - step].update(
                early=100 * (step + 1), early_false=count
            )
        thresholds.append(
            policy._find_lowest_passing_threshold(
                counts_by_threshold, 0.1, 0.05, fixed_sequence
            )
            or 11
        )
    assert sum(threshold <= 5 for threshold in thresholds) <= 0.05 * len(thresholds)
    assert thresholds.count(6) >= (0.85 if fixed_sequence else 0.6) * len(thresholds)
