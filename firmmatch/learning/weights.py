"""Unsupervised estimation of match weights for address fields.

Implements the Fellegi-Sunter model ("A Theory for Record Linkage", 1969), fitted by
expectation-maximization (EM).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firmmatch.functions.similarity import is_match_rating
from firmmatch.operators.blocking import DirectoryIndex, generate_candidate_pairs
from firmmatch.operators.inputs import deduplicate_records, with_inquiry_id
from firmmatch.operators.keyed import aggregate
from firmmatch.operators.matching import ADDRESS_SLOTS, score_candidates
from firmmatch.schemas import INQUIRY_FIELDS

FIELDS = tuple(field.removeprefix("std_") for field in ADDRESS_SLOTS.values())

_WEIGHTS_SCHEMA = (
    "field_name string, m_probability double, u_probability double, match_share double"
)


def count_agreement_patterns(records: DataFrame, index: DirectoryIndex) -> DataFrame:
    """Count ``pairs`` of a record and a same-named directory entry by address agreement pattern.

    Each of the ``FIELDS`` is 1 if it agrees, -1 if it disagrees and 0 if it is missing.
    """
    inquiries = aggregate(
        deduplicate_records(records), INQUIRY_FIELDS, records="count(1)"
    )
    pairs = generate_candidate_pairs(
        with_inquiry_id(inquiries), index, "inquiry_id", "records"
    )
    agreement_exprs = [
        f"CASE WHEN {is_match_rating(component)} THEN 1 WHEN {component} = 'F' THEN -1 ELSE 0 END AS {field}"
        for component, field in zip(ADDRESS_SLOTS, FIELDS)
    ]
    return aggregate(
        score_candidates(pairs.where("by_name")), agreement_exprs, pairs="sum(records)"
    )


def estimate_agreement_weights(patterns: DataFrame, iterations: int = 20) -> DataFrame:
    """Estimate each field's agreement probability for matching (m) and non-matching (u) sites.

    Pairs with the same pattern get the same weight, and five fields have at most 243 patterns
    regardless of the number of pairs. The data is therefore read once, and EM runs on the counts.
    """
    pattern_counts = np.array(
        sorted(patterns.select(*FIELDS, "pairs").collect()), dtype=float
    )
    if not len(pattern_counts):
        return patterns.sparkSession.createDataFrame([], _WEIGHTS_SCHEMA)
    agree = pattern_counts[:, :-1] > 0
    disagree = pattern_counts[:, :-1] < 0
    pair_counts = pattern_counts[:, -1]

    def likelihood(probabilities: np.ndarray) -> np.ndarray:
        return np.where(
            agree, probabilities, np.where(disagree, 1 - probabilities, 1)
        ).prod(axis=1)

    def smoothed_agreement(weights: np.ndarray) -> np.ndarray:
        return (0.5 + weights @ agree) / (1 + weights @ (agree | disagree))

    prior = 0.1
    m = np.full(len(FIELDS), 0.9)
    u = np.full(len(FIELDS), 0.1)
    for _ in range(iterations):
        joint_match = prior * likelihood(m)
        posterior = joint_match / (joint_match + (1 - prior) * likelihood(u))
        prior = np.average(posterior, weights=pair_counts)
        m = smoothed_agreement(pair_counts * posterior)
        u = smoothed_agreement(pair_counts * (1 - posterior))

    priors = np.full(len(FIELDS), prior)
    weights = {
        "field_name": FIELDS,
        "m_probability": m,
        "u_probability": u,
        "match_share": priors,
    }
    return patterns.sparkSession.createDataFrame(pa.table(weights), _WEIGHTS_SCHEMA)
