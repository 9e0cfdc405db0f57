"""Prune text pairs that share only a template, with no false negatives and no pair enumeration.

Pages from one site are similar enough to create oversized LSH forest branches, but not to be near
duplicates. Among such texts, a shingle is *common* if its document frequency is high. For a Jaccard
threshold t, a text is *distant* if less than 2t / (1 + t) of its shingles are common, so common
shingles alone cannot match it to another distant text. Two matching distant texts must therefore
share a rare shingle, and by prefix filtering their rarest shared shingle is in both prefixes. Those
shingles serve as the keys of new, small branches.

Xiao, Wang, Lin and Yu: Efficient similarity joins for near duplicate detection, 2008.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from firmmatch.llm import minhash
from firmmatch.llm.corpus import stored
from firmmatch.llm.lsh_forest import MEMBERSHIP_AGGREGATES
from firmmatch.operators.joins import lookup
from firmmatch.operators.keyed import aggregate

# Relax the bounds so that rounding errors cannot prune a pair exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


class DistantTexts(NamedTuple):
    """Distant ``nodes``, and (branch, node, members) rows where each matching pair shares a branch."""

    nodes: DataFrame
    branches: DataFrame


def find_distant_texts(
    texts: DataFrame, threshold: float, shingle_words: int, max_doc_freq: int
) -> DistantTexts:
    """Find distant (node, text) rows; a shingle is common if it is in over ``max_doc_freq`` rows."""
    shingle_sets = stored(
        texts.select("node", _shingles_column(shingle_words).alias("shingles"))
    )
    postings = shingle_sets.selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS branch"
    )
    common_shingles = aggregate(postings, ["branch"], holders="count(1)").where(
        f"holders > {max_doc_freq}"
    )
    rare_postings = lookup(
        postings, stored(common_shingles.select("branch")), ["branch"], "left_anti"
    )
    ranked = rare_postings.selectExpr(
        "*", "count(1) OVER (PARTITION BY branch) AS holders"
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY node ORDER BY holders, branch) - 1 AS rarer",
        "count(1) OVER (PARTITION BY node) AS n_rare",
    )
    # Minimum fraction of shared shingles for either text in a matching pair, and for the shorter one.
    min_overlap = threshold - _ROUNDING_TOLERANCE
    min_overlap_shorter = 2 * threshold / (1 + threshold) - _ROUNDING_TOLERANCE
    distant = ranked.where(f"1 - n_rare / size < {min_overlap_shorter}D")
    prefixes = stored(
        distant.where(
            f"rarer = 0 OR holders > 1 AND 1 - rarer / size >= {min_overlap}D"
        )
    )

    branch_stats = aggregate(
        prefixes, ["branch"], rest="max(1 - rarer / size)", **MEMBERSHIP_AGGREGATES
    )
    candidate_branches = branch_stats.where(
        f"members > 1 AND rest >= {min_overlap_shorter}D"
    )
    distinct_branches = aggregate(
        candidate_branches, list(MEMBERSHIP_AGGREGATES), branch="min(branch)"
    )
    branches = prefixes.join(distinct_branches, "branch").select(
        "branch", "node", "members"
    )
    return DistantTexts(prefixes.where("rarer = 0").select("node"), branches)


def _shingles_column(shingle_words: int) -> Column:
    @arrow_udf("array<long>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = minhash.iter_shingle_sets(texts, shingle_words)
        return pa.array(
            [hashes.view(np.int64) for hashes in shingle_sets], pa.list_(pa.int64())
        )

    return extract_shingles("text")
