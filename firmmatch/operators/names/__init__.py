"""Exact similarity joins between submitted names and listed (directory) names.

Both joins use signatures as blocking keys: similar names are guaranteed to share a signature, so
only names in the same signature group are compared. Common words cause skewed groups, which are
split further using signatures of the remainder of each name, without losing any matching pair.
"""

from firmmatch.operators.names.edits import near_name_pairs
from firmmatch.operators.names.signatures import PAIRS_PER_SHUFFLED_ROW, distinct_names
from firmmatch.operators.names.trigrams import similar_name_pairs

__all__ = [
    "PAIRS_PER_SHUFFLED_ROW",
    "distinct_names",
    "near_name_pairs",
    "similar_name_pairs",
]
