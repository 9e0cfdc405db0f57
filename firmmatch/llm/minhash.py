"""Task-local word shingling, MinHash labels and exact Jaccard similarity."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from firmmatch.llm.features import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    iter_text_batches,
    run_start_mask,
    mix_hash64,
)

# A label stores one byte per MinHash value, so it fits in a 64-bit integer.
LABEL_LENGTH = 8

_SHINGLES_PER_BATCH = 1024
_COLUMNS_PER_BATCH = 4096


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the distinct 64-bit word shingle hashes of each text.

    A text with fewer than ``shingle_size`` words has all of them hashed as one shingle.
    """
    for batch in iter_text_batches(texts):
        tokens = TokenizedTexts(batch)
        token_hashes = tokens.hashes()
        shingles = _hash_shingles(token_hashes, shingle_size)
        for start, end in pairwise(tokens.offsets.tolist()):
            if end - start >= shingle_size:
                text_shingles = np.sort(shingles[start : end - shingle_size + 1])
                yield text_shingles[run_start_mask(text_shingles)]
            else:
                yield _hash_shingles(token_hashes[start:end], end - start)


def labels(shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Return a shingle set's MinHash label for each tree, or no labels for an empty set.

    ``permutations`` comes from ``generate_permutations``.
    """
    if not len(shingles):
        return np.empty(0, np.int64)
    hashes = (shingles >> 32).astype(np.uint32) | 1
    min_hashes = np.min(
        [
            (hashes[start : start + _SHINGLES_PER_BATCH, None] * permutations).min(
                axis=0
            )
            for start in range(0, len(hashes), _SHINGLES_PER_BATCH)
        ],
        axis=0,
    )
    return (min_hashes * HASH_MULTIPLIER >> 56).astype(np.uint8).view("<i8")


def generate_permutations(n_trees: int) -> np.ndarray:
    """Return odd multipliers, each of which defines a permutation of the 32-bit integers."""
    seeds = np.arange(1, n_trees * LABEL_LENGTH + 1, dtype=np.uint64)
    return mix_hash64(seeds).astype(np.uint32) | 1


def jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the exact Jaccard similarity of two sets, or 0 if either is empty."""
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return intersection_size / max(len(left) + len(right) - intersection_size, 1)


def jaccard_matrix(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the exact Jaccard similarity of every (left, right) pair. Sets must be non-empty.

    Intersection sizes are the product of two incidence matrices over the shingles on both sides.
    """
    (left_values, left_rows), (right_values, right_rows) = _flatten_and_sort(
        left
    ), _flatten_and_sort(right)
    distinct_values = (
        values[run_start_mask(values)] for values in (left_values, right_values)
    )
    common_shingles = np.intersect1d(*distinct_values, assume_unique=True)
    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, len(common_shingles), _COLUMNS_PER_BATCH):
        columns = common_shingles[start : start + _COLUMNS_PER_BATCH]
        intersection_sizes += (
            _build_incidence_matrix(left_values, left_rows, len(left), columns)
            @ _build_incidence_matrix(right_values, right_rows, len(right), columns).T
        )
    size_sums = np.add.outer(list(map(len, left)), list(map(len, right)))
    return intersection_sizes / (size_sums - intersection_sizes)


def _hash_shingles(token_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    shingle_hashes = token_hashes
    for offset in range(1, shingle_size):
        shingle_hashes = shingle_hashes[:-1] * HASH_MULTIPLIER + token_hashes[offset:]
    return mix_hash64(shingle_hashes)


def _flatten_and_sort(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    values = np.concatenate(sets)
    order = np.argsort(values)
    return values[order], np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]


def _build_incidence_matrix(
    values: np.ndarray, row_indices: np.ndarray, n_rows: int, columns: np.ndarray
) -> np.ndarray:
    span = slice(
        np.searchsorted(values, columns[0]),
        np.searchsorted(values, columns[-1], "right"),
    )
    col_indices = np.searchsorted(columns, values[span])
    is_present = columns[col_indices] == values[span]
    matrix = np.zeros((n_rows, len(columns)), np.float32)
    matrix[row_indices[span][is_present], col_indices[is_present]] = 1
    return matrix
