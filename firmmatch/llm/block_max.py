"""Exact nearest-neighbour search by cosine similarity, using a block-max inverted index.

Examples and posting lists are partitioned into blocks. A cell holds one term's postings within one
block, and only non-empty cells are stored. The dot product of a query's weights and the cell maxima
is an upper bound on the score of any example in the block. The block with the highest bound is
scored first, and blocks whose bound is below the current k-th best score are pruned.

Ding and Suel: Faster top-k document retrieval using block-max indexes, 2011.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from firmmatch.llm.features import gather, concat_ranges, run_start_mask

EXAMPLES_PER_BLOCK = 256

# Weights are quantized to multiples of this step, so their products sum exactly in any order.
_QUANTIZATION_STEP = 2.0**-24
# Cells with at least this many postings become dense rows, for batched matrix multiplication.
_DENSE_ROW_POSTINGS = EXAMPLES_PER_BLOCK // 8


class Entries(NamedTuple):
    """The nonzero entries of a sparse matrix, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "Entries":
        return Entries(*(gather(field, indices) for field in self))

    def where(self, mask: np.ndarray) -> "Entries":
        return self.take(np.flatnonzero(mask))


class _PostingsBlock:
    """The postings of up to ``EXAMPLES_PER_BLOCK`` examples, by cell. Cell -1 is always empty."""

    def __init__(self, postings: Entries):
        examples, terms, self._weights = postings.take(
            np.argsort(postings.columns, kind="stable")
        )
        self._places = (examples % EXAMPLES_PER_BLOCK).astype(np.uint8)
        starts = np.flatnonzero(run_start_mask(terms))
        self._sizes = np.append(np.diff(starts, append=len(terms)), 0).astype(np.int16)
        self.maxima = np.append(
            np.maximum.reduceat(self._weights, starts), np.float32(0)
        )

    def cosines(
        self, queries: Entries, active: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Return (active queries x examples) cosines; ``cells`` maps query columns to cells."""
        starts, lengths, row_indices, dense_rows = self._layout
        query_ids, columns, weights = queries.where(gather(active, queries.rows))
        query_ids = gather(np.cumsum(active) - 1, query_ids)
        n_active = np.count_nonzero(active)
        dense_queries = np.zeros(n_active * len(dense_rows))
        dense_queries[
            query_ids * len(dense_rows) + gather(gather(row_indices, cells), columns)
        ] = weights

        counts = gather(gather(lengths, cells), columns)
        query_ids, columns, weights = Entries(query_ids, columns, weights).where(
            counts > 0
        )
        sparse_cells = gather(cells, columns)
        counts = gather(lengths, sparse_cells)
        postings = concat_ranges(gather(starts, sparse_cells), counts)
        flat_indices = np.repeat(query_ids * EXAMPLES_PER_BLOCK, counts) + gather(
            self._places, postings
        )
        products = np.repeat(weights, counts) * gather(self._weights, postings)
        sparse_scores = np.bincount(
            flat_indices, products, n_active * EXAMPLES_PER_BLOCK
        )
        return dense_queries.reshape(n_active, -1) @ dense_rows + sparse_scores.reshape(
            n_active, -1
        )

    @cached_property
    def _layout(self) -> tuple[np.ndarray, ...]:
        """Per-cell posting offsets, sparse lengths and dense row indices, plus the dense rows.

        Row 0 is all zeros. Dense rows are built lazily to avoid serializing them with the index.
        """
        sizes = self._sizes.astype(np.int64)
        is_dense = sizes >= _DENSE_ROW_POSTINGS
        row_indices = np.cumsum(is_dense) * is_dense
        dense_rows = np.zeros((is_dense.sum() + 1, EXAMPLES_PER_BLOCK))
        dense_rows[np.repeat(row_indices, sizes), self._places] = self._weights
        dense_rows[0] = 0
        return np.cumsum(sizes) - sizes, sizes * ~is_dense, row_indices, dense_rows


class BlockMaxIndex:
    """An index of unit vectors given as (example, term, weight) entries, all weights positive."""

    def __init__(self, postings: Entries, n_terms: int):
        postings = postings._replace(
            values=_quantize_weights(postings.values).astype(np.float32)
        )
        posting_blocks = postings.rows // EXAMPLES_PER_BLOCK
        self._blocks, terms_by_block = [], []
        for block_id in range(posting_blocks.max(initial=0) + 1):
            block_postings = postings.where(posting_blocks == block_id)
            self._blocks.append(_PostingsBlock(block_postings))
            terms_by_block.append(np.flatnonzero(np.bincount(block_postings.columns)))
        sizes = np.array(list(map(len, terms_by_block)))
        terms = np.concatenate(terms_by_block)
        term_order = np.argsort(terms, kind="stable")
        self._firsts = np.searchsorted(terms[term_order], np.arange(n_terms + 1))
        block_ids = np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes)))
        self._homes = np.repeat(block_ids, sizes)[term_order]
        self._cells = concat_ranges(0 * sizes, sizes).astype(np.int32)[term_order]

    def nearest(self, queries: Entries, n_queries: int, k: int) -> Entries:
        """Return (query, example, cosine) for up to k nearest examples sharing a query term.

        Each query must be a unit vector with contiguous entries. Its results are sorted by
        descending cosine, with ties broken by the lower example ID.
        """
        terms = pa.array(queries.columns).dictionary_encode()
        columns = terms.indices.to_numpy().astype(np.int64)
        queries = Entries(queries.rows, columns, _quantize_weights(queries.values))
        cells = self._cells_of(terms.dictionary.to_numpy())
        starts = np.flatnonzero(run_start_mask(queries.rows))
        bounds = np.zeros((len(cells), n_queries))
        for block_id, block in enumerate(self._blocks):
            term_bounds = queries.values * gather(
                gather(block.maxima, cells[block_id]), columns
            )
            bounds[block_id, queries.rows[starts]] = np.add.reduceat(
                term_bounds, starts
            )

        is_best_block = np.arange(len(bounds))[:, None] == bounds.argmax(axis=0)
        # Running top-k cosines per query; column 0 holds the lowest, the pruning threshold.
        top_k = np.full((n_queries, k), _QUANTIZATION_STEP**2)
        hits = [queries.take(np.arange(0))]
        for pass_mask in (is_best_block, ~is_best_block):
            for block_id, block in enumerate(self._blocks):
                active = pass_mask[block_id] & (bounds[block_id] >= top_k[:, 0])
                if not active.any():
                    continue
                cosines = block.cosines(queries, active, cells[block_id])
                top_k[active] = np.partition(np.hstack([top_k[active], cosines]), -k)[
                    :, -k:
                ]
                rows, offsets = np.nonzero(cosines >= top_k[active, :1])
                examples = block_id * EXAMPLES_PER_BLOCK + offsets
                hits.append(
                    (np.flatnonzero(active)[rows], examples, cosines[rows, offsets])
                )
        candidates = Entries(*map(np.concatenate, zip(*hits)))
        candidates = candidates.where(candidates.values >= top_k[candidates.rows, 0])
        candidates = candidates.take(
            np.lexsort((candidates.columns, -candidates.values, candidates.rows))
        )
        return candidates.where(
            np.arange(len(candidates.rows))
            - np.searchsorted(candidates.rows, candidates.rows)
            < k
        )

    def _cells_of(self, terms: np.ndarray) -> np.ndarray:
        """Return a (blocks x terms) matrix of cell indices, with -1 where a term is absent."""
        starts = self._firsts.take(terms)
        counts = self._firsts.take(terms + 1) - starts
        indices = concat_ranges(starts, counts)
        cells = np.full((len(self._blocks), len(terms)), -1)
        cells[self._homes[indices], np.repeat(np.arange(len(terms)), counts)] = (
            self._cells[indices]
        )
        return cells


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    return np.maximum(np.rint(weights / _QUANTIZATION_STEP), 1) * _QUANTIZATION_STEP
