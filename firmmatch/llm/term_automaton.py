"""Per-task lexical search: count terms, score texts and keep the top k results.

Texts are read as UTF-8 bytes with every separator normalized to a space. Each term in the automaton
is padded with a space on both sides, so only whole terms match.

Aho and Corasick: Efficient string matching: an aid to bibliographic search, 1975.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa

from firmmatch.llm.features import concat_ranges, run_start_mask

# Lowercase ASCII letters, keep digits and non-ASCII bytes, and map everything else to a space.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

# Approximate size of a scoring batch, measured in additions plus score matrix cells.
_CELLS_AT_ONCE = 1 << 20


class TermCounts(NamedTuple):
    """Sparse term frequencies: the ``count`` of each ``term`` in each ``text``, sorted by text."""

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray


class TermAutomaton:
    """Aho-Corasick matcher built from each item's distinct terms. Requires at least one term."""

    def __init__(self, item_terms: pa.ListArray):
        encoded = item_terms.flatten().dictionary_encode()
        self.n_items = len(item_terms)
        self.n_terms = len(encoded.dictionary)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(encoded.dictionary.to_pylist()):
            self._automaton.add_word(f" {term} ".encode().decode("latin-1"), term_id)
        self._automaton.make_automaton()

        term_ids = encoded.indices.to_numpy()
        self._items = item_terms.value_parent_indices().to_numpy()[
            np.argsort(term_ids, kind="stable")
        ]
        self._fan_out = np.bincount(term_ids)
        self._first_item = np.cumsum(self._fan_out) - self._fan_out

    def scan(self, texts: Sequence[bytes]) -> tuple[np.ndarray, TermCounts]:
        """Return each text's total term count and its frequencies of the items' terms."""
        padded = b" ".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE)
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        is_term_byte = np.frombuffer(padded, np.uint8) != ord(" ")
        term_ends = np.flatnonzero(is_term_byte[:-1] & ~is_term_byte[1:])
        lengths = np.diff(np.searchsorted(term_ends, text_ends), prepend=0)

        matches = chain.from_iterable(self._automaton.iter(padded.decode("latin-1")))
        match_ends, term_ids = np.fromiter(matches, np.int64).reshape(-1, 2).T
        flat_indices = np.searchsorted(text_ends, match_ends) * self.n_terms + term_ids
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        return lengths, TermCounts(*np.divmod(flat_indices, self.n_terms), counts)

    def scores(
        self, hits: TermCounts, term_scores: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sum term scores per text and item, yielding (text indices, text-by-item matrix) batches."""
        fan_out = self._fan_out[hits.term]
        is_text_start = run_start_mask(hits.text)
        text_starts = np.flatnonzero(is_text_start)
        batch_ids = (
            np.cumsum(fan_out + is_text_start * self.n_items)[text_starts]
            // _CELLS_AT_ONCE
        )
        for start, end in pairwise(
            [*text_starts[run_start_mask(batch_ids)], len(is_text_start)]
        ):
            batch = slice(start, end)
            text_indices = hits.text[batch][is_text_start[batch]]
            rows = np.cumsum(is_text_start[batch]) - 1
            items = self._items[
                concat_ranges(self._first_item[hits.term[batch]], fan_out[batch])
            ]
            flat_indices = np.repeat(rows * self.n_items, fan_out[batch]) + items
            totals = np.zeros(len(text_indices) * self.n_items, np.int64)
            np.add.at(
                totals, flat_indices, np.repeat(term_scores[batch], fan_out[batch])
            )
            yield text_indices, totals.reshape(len(text_indices), self.n_items)


class TopKDocuments:
    """Running top k documents per item, by descending score and then by id, with null ids last."""

    def __init__(self, n_items: int, k: int):
        self._k = k
        self._floors = np.ones(n_items, np.int64)
        self._offers: list[pa.Table] = []
        self._waiting = 0

    def offer(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        rows, items = np.nonzero(scores >= self._floors)
        if len(rows):
            candidates = {
                "item": items,
                "doc_id": doc_ids.take(rows),
                "score": scores[rows, items],
            }
            self._offers.append(pa.table(candidates))
            self._waiting += len(rows)
        if self._waiting > self._k * len(self._floors):
            self._settle()

    def batches(self) -> list[pa.RecordBatch]:
        """Return the top k (item, doc_id, score) rows for each item."""
        if self._waiting:
            self._settle()
        return [batch for table in self._offers for batch in table.to_batches()]

    def _settle(self) -> None:
        sort_keys = [
            ("item", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        ranked = pa.concat_tables(self._offers).combine_chunks().sort_by(sort_keys)
        items = ranked["item"].to_numpy()
        ranks = np.arange(len(items)) - np.searchsorted(items, items)
        is_kth = ranks == self._k - 1
        self._floors[items[is_kth]] = ranked["score"].to_numpy()[is_kth]
        self._offers, self._waiting = [ranked.filter(ranks < self._k)], 0
