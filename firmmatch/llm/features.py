"""NumPy helpers for extracting character and word features from text batches on executors."""

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in batches of this size so the arrays fit in the CPU cache.
_BATCH_BYTES = 1 << 18

# An odd multiplier with well-distributed bits, and its inverse modulo 2**64.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


def iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    """Yield the texts in order in small batches, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False) + 1)
    batch_starts = np.flatnonzero(run_start_mask(end_offsets // _BATCH_BYTES)).tolist()
    for start, end in zip(batch_starts, [*batch_starts[1:], len(texts)]):
        yield texts[start:end].to_pylist()


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]``, assuming in-bounds indices. Wrap mode is over twice as fast."""
    return values.take(indices, mode="wrap")


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 hash in which each output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * HASH_MULTIPLIER
    return values ^ (values >> 32)


def to_normalized_code_points(
    texts: Sequence[str], categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and text offsets (each text's start, plus the final end).

    Characters outside the given Unicode categories map to 0. Each text is zero-padded on both ends.
    """
    code_points = np.frombuffer(f" {'  '.join(texts)} ".encode("utf-32-le"), np.uint32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(unique_code_points[-1] + 1, np.uint64)
    lookup_table[unique_code_points] = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else 0
        for char in map(chr, unique_code_points)
    ]
    return lookup_table.take(code_points), np.cumsum(
        [0, *(len(text) + 2 for text in texts)]
    )


class TokenizedTexts:
    """A batch of texts tokenized into case-insensitive words (runs of letters, marks and digits).

    The words of text i have indices from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    def __init__(self, texts: Sequence[str]):
        code_points, text_offsets = to_normalized_code_points(texts, "LMN")
        word_boundaries = np.flatnonzero(run_start_mask(code_points != 0))
        self._starts = word_boundaries[1::2]
        self._ends = word_boundaries[2::2]
        self.offsets = np.searchsorted(self._starts, text_offsets)
        # A substring's polynomial hash is the difference of two prefix sums, shifted to position 0.
        self._sums = np.cumsum(
            code_points * np.cumprod(np.full(len(code_points), HASH_MULTIPLIER))
        )
        self._moves = np.cumprod(np.full(len(code_points), _HASH_MULTIPLIER_INVERSE))[
            self._starts
        ]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def lengths(self) -> np.ndarray:
        return self._ends - self._starts

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` characters."""
        ends = (
            self._ends
            if prefix_length is None
            else np.minimum(self._ends, self._starts + prefix_length)
        )
        return mix_hash64(
            (self._sums[ends - 1] - self._sums[self._starts - 1]) * self._moves
        )
