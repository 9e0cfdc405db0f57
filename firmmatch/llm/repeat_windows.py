"""Task-local helpers that select, partition and compare windows to find repeated substrings.

A window is a string of ``width`` bytes. Its anchor (minimizer) is the smallest hash among its
substrings of a fixed shorter length. Identical windows share an anchor, as do most adjacent ones.
A run of windows with the same anchor forms a segment, which is shuffled as a single string.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from firmmatch.llm.features import concat_ranges, run_start_mask
from firmmatch.llm.prefix_free import find_phrase_bounds, rolling_hashes, sort_by_suffix

_WINDOWS_PER_BATCH = 1 << 14
# Keeps corpus phrases short enough that almost every 240-byte window contains a complete one.
_CORPUS_SPACING = 36


def find_complete_phrases(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and hashes of phrases with a trigger at both ends.

    These phrases parse the same way wherever they occur. A padding byte is prepended so that a
    trigger at offset 0 is also detected.
    """
    starts, ends = (
        bounds[1:-1] - 1 for bounds in find_phrase_bounds(b" " + text, _CORPUS_SPACING)
    )
    hashes = [
        xxh3_64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
    ]
    return starts, ends, np.array(hashes, np.uint64).view(np.int64)


def iter_candidate_spans(
    text: bytes, unique_hashes: np.ndarray, widths: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (width, start, end) spans whose windows contain no complete unique phrase.

    Every window that could repeat lies in exactly one span for its width.
    """
    starts, ends, hashes = find_complete_phrases(text)
    is_unique = np.isin(hashes, unique_hashes)
    for width in widths:
        is_boundary = is_unique & (ends - starts <= width)
        span_starts = np.append(0, starts[is_boundary] + 1)
        span_ends = np.append(ends[is_boundary] - 1, len(text))
        long_enough = span_ends - span_starts >= width
        yield from (
            (width, *span)
            for span in zip(
                span_starts[long_enough].tolist(), span_ends[long_enough].tolist()
            )
        )


def iter_anchored_segments(
    data: bytes, width: int, anchor_bytes: int, reference: bytes | None = None
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (start, anchor, bytes) segments that cover each window of ``data`` exactly once.

    If ``reference`` is given, substrings that do not occur in it are preferred as anchors.
    """
    for offset in range(0, len(data) - width + 1, _WINDOWS_PER_BATCH):
        chunk = data[offset : offset + _WINDOWS_PER_BATCH + width - 1]
        hashes = rolling_hashes(chunk, anchor_bytes)
        if reference:
            in_reference = np.isin(hashes, rolling_hashes(reference, anchor_bytes))
            hashes = np.where(in_reference, hashes >> 1, ~(hashes >> 1))
        anchors = _sliding_minima(hashes.view(np.int64), width - anchor_bytes + 1)
        run_starts = np.flatnonzero(run_start_mask(anchors)).tolist()
        for start, end in zip(run_starts, [*run_starts[1:], len(anchors)]):
            yield offset + start, int(anchors[start]), chunk[start : end + width - 1]


def may_have_internal_repeat(segment: bytes, width: int) -> bool:
    """Check whether a segment could contain two identical windows.

    This is only possible if the overlap shared by all its windows occurs twice in the segment.
    """
    overlap = segment[len(segment) - width : width]
    return segment.find(overlap) != segment.rfind(overlap)


def find_repeated_ranges(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, ...]:
    """Return the text indices, starts and ends of runs of windows that repeat in ``texts``.

    Identical windows are adjacent in suffix order, so neighbours are compared byte by byte.
    """
    data = b"".join(texts)
    lengths = np.array(list(map(len, texts)))
    offsets = np.cumsum(lengths) - lengths
    order = sort_by_suffix(data, concat_ranges(offsets, lengths - width + 1))

    windows = sliding_window_view(np.frombuffer(data, np.uint8), width)
    is_repeated = np.zeros(len(data) + 1, bool)
    for start in range(0, len(order), _WINDOWS_PER_BATCH):
        positions = order[start : start + _WINDOWS_PER_BATCH + 1]
        batch = windows[positions]
        equals_next = (batch[1:] == batch[:-1]).all(axis=1)
        is_repeated[positions[1:][equals_next]] = is_repeated[
            positions[:-1][equals_next]
        ] = True

    bounds = np.flatnonzero(np.diff(is_repeated, prepend=False))
    text_indices = np.searchsorted(offsets, bounds[::2], "right") - 1
    return (
        text_indices,
        bounds[::2] - offsets[text_indices],
        bounds[1::2] - offsets[text_indices] + width - 1,
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
