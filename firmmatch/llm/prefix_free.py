"""Prefix-free parsing and suffix sorting of byte strings within a single task.

A trigger is a short window with a small rolling hash. A phrase runs from one trigger to the end of
the next, so identical text splits into identical phrases regardless of position. No phrase suffix
longer than a trigger is a prefix of another. Text suffixes can therefore be ordered by their phrase
suffixes, with ties broken by the phrase sequences that follow. Only the dictionary of distinct
phrases and the parse need suffix arrays, and both are small for repetitive text.

Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun: Prefix-free parsing for building big BWTs, 2019.
"""

import numpy as np

from firmmatch.llm.features import HASH_MULTIPLIER, concat_ranges, run_start_mask

TRIGGER_BYTES = 8
# On average, one in this many windows is a trigger.
TRIGGER_SPACING = 48

_BYTES_PER_BATCH = 1 << 16


def rolling_hashes(data: bytes, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each ``width``-byte window from the hashes of its halves."""
    symbols = np.frombuffer(data, np.uint8) + np.uint64(1)
    hashes, hashed_width = symbols, 1
    for bit in f"{width:b}"[1:]:
        power = np.uint64(pow(int(HASH_MULTIPLIER), hashed_width, 2**64))
        hashes = hashes[:-hashed_width] * power + hashes[hashed_width:]
        hashed_width = 2 * hashed_width
        if bit == "1":
            hashes = hashes[:-1] * HASH_MULTIPLIER + symbols[hashed_width:]
            hashed_width = hashed_width + 1
    return hashes * HASH_MULTIPLIER


def find_phrase_bounds(
    data: bytes, spacing: int = TRIGGER_SPACING
) -> tuple[np.ndarray, np.ndarray]:
    """Return phrase start and end offsets. Adjacent phrases overlap by their shared trigger."""
    start_batches = [np.zeros(1, np.int64)]
    for offset in range(1, len(data), _BYTES_PER_BATCH):
        chunk = data[offset : offset + _BYTES_PER_BATCH + TRIGGER_BYTES - 1]
        is_trigger = rolling_hashes(chunk, TRIGGER_BYTES) <= (2**64 - 1) // spacing
        start_batches.append(offset + np.flatnonzero(is_trigger))
    starts = np.concatenate(start_batches)
    return starts, np.append(starts[1:] + TRIGGER_BYTES, len(data))


def sort_by_suffix(
    data: bytes, positions: np.ndarray, spacing: int = TRIGGER_SPACING
) -> np.ndarray:
    """Return ``positions`` sorted by the suffix of ``data`` that starts at each one."""
    starts, ends = find_phrase_bounds(data, spacing)
    phrases = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    dictionary = sorted(set(phrases))
    phrase_ids = {phrase: phrase_id for phrase_id, phrase in enumerate(dictionary)}
    parse = np.array([phrase_ids[phrase] for phrase in phrases])
    # The empty suffix after the last phrase sorts first.
    parse_ranks = np.append(rank_suffixes(parse, np.array([len(parse)])) + 1, 0)

    parse_indices = np.searchsorted(starts, positions, "right") - 1
    # Only rank the suffixes of phrases that contain a requested position.
    lengths = np.zeros(len(dictionary), np.int64)
    lengths[parse[parse_indices]] = (ends - starts)[parse_indices]
    phrase_bytes = b"".join(
        dictionary[phrase_id] for phrase_id in np.flatnonzero(lengths)
    )
    dictionary_ranks = rank_suffixes(np.frombuffer(phrase_bytes, np.uint8), lengths)

    shifts = (np.cumsum(lengths) - lengths)[parse] - starts
    suffix_ranks = dictionary_ranks[positions + shifts[parse_indices]]
    return positions[
        np.argsort(suffix_ranks * (len(parse) + 1) + parse_ranks[parse_indices + 1])
    ]


def rank_suffixes(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rank the suffixes of each of the concatenated strings. Equal suffixes share a rank.

    Uses prefix doubling, starting with as many symbols as fit in one integer. Each round sorts only
    the suffixes that are still tied and have symbols left.
    """
    count = len(symbols)
    remaining = -concat_ranges(-lengths, lengths)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_len = 62 // symbol_bits
    padded = np.append(symbols + np.int64(1), np.zeros(prefix_len, np.int64))
    keys = np.zeros(count, np.int64)
    for offset in range(prefix_len):
        keys = keys << symbol_bits | padded[offset : offset + count] * (
            remaining > offset
        )

    ranks = np.zeros(count, np.int64)
    tied = np.arange(count)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_group_start = run_start_mask(keys[order])
        prev_ranks = ranks[tied]
        ranks[tied] = (
            prev_ranks
            + _group_start_indices(is_group_start)
            - _group_start_indices(run_start_mask(prev_ranks))
        )
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        tied = tied[~is_singleton & (remaining[tied] >= prefix_len)]
        next_ranks = (ranks[np.minimum(tied + prefix_len, count - 1)] + 1) * (
            remaining[tied] > prefix_len
        )
        keys = ranks[tied] * (count + 1) + next_ranks
        prefix_len = 2 * prefix_len
    return ranks


def _group_start_indices(is_group_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_group_start)) * is_group_start)
