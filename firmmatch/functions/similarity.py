"""String similarity metrics. Lengths and edit distances are measured in code points."""

CLOSE_SIMILARITY_THRESHOLD = 70


def similarity(left: str, right: str) -> str:
    """Return normalized Levenshtein similarity as an integer percentage; 0 if either is null."""
    max_length = _max_length(left, right)
    return f"""CASE WHEN {left} IS NULL OR {right} IS NULL THEN 0
                    WHEN {left} = {right} THEN 100
                    ELSE 100L * ({max_length} - levenshtein({left}, {right})) div {max_length} END"""


def rate_similarity(left: str, right: str, known_similarity: str | None = None) -> str:
    """Rate two strings as A (equal), B (close), F (different) or Z (either is null).

    Without a precomputed similarity, the edit distance is bounded by the maximum allowed for a B.
    """
    if known_similarity:
        is_close = f"{known_similarity} >= {CLOSE_SIMILARITY_THRESHOLD}"
    else:
        max_edits = f"int({_max_length(left, right)} * {100 - CLOSE_SIMILARITY_THRESHOLD}L div 100)"
        is_close = f"levenshtein({left}, {right}, {max_edits}) >= 0"
    return f"""CASE WHEN {left} IS NULL OR {right} IS NULL THEN 'Z'
                    WHEN {left} = {right} THEN 'A'
                    WHEN {is_close} THEN 'B'
                    ELSE 'F' END"""


def is_match_rating(rating: str) -> str:
    """Check whether the rating is A (equal) or B (close)."""
    return f"({rating} IN ('A', 'B'))"


def common_prefix_length(left: str, right: str) -> str:
    """Return the length of the longest common prefix of two strings."""
    char_matches = f"zip_with(split({left}, ''), split({right}, ''), (one, other) -> one <=> other)"
    return f"least(int(array_position(array_append({char_matches}, false), false)) - 1, length({left}))"


def char_ngrams(text: str, size: int) -> str:
    """Return the distinct character n-grams of length ``size``."""
    return f"array_distinct(regexp_extract_all({text}, '(?s)(?=(.{{{size}}})).', 1))"


def set_fingerprint(items: str) -> str:
    """Hash a set to 64 bits. Hamming distance is a lower bound on the symmetric difference size."""
    return (
        f"aggregate({items}, 0L, (bits, item) -> bits | shiftleft(1L, hash(item) & 63))"
    )


def char_count_bitmap(text: str) -> str:
    """Build a 64-bit bitmap flagging first and second occurrences in 32 character buckets."""
    bit = "shiftleft(1L, ascii(letter) & 31)"
    merge_expr = f"(bits, letter) -> bits | {bit} | shiftleft(bits & {bit}, 32)"
    return f"coalesce(aggregate(split({text}, ''), 0L, {merge_expr}), 0L)"


def max_shared_chars(
    left_bitmap: str, left_length: str, right_bitmap: str, right_length: str
) -> str:
    """Return an upper bound on unedited characters: each one missing on one side costs an edit."""
    return f"""least({left_length} - bit_count({left_bitmap} & ~{right_bitmap}),
                     {right_length} - bit_count({right_bitmap} & ~{left_bitmap}))"""


def jaccard(left: str, right: str) -> str:
    """Return the Jaccard similarity of two arrays, or null if both are empty."""
    return f"try_divide(size(array_intersect({left}, {right})), size(array_union({left}, {right})))"


def _max_length(left: str, right: str) -> str:
    return f"greatest(length({left}), length({right}))"
