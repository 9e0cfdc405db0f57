"""Similarity join for names within an edit distance of two.

Each listed name is split into four segments. Two edits leave at least two segments intact, so its
signatures are formed by omitting each pair of segments. A submitted name probes every offset to
which two edits could shift the intact segments (based on Li et al., "Pass-Join", 2011). Listed
names of similar length share segment boundaries, so a single probe covers all of them.
"""

from itertools import combinations

from pyspark.sql import DataFrame

from firmmatch.functions.similarity import (
    common_prefix_length,
    set_fingerprint,
    char_ngrams,
)
from firmmatch.operators.joins import splittable_join
from firmmatch.operators.keyed import aggregate
from firmmatch.operators.names.signatures import (
    PAIRS_PER_SHUFFLED_ROW,
    SIDES_EXPR,
    generate_signature_pairs,
)
from firmmatch.sources.scratch import checkpointed, staged

_NUM_SEGMENTS = 4

# Comparison cost grows quadratically with name length and is twice the base cost at this length.
_LONG_NAME_LENGTH = 50

_MEMBER_COLUMNS = ("listed", "country", "name", "holders", "bits")


def near_name_pairs(
    names: DataFrame, pairs_per_row: float = PAIRS_PER_SHUFFLED_ROW
) -> DataFrame:
    """Return all same-country pairs of submitted and listed names at edit distance one or two."""
    names = checkpointed(
        names.selectExpr("*", f"{set_fingerprint(char_ngrams('name', 2))} AS bits")
    )
    members = names.selectExpr("*", f"explode({SIDES_EXPR}) AS listed").selectExpr(
        "*",
        "if(listed, entries, records) AS holders",
        "xxhash64(country) AS signature",
        "name AS rest",
    )
    # Below this many listed names, comparing a submitted name to all of them beats splitting it.
    split_cost = (
        f"{_max_signature_count(listed=False)} / {_pair_cost_expr('max(length(name))')}"
    )
    skew_condition = f"count(1) > {pairs_per_row}D * greatest({split_cost}, 1)"
    pairs = generate_signature_pairs(
        _generate_gap_signatures(members),
        _refine_signatures,
        pairs_per_row,
        skew_condition,
    )

    # Each edit removes at most two bigrams and adds at most two.
    distance_expr = """if(record_country = entry_country
                     AND bit_count(record_bits & ~entry_bits) <= 4
                     AND bit_count(entry_bits & ~record_bits) <= 4,
                     levenshtein(record_name, entry_name, 2), -1)"""
    scored_pairs = pairs.selectExpr(
        "record_country AS country",
        "record_name",
        "entry_name AS directory_name",
        f"{distance_expr} AS distance",
        "record_holders AS records",
        "entry_holders AS entries",
    )
    return scored_pairs.where("distance > 0").distinct()


def _gap_patterns(listed: bool) -> list[tuple[int, ...]]:
    """Enumerate the two-gap patterns as (from_1, to_1, from_2, to_2, growth, leeway) tuples.

    Bounds are segment indices. The first gap's length changes by ``growth``, and the second's by up
    to ``leeway`` in either direction. Adjacent segments merge into the second gap, which can absorb
    both edits; non-adjacent segments absorb one edit each.
    """
    gap_edits = 0 if listed else 1
    patterns = []
    for first, second in combinations(range(_NUM_SEGMENTS), 2):
        if second == first + 1:
            patterns.append((first, first, first, second + 1, 0, 2 * gap_edits))
        else:
            bounds = (first, first + 1, second, second + 1)
            patterns += [
                (*bounds, growth, gap_edits)
                for growth in range(-gap_edits, gap_edits + 1)
            ]
    return patterns


def _max_signature_count(listed: bool) -> int:
    return sum(2 * leeway + 1 for *_, leeway in _gap_patterns(listed))


def _length_bucket_expr(length: str) -> str:
    """Return SQL for a listed name's length bucket: its length rounded down by less than 20%."""
    return f"({length} - ({length}) % CASE WHEN {length} >= 16 THEN 4 WHEN {length} >= 8 THEN 2 ELSE 1 END)"


def _pair_cost_expr(length: str) -> str:
    return f"(1 + power({length} / {_LONG_NAME_LENGTH}, 2))"


def _generate_gap_signatures(members: DataFrame) -> DataFrame:
    """Hash the parts of ``rest`` outside two gaps, and keep the gap contents as the new ``rest``.

    The suffix after the second gap is indexed from the end of the string, so that gap absorbs any
    length in excess of the length bucket (``span``).
    """
    nearby_buckets = ", ".join(
        _length_bucket_expr(f"size + {delta}") for delta in range(-2, 3)
    )
    bucketed = members.selectExpr("*", "length(rest) AS size").selectExpr(
        "*",
        f"explode(if(listed, array({_length_bucket_expr('size')}), array_distinct(array({nearby_buckets})))) AS span",
    )
    listed_patterns, submitted_patterns = (
        ", ".join(f"struct{pattern}" for pattern in _gap_patterns(listed))
        for listed in (True, False)
    )
    with_patterns = bucketed.selectExpr(
        "*",
        f"""inline(if(listed, array({listed_patterns}), array({submitted_patterns})))
            AS (from_1, to_1, from_2, to_2, growth, leeway)""",
    ).where(
        f"span BETWEEN {_length_bucket_expr('size - growth - leeway')} AND size - growth + leeway"
    )
    with_offsets = with_patterns.selectExpr(
        "*",
        f"int(span * from_1 div {_NUM_SEGMENTS}) AS start_1",
        f"int(span * to_1 div {_NUM_SEGMENTS}) + growth AS end_1",
        f"int(span * from_2 div {_NUM_SEGMENTS}) + growth AS start_2",
        f"int(span * to_2 div {_NUM_SEGMENTS}) + size - span AS end_2",
    ).where("span > 0 AND start_1 <= end_1 AND start_2 <= end_2")

    def substring_expr(start: str, end: str) -> str:
        return f"substring(rest, {start} + 1, {end} - {start})"

    # Once the listed names have only two characters left, nearly every pair in a group matches.
    listed_rest_length = "end_1 - start_1 + end_2 - start_2 - size + span"
    fan_out = f"if(listed, {_max_signature_count(listed=True)}, {_max_signature_count(listed=False)})"
    return with_offsets.selectExpr(
        f"""xxhash64(signature, span, from_1, to_2, {substring_expr('0', 'start_1')},
                     {substring_expr('end_1', 'start_2')}, {substring_expr('end_2', 'size')}) AS signature""",
        *_MEMBER_COLUMNS,
        f"concat({substring_expr('start_1', 'end_1')}, {substring_expr('start_2', 'end_2')}) AS rest",
        f"if({listed_rest_length} > 2, {fan_out} / {_pair_cost_expr('length(name)')}, NULL) AS split_cost",
    )


def _refine_signatures(members: DataFrame) -> DataFrame:
    """Trim each group's common prefix and suffix from ``rest``, then generate finer signatures.

    Trimming preserves edit distances. It separates names that share a long phrase in a single
    iteration, instead of repeatedly halving the phrase.
    """
    affix_lengths = aggregate(
        members,
        ["signature"],
        head=common_prefix_length("min(rest)", "max(rest)"),
        tail=common_prefix_length("min(reverse(rest))", "max(reverse(rest))"),
        most="greatest(min(length(rest)) - 1, 0)",
    )
    trim_lengths = staged(
        affix_lengths.selectExpr(
            "signature", "least(head, most) AS head", "least(head + tail, most) AS cut"
        )
    )
    trimmed = splittable_join(members, trim_lengths, ["signature"]).selectExpr(
        "signature",
        *_MEMBER_COLUMNS,
        "substring(rest, head + 1, length(rest) - cut) AS rest",
    )
    return _generate_gap_signatures(trimmed)
