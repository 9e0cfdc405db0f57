"""Jaccard similarity join on name trigrams, using prefix filtering.

The similarity threshold bounds how many of a name's trigrams can be missing from a similar name.
With trigrams sorted by ascending frequency, the first shared trigram must fall in a short prefix of
each name, and the next in a short prefix of the remainder (Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection", 2008).
"""

from pyspark.sql import DataFrame

from firmmatch.functions.similarity import set_fingerprint, char_ngrams, jaccard
from firmmatch.operators.documents import with_pushdown_barrier
from firmmatch.operators.joins import splittable_join
from firmmatch.operators.keyed import aggregate
from firmmatch.operators.names.signatures import (
    PAIRS_PER_SHUFFLED_ROW,
    SIDES_EXPR,
    generate_signature_pairs,
)
from firmmatch.sources.scratch import checkpointed

_MAX_SHARED_GRAMS = 4

# Prevents floating-point error from pushing an integer bound just below its exact value.
_EPSILON = 1e-9


def similar_name_pairs(
    names: DataFrame,
    minimum_jaccard: float = 0.7,
    pairs_per_row: float = PAIRS_PER_SHUFFLED_ROW,
) -> DataFrame:
    """Return all same-country pairs of submitted and listed names that meet ``minimum_jaccard``.

    Pairs of identical names are excluded.
    """
    if not 0 < minimum_jaccard <= 1:
        raise ValueError(f"minimum_jaccard is {minimum_jaccard!r}; use a share above 0")
    id_expr = "substring(unhex(sha2(concat(country, '|', name), 256)), 1, 16) AS id"
    names = checkpointed(names.where("length(name) >= 3").selectExpr("*", id_expr))

    # Maximum fraction of unshared trigrams, for a single name and for the pair combined.
    name_diff_ratio = 1 - minimum_jaccard + _EPSILON
    pair_diff_ratio = (1 - minimum_jaccard) / (1 + minimum_jaccard) + _EPSILON

    members = _build_search_members(
        checkpointed(_order_trigrams_by_frequency(names)),
        name_diff_ratio,
        pair_diff_ratio,
    )
    pairs = generate_signature_pairs(
        _extend_trigram_signatures(members), _extend_trigram_signatures, pairs_per_row
    )
    hamming_distance = (
        "bit_count(record_even ^ entry_even) + bit_count(record_odd ^ entry_odd)"
    )
    min_unshared = f"greatest(abs(record_size - entry_size), {hamming_distance})"
    candidates = (
        pairs.where(
            f"{min_unshared} <= (record_size + entry_size) * {pair_diff_ratio}D"
        )
        .where("record_id != entry_id")
        .selectExpr("record_id", "entry_id")
        .distinct()
    )
    submitted = names.selectExpr("id AS record_id", "country", "name AS record_name")
    listed = names.selectExpr("id AS entry_id", "name AS directory_name")
    with_record_names = splittable_join(candidates, submitted, ["record_id"])
    scored_pairs = with_pushdown_barrier(
        splittable_join(with_record_names, listed, ["entry_id"]),
        jaccard=jaccard(
            char_ngrams("record_name", 3), char_ngrams("directory_name", 3)
        ),
    )
    return scored_pairs.where(f"jaccard >= {minimum_jaccard}D").selectExpr(
        "country", "record_name", "directory_name", "jaccard"
    )


def _order_trigrams_by_frequency(names: DataFrame) -> DataFrame:
    """Collect each name's trigrams into ``ordered``, by ascending frequency within its country.

    ``even`` and ``odd`` are the two halves of the trigram set's fingerprint.
    """
    keys = ["signature", "gram"]
    trigrams = names.selectExpr(
        "id",
        "xxhash64(country) AS signature",
        f"{SIDES_EXPR} AS sides",
        f"explode({char_ngrams('name', 3)}) AS gram",
    )
    with_frequency = splittable_join(
        trigrams, aggregate(trigrams, keys, holders="count(1)"), keys, "inner"
    )
    return aggregate(
        with_frequency,
        ["id", "signature", "sides"],
        ordered="sort_array(collect_list(struct(holders, gram))).gram",
    ).selectExpr(
        "*",
        "size(ordered) AS size",
        f"{set_fingerprint('filter(ordered, gram -> xxhash64(gram) % 2 = 0)')} AS even",
        f"{set_fingerprint('filter(ordered, gram -> xxhash64(gram) % 2 != 0)')} AS odd",
    )


def _build_search_members(
    name_trigrams: DataFrame, name_diff_ratio: float, pair_diff_ratio: float
) -> DataFrame:
    """Assign each name a budget of unshared trigrams (``spare``) for each of two searches.

    In any similar pair, at least one name is within the tighter ``pair_diff_ratio``. One search
    applies that bound to the listed name, the other to the submitted name. Names that share only a
    long phrase are then never paired, since in neither search do both prefixes reach its trigrams.
    """
    with_side = name_trigrams.selectExpr("*", "explode(sides) AS listed")
    with_budget = with_side.selectExpr(
        "*", "explode(array(false, true)) AS strict"
    ).selectExpr(
        "*", f"int(size * if(strict, {pair_diff_ratio}D, {name_diff_ratio}D)) AS spare"
    )
    # Pad all names with the same tokens so that signatures of short names can still be extended.
    padding = ", ".join(f"'#{i}'" for i in range(1, _MAX_SHARED_GRAMS))
    return with_budget.selectExpr(
        "xxhash64(signature, strict = listed) AS signature",
        "* EXCEPT (signature, sides, strict, ordered)",
        f"slice(concat(ordered, array({padding})), 1, spare + {_MAX_SHARED_GRAMS}) AS rest",
    )


def _extend_trigram_signatures(members: DataFrame) -> DataFrame:
    """Extend each signature with every trigram that could be the next one shared with a match."""
    prefix_grams = members.drop("split_cost").selectExpr(
        "*", "posexplode(slice(rest, 1, spare + 1)) AS (passed, gram)"
    )
    return prefix_grams.selectExpr(
        "xxhash64(signature, gram) AS signature",
        "* EXCEPT (signature, spare, rest, passed, gram)",
        "spare - passed AS spare",
        "slice(rest, passed + 2, size(rest)) AS rest",
        "if(size(rest) > spare + 1, spare - passed + 1, NULL) AS split_cost",
    )
