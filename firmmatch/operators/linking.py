"""One-to-one record linkage between two account datasets, using only name and address.

Two accounts form a candidate pair if they share a blocking key, regardless of block size, and meet
the confidence threshold. Pairs are linked greedily, best first. For large blocks they are also
*generated* best first, so linked accounts are excluded from the search for weaker pairs. Name-only
matches, the weakest and by far the most numerous for a business chain, are never listed as pairs.
"""

from functools import reduce

from pyspark.sql import DataFrame

from firmmatch.operators import screening
from firmmatch.operators.inputs import (
    STANDARD_FIELDS,
    select_company_inputs,
    standardize,
)
from firmmatch.operators.keyed import aggregate
from firmmatch.operators.matching import EQUAL_NAME
from firmmatch.operators.pairing import (
    link_greedily,
    link_by_rank,
    get_unlinked_members,
)
from firmmatch.operators.results import MINIMUM_CONFIDENCE
from firmmatch.sources.scratch import run_with_metrics, staged
from firmmatch.validation import CONFIDENCE_CODES, require_confidence

# Several confidence codes are searched in one pass if they fit this per-class pair budget.
_PAIRS_PER_CLASS = 50


def link_accounts(
    left: DataFrame,
    right: DataFrame,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    crowded_entries: int = screening.CROWDED_ENTRIES,
) -> DataFrame:
    """Link accounts, returning (left_source_id, right_source_id, confidence_code, name_score).

    ``source_id`` must be unique and non-null on each side. Pairs are ranked by confidence, then
    name score, then left and right ID, and are linked unless either account is already linked.
    Each unlinked account gets a row in which the other columns are null.
    """
    require_confidence(minimum_confidence)
    unlinked = staged(
        _assign_equivalence_classes(left, is_left=True).unionByName(
            _assign_equivalence_classes(right, is_left=False)
        )
    )
    class_features = screening.with_tallies(unlinked.drop("id").distinct())
    classes, metrics = run_with_metrics(staged, class_features, classes="count(1)")
    frequent_names = screening.crowded_names(
        classes.where("NOT is_left"), crowded_entries
    )
    unlinked = unlinked.select("id", "is_left", "class", "std_country", "std_name")
    links = []

    def record_links(new_links: DataFrame) -> None:
        nonlocal unlinked
        links.append(new_links)
        unlinked = staged(get_unlinked_members(unlinked, new_links))

    highest = CONFIDENCE_CODES[-1]
    while highest >= minimum_confidence:
        if links:
            classes = staged(
                classes.join(unlinked.select("class").distinct(), "class", "left_semi")
            )
        keys = screening.marked_keys(classes, frequent_names)
        pair_budget = _PAIRS_PER_CLASS * metrics["classes"]
        lowest = _choose_confidence_cutoff(
            keys, range(minimum_confidence, highest + 1), pair_budget
        )
        edges = _edges(keys, lowest)
        if lowest <= EQUAL_NAME <= highest:
            record_links(
                link_greedily(
                    edges.where(f"weight.confidence_code > {EQUAL_NAME}"), unlinked
                )
            )
            record_links(staged(link_by_rank(_match_by_name_only(unlinked))))
            edges = edges.where(f"weight.confidence_code <= {EQUAL_NAME}")
        record_links(link_greedily(edges, unlinked))
        highest = lowest - 1

    linked_rows = reduce(DataFrame.unionByName, links).selectExpr(
        "left_id AS left_source_id", "right_id AS right_source_id", "weight.*"
    )
    unlinked_rows = unlinked.selectExpr(
        "if(is_left, id, NULL) AS left_source_id",
        "if(is_left, NULL, id) AS right_source_id",
    )
    return linked_rows.unionByName(unlinked_rows, allowMissingColumns=True)


def _assign_equivalence_classes(accounts: DataFrame, is_left: bool) -> DataFrame:
    """Assign one class to same-side accounts that standardize identically, as they share pairs."""
    standardized = standardize(
        select_company_inputs(accounts), "source_id AS id", f"{is_left} AS is_left"
    )
    class_key = f"to_json(struct(is_left, {', '.join(STANDARD_FIELDS)}))"
    return standardized.selectExpr(
        "*", f"unhex(left(sha2({class_key}, 256), 32)) AS class"
    )


def _generate_class_pairs(
    keys: DataFrame, lowest: int, by_name_alone: bool = False
) -> DataFrame:
    """Generate class pairs that may reach confidence ``lowest``; name-only pairs are optional."""
    name_threshold = lowest if by_name_alone else max(lowest, EQUAL_NAME + 1)
    threshold_expr = f"if(key_kind = 'name', {name_threshold}, {lowest})"
    left_keys = keys.where("is_left").selectExpr(
        "* EXCEPT (class)",
        "class AS inquiry_id",
        f"{screening.merit(threshold_expr, 0)} AS bar",
        "NULL AS bar_duns",
    )
    right_keys = keys.where("NOT is_left").withColumnRenamed("class", "duns")
    same_name_pairs = screening.namesake_pairs(
        *screening.by_street_number(left_keys, right_keys)
    )
    return same_name_pairs.unionByName(screening.neighbour_pairs(left_keys, right_keys))


def _choose_confidence_cutoff(keys: DataFrame, codes: range, pair_budget: int) -> int:
    """Return the lowest cutoff whose pairs fit the budget, or the highest code if none does."""
    if len(codes) == 1:
        return codes[0]
    pairs = _generate_class_pairs(keys, codes[0], by_name_alone=True)
    pair_counts = aggregate(pairs, ["bound"], cost="count(1)").collect()

    def estimate_cost(code: int) -> int:
        # Count each pair twice, since linking ranks it for both of its classes.
        return 2 * sum(
            n for bound, n in pair_counts if bound >= code * screening.MERIT_PER_CODE
        )

    return next(
        (code for code in codes if estimate_cost(code) <= pair_budget), codes[-1]
    )


def _edges(keys: DataFrame, lowest: int) -> DataFrame:
    edges = screening.cleared(_generate_class_pairs(keys, lowest)).selectExpr(
        "inquiry_id AS left_class",
        "duns AS right_class",
        "struct(confidence_code, name_score) AS weight",
    )
    return staged(edges.distinct())


def _match_by_name_only(unlinked: DataFrame) -> DataFrame:
    """Key unlinked accounts by country and name. Assumes all stronger pairs are already linked."""
    return unlinked.selectExpr(
        "*",
        "concat(std_country, '|', std_name) AS queue",
        f"struct({EQUAL_NAME} AS confidence_code, 100D AS name_score) AS weight",
    ).where("queue IS NOT NULL")
