"""Find the top-k directory entries that share a match key with a company, for any block size.

The search runs in two passes. The first is cheap: it scores the entries with the same name as the
inquiry or, for a hot name such as a chain's, the k branches with the most matching address fields.
The k-th best score so far is the threshold for the second pass, which most inquiries can skip:

- Postcode and city blocks are read only if an entry with another name could beat the threshold.
- For a hot name, only branches with a nearby street number are read if all fields must match.

Pairs are filtered where they are joined and pruned to k per inquiry before Spark sorts them.

Fagin, Lotem and Naor: Optimal aggregation algorithms for middleware, 2001.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from firmmatch.operators.inputs import (
    STANDARD_FIELDS,
    standardize,
    standardize_inquiries,
)
from firmmatch.operators.joins import splittable_join
from firmmatch.operators.keyed import aggregate
from firmmatch.operators.results import MINIMUM_CONFIDENCE
from firmmatch.operators.screening import (
    ADDRESS,
    CROWDED_ENTRIES,
    all_namesakes,
    by_street_number,
    cleared,
    crowded_names,
    improvable,
    marked_keys,
    marked_names,
    merit,
    namesake_pairs,
    neighbour_pairs,
    with_tallies,
)
from firmmatch.session import temporary_settings
from firmmatch.sources.scratch import run_with_metrics, staged
from firmmatch.validation import require_confidence, require_positive

_DISABLE_EMPTY_PROPAGATION_CONF = {
    "spark.sql.adaptive.optimizer.excludedRules": (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    )
}


def find_top_candidates(
    companies: DataFrame,
    directory: DataFrame,
    k: int = 1,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    crowded_entries: int = CROWDED_ENTRIES,
) -> tuple[DataFrame, int]:
    """Return the top ``k`` pairs per distinct inquiry and the number of pairs scored.

    Only pairs that meet ``minimum_confidence`` are returned. They are the rows ``best_candidates``
    would select from all pairs if block sizes were unlimited. With a ``minimum_confidence`` below
    5, an inquiry with fewer than ``k`` better pairs is compared with its entire postcode and city
    blocks, since even a dissimilar name there may rank highest.
    """
    require_positive(k=k)
    require_confidence(minimum_confidence)
    inquiries = staged(standardize_inquiries(companies))
    entries = standardize(directory, "duns")
    return find_top_entries(inquiries, entries, k, minimum_confidence, crowded_entries)


def find_top_entries(
    inquiries: DataFrame,
    entries: DataFrame,
    k: int,
    minimum_confidence: int,
    crowded_entries: int = CROWDED_ENTRIES,
    seed_pairs: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Run the ``find_top_candidates`` search on standardized inputs.

    ``inquiries`` is read several times. ``seed_pairs`` holds previously ranked pairs with other
    entries, which are included in the ranking from the first pass.
    """
    entries = _firsts(
        entries.select("duns", *STANDARD_FIELDS), ", ".join(STANDARD_FIELDS), k
    )
    entries = staged(with_tallies(entries))
    hot_names = crowded_names(entries, crowded_entries)
    inquiries = marked_names(inquiries.where("std_country IS NOT NULL"), hot_names)

    inquiry_side = _with_score_thresholds(inquiries, seed_pairs, k, minimum_confidence)
    entry_side = marked_names(entries, hot_names)
    best, first_pass_count = _merge_top_k(
        seed_pairs, all_namesakes(*_rekey_hot_names(inquiry_side, entry_side, k)), k
    )

    pending = improvable(_with_score_thresholds(inquiries, best, k, minimum_confidence))
    pending = staged(with_tallies(pending.drop("key", "crowded")))
    inquiry_side, entry_side = (marked_keys(df, hot_names) for df in (pending, entries))
    branch_pairs = namesake_pairs(
        *by_street_number(inquiry_side.where("crowded"), entry_side.where("crowded"))
    )
    best, second_pass_count = _merge_top_k(
        best, branch_pairs.unionByName(neighbour_pairs(inquiry_side, entry_side)), k
    )
    return best, first_pass_count + second_pass_count


def _with_score_thresholds(
    inquiries: DataFrame, best: DataFrame | None, k: int, minimum_confidence: int
) -> DataFrame:
    """Add each inquiry's score threshold (``bar``) and tie-breaker (``bar_duns``).

    A new pair must beat the inquiry's k-th best, or meet ``minimum_confidence`` if there is none.
    """
    min_score = merit(minimum_confidence, 0)
    if best is None:
        return inquiries.selectExpr("*", f"{min_score} AS bar", "NULL AS bar_duns")
    kth_best = best.where(f"candidate_no = {k}")
    thresholds = kth_best.selectExpr(
        "inquiry_id", f"{merit()} AS bar", "duns AS bar_duns"
    )
    joined = inquiries.join(thresholds, "inquiry_id", "left")
    return joined.selectExpr("* EXCEPT (bar)", f"coalesce(bar, {min_score}) AS bar")


def _merge_top_k(
    best: DataFrame | None, pairs: DataFrame, k: int
) -> tuple[DataFrame, int]:
    """Return the deduplicated top k of the existing and new pairs, and the number scored."""

    def merge_and_rank(new_pairs: DataFrame) -> DataFrame:
        scored = _top_k_per_batch(cleared(new_pairs), k)
        if best is not None:
            scored = scored.unionByName(best.drop("candidate_no"))
        window_spec = "PARTITION BY inquiry_id ORDER BY confidence_code DESC, name_score DESC, duns"
        ranked = scored.selectExpr(
            "*", f"dense_rank() OVER ({window_spec}) AS candidate_no"
        )
        return staged(ranked.where(f"candidate_no <= {k}").distinct())

    # AQE would otherwise prune a stage that turns out to be empty, losing its count metric.
    with temporary_settings(pairs.sparkSession, _DISABLE_EMPTY_PROPAGATION_CONF):
        top_pairs, metrics = run_with_metrics(merge_and_rank, pairs, pairs="count(1)")
    return top_pairs, metrics["pairs"]


def _top_k_per_batch(scored: DataFrame, k: int) -> DataFrame:
    """Keep the top k distinct scored pairs per inquiry within each Arrow batch.

    A window function sorts all of a task's rows before filtering, which would spill a hot key's
    pairs to disk. An inquiry's pairs are contiguous in the join output, so few survive pruning.
    """

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = {"confidence_code": False, "name_score": False, "duns": True}
        for batch in batches:
            pairs = batch.select(["inquiry_id", *order]).to_pandas().drop_duplicates()
            ranked = pairs.sort_values(list(order), ascending=list(order.values()))
            yield batch.take(
                ranked.groupby("inquiry_id", sort=False).head(k).index.to_numpy()
            )

    return scored.mapInArrow(prune_batches, scored.schema)


def _firsts(
    entries: DataFrame, partition_by: str, k: int, order: str = "duns"
) -> DataFrame:
    """Keep the first k rows per group. Among tied entries, only the k lowest ids can be top-k."""
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order}) AS _place"
    )
    return (
        entries.selectExpr("*", row_number_expr).where(f"_place <= {k}").drop("_place")
    )


def _rekey_hot_names(
    asked: DataFrame, held: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Rewrite the join keys of hot names in the inquiries (``asked``) and entries (``held``).

    Each affected inquiry then joins only to the k branches with the most matching address fields.
    """
    field_exprs = [
        f"if(getbit(_fields, {bit}) = 1, {field}, '')"
        for bit, field in enumerate(ADDRESS)
    ]
    subset_key = "concat({})".format(", '|', ".join(field_exprs))

    def explode_address_subsets(df: DataFrame, *keep: str) -> DataFrame:
        bitmasks = f"explode(sequence(0, {2 ** len(ADDRESS) - 1})) AS _fields"
        subsets = (
            df.where("crowded")
            .selectExpr("*", bitmasks)
            .where(f"{subset_key} IS NOT NULL")
        )
        return subsets.selectExpr(f"xxhash64(key, {subset_key}) AS part", *keep)

    inquiry_subsets = explode_address_subsets(
        asked, "inquiry_id", "bit_count(_fields) AS equal"
    )
    entry_subsets = _firsts(explode_address_subsets(held, "duns"), "part", k).hint(
        "merge"
    )
    matches = splittable_join(inquiry_subsets, entry_subsets, ["part"], "inner")
    matches = aggregate(matches, ["inquiry_id", "duns"], equal="max(equal)")
    top_matches = staged(
        _firsts(matches, "inquiry_id", k, "equal DESC, duns").drop("equal")
    )
    branch_key = "xxhash64(key, duns) AS key"
    hot_inquiries = asked.where("crowded").join(top_matches, "inquiry_id")
    hot_inquiries = hot_inquiries.selectExpr("* EXCEPT (key, duns)", branch_key)
    hot_entries = held.where("crowded").selectExpr("* EXCEPT (key)", branch_key)
    return (
        asked.where("NOT crowded").unionByName(hot_inquiries),
        held.where("NOT crowded").unionByName(hot_entries),
    )
