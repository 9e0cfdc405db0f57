"""Mix sources to target weights by allocating a token budget hierarchically.

The tree's levels are domain, language and source, with sources as leaves. Each node splits its quota
among its children by weight. A child's shortfall is redistributed to its siblings, and to other
branches only once all siblings are exhausted. Each leaf is then sampled in epochs, each with its own
seeded random order, until its quota is met. No Python runs on the executors, and no text is
shuffled as long as the leaf table is small enough to broadcast.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    create_map,
    desc,
    expr,
    floor,
    lag,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from firmmatch.llm.corpus import TEXT, stored
from firmmatch.operators.joins import lookup
from firmmatch.operators.keyed import aggregate
from firmmatch.sources.scratch import run_with_metrics
from firmmatch.validation import require_columns, require_positive

WORD_COUNT = rf"regexp_count({TEXT}, r'\S+')"

_LEVELS = ["domain", "lang", "source"]
# A leaf's sampling order is split into slices of about this many documents; only one is sorted.
_DOCUMENTS_PER_SLICE = 1000


@dataclass(frozen=True)
class Recipe:
    """The target data mixture. Weights are relative among siblings and default to 1.

    Sources without an entry in ``source_domains`` belong to ``other_domain``. No document is
    sampled more than ``max_epochs`` times.
    """

    source_domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    other_domain: str = "other"
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        require_positive(max_epochs=self.max_epochs)
        for name, weight in chain(*(self._weights(level).items() for level in _LEVELS)):
            if not (isfinite(weight) and weight >= 0):
                raise ValueError(
                    f"the weight of {name} is {weight!r}; use a number of at least 0"
                )

    def domain(self, source: Column) -> Column:
        return _lookup_with_default(source, self.source_domains, self.other_domain)

    def weight(self, level: str) -> Column:
        return _lookup_with_default(col(level), self._weights(level), 1.0).cast(
            "double"
        )

    def _weights(self, level: str) -> Mapping[str, float]:
        weights_by_level = (
            self.domain_weights,
            self.language_weights,
            self.source_weights,
        )
        return weights_by_level[_LEVELS.index(level)]


def mix_sources(
    documents: DataFrame,
    recipe: Recipe,
    budget: int | None = None,
    token_count_expr: str = WORD_COUNT,
) -> DataFrame:
    """Sample ``budget`` tokens (by default the corpus total) in the recipe's proportions.

    Returns one row each time a document is sampled: its columns, ``domain``, ``n_tokens``, a
    zero-based ``epoch``, and ``position``, the sort key within an epoch. These overwrite input
    columns of the same names. ``token_count_expr`` is a SQL expression or column name for a
    document's length. Each leaf contributes the shortest prefix of its epochs that meets its quota,
    so it may overshoot by part of one document; texts are never truncated. If total capacity is
    below the budget, so is the result.

    A null language is treated as ``und`` and a null source as ``unknown``. Documents without tokens,
    such as null or empty texts, are never sampled. Duplicate rows share a position in every epoch
    and are sampled together. Ids may be null, and empty input returns no rows.
    """
    require_columns(documents, ["doc_id", "text", "lang", "source"])
    source = expr("coalesce(source, 'unknown')")
    keyed_docs = documents.select(
        recipe.domain(source).alias("domain"),
        expr("coalesce(lang, 'und') AS lang"),
        source.alias("source"),
        expr(f"bigint({token_count_expr}) AS n_tokens"),
        xxhash64("doc_id", "text").alias("identity"),
        struct("*").alias("document"),
    )
    token_counts = stored(keyed_docs.drop("document")).where("n_tokens > 0")
    leaves = aggregate(
        token_counts, _LEVELS, supply="sum(n_tokens)", documents="count(1)"
    )
    plan = stored(
        allocate_leaf_quotas(leaves, recipe, budget).selectExpr(
            *_LEVELS,
            "int(quota div supply) AS whole_epochs",
            "quota % supply AS rest",
            f"ceil(documents / {_DOCUMENTS_PER_SLICE}) AS slices",
        )
    )
    plan_with_cutoffs = stored(
        plan.join(
            _find_partial_epoch_cutoffs(token_counts, plan, recipe.seed),
            _LEVELS,
            "left",
        )
    )

    in_partial_epoch = _shuffle_position(recipe.seed, "whole_epochs") <= col(
        "last_position"
    )
    n_epochs = col("whole_epochs") + when(in_partial_epoch, 1).otherwise(0)
    sampled_docs = lookup(keyed_docs, plan_with_cutoffs, _LEVELS, "inner").select(
        "*", posexplode(array_repeat(lit(0), when(col("n_tokens") > 0, n_epochs)))
    )
    added_cols = {
        "domain": col("domain"),
        "n_tokens": col("n_tokens"),
        "epoch": col("pos"),
        "position": _shuffle_position(recipe.seed, "pos"),
    }
    passthrough_cols = [
        name for name in documents.columns if name.lower() not in added_cols
    ]
    return sampled_docs.select(
        *(col("document")[name].alias(name) for name in passthrough_cols),
        *(value.alias(name) for name, value in added_cols.items()),
    )


def allocate_leaf_quotas(
    leaves: DataFrame, recipe: Recipe, budget: int | None = None
) -> DataFrame:
    """Add a token ``quota`` column to (domain, lang, source, supply) rows, one per leaf.

    Quotas are integers that sum to the budget, or to the tree's total capacity if that is lower.
    Subtrees with a weight of 0 get no quota.
    """
    if budget is not None and budget < 0:
        raise ValueError(f"budget is {budget!r}; use a number of tokens")
    has_positive_weights = least(*map(recipe.weight, _LEVELS)) > 0
    capacity = when(has_positive_weights, col("supply") * recipe.max_epochs).otherwise(
        0
    )
    leaves, metrics = run_with_metrics(
        stored,
        leaves.withColumn("capacity", capacity),
        supply="coalesce(sum(supply), 0)",
    )
    total_budget = lit(metrics["supply"] if budget is None else budget).cast("long")

    quotas = None
    for depth, level in enumerate(_LEVELS):
        parent_keys = _LEVELS[:depth]
        nodes = aggregate(
            leaves.where("capacity > 0"),
            [*parent_keys, level],
            capacity="sum(capacity)",
        )
        nodes = (
            nodes.join(quotas, parent_keys)
            if parent_keys
            else nodes.withColumn("quota", total_budget)
        )
        quotas = _allocate_child_quotas(
            nodes.withColumn("weight", recipe.weight(level)), parent_keys, level
        )
    return leaves.join(quotas, _LEVELS, "left").fillna({"quota": 0})


def _allocate_child_quotas(
    nodes: DataFrame, parent_keys: list[str], level: str
) -> DataFrame:
    """Replace the parent's ``quota`` with each child's share, using weighted water-filling.

    Siblings are exhausted in order of capacity per weight. A child is exhausted if its weighted
    share of the quota left by earlier siblings reaches its capacity. The others split the
    remainder, with rounding applied to the cumulative sum so that no tokens are lost.
    """
    sibling_window = Window.partitionBy(*parent_keys)
    quota, capacity, weight = map(col, ("quota", "capacity", "weight"))
    asc_window = sibling_window.orderBy(capacity / weight, level)
    # Reverse the order, as Spark would recompute an UNBOUNDED FOLLOWING frame for every row.
    desc_window = sibling_window.orderBy(desc(capacity / weight), desc(level))

    remaining_quota = quota - F.sum(capacity).over(asc_window) + capacity
    flagged_nodes = nodes.withColumn(
        "exhausted",
        capacity <= remaining_quota * (weight / F.sum(weight).over(desc_window)),
    )
    totals = flagged_nodes.withColumns(
        {
            "remainder": quota
            - F.sum(expr("if(exhausted, capacity, 0)")).over(sibling_window),
            "weight_so_far": F.sum(expr("if(exhausted, 0, weight)")).over(asc_window),
        }
    )
    cumulative_share = try_divide(
        "weight_so_far", F.max("weight_so_far").over(sibling_window)
    )
    cumulative_quotas = totals.withColumn(
        "so_far", F.round(col("remainder") * cumulative_share).cast("long")
    )
    child_quota = col("so_far") - lag("so_far", 1, 0).over(asc_window)
    return cumulative_quotas.select(
        *parent_keys,
        level,
        when(col("exhausted"), capacity).otherwise(child_quota).alias("quota"),
    )


def _find_partial_epoch_cutoffs(
    token_counts: DataFrame, plan: DataFrame, seed: int
) -> DataFrame:
    """Return the ``last_position`` to include from each leaf's final, partial epoch.

    Per-slice token totals identify the slice that contains the cutoff, so a whole leaf never has to
    be sorted or processed by a single task.
    """
    sliced_docs = (
        lookup(token_counts, plan.where("rest > 0"), _LEVELS, "inner")
        .withColumn("position", _shuffle_position(seed, "whole_epochs"))
        .withColumn("slice", floor(col("position") / 2.0**63 * col("slices")))
    )
    # Materialize so the join cannot reuse the window's partitioning, which colocates whole leaves.
    cutoff_slices = stored(_find_cutoff_step(sliced_docs, "slice"))
    cutoff_slice_docs = sliced_docs.drop("rest").join(
        cutoff_slices, [*_LEVELS, "slice"]
    )
    return _find_cutoff_step(cutoff_slice_docs, "position").selectExpr(
        *_LEVELS, "position AS last_position"
    )


def _find_cutoff_step(df: DataFrame, step_col: str) -> DataFrame:
    """Return the step where each leaf's token sum reaches ``rest``, and the tokens needed from it."""
    step_totals = aggregate(df, [*_LEVELS, "rest", step_col], n_tokens="sum(n_tokens)")
    cumulative_tokens = F.sum("n_tokens").over(
        Window.partitionBy(*_LEVELS).orderBy(step_col)
    )
    remaining_quotas = step_totals.withColumn(
        "rest", col("rest") - cumulative_tokens + col("n_tokens")
    )
    return remaining_quotas.where("rest BETWEEN 1 AND n_tokens").drop("n_tokens")


def _shuffle_position(seed: int, epoch_col: str) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), epoch_col, "identity"), 1)


def _lookup_with_default(key: Column, mapping: Mapping, default: object) -> Column:
    if not mapping:
        return lit(default)
    map_col = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return coalesce(try_element_at(map_col, key), lit(default))
