"""Name deduplication and signature-based blocking, with iterative splitting of skewed groups."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from firmmatch.functions import text
from firmmatch.operators.documents import with_pushdown_barrier
from firmmatch.operators.joins import is_broadcastable, splittable_join
from firmmatch.operators.keyed import aggregate
from firmmatch.sources.scratch import run_with_metrics, staged

# Fingerprint filtering prunes about this many pairs in the time it takes to shuffle one row.
PAIRS_PER_SHUFFLED_ROW = 25

# Minimum cost of splitting a group, measured in shuffled rows.
_MIN_SPLIT_COST = 40

# Unsplit groups with more pairs than this are salted into tiles of about this size.
_PAIRS_PER_TILE = 10_000_000

# The join sides a name appears on, as ``listed`` values: listed, submitted or both.
SIDES_EXPR = "if(records > 0 AND entries > 0, array(false, true), array(entries > 0))"

SplitFunction = Callable[[DataFrame], DataFrame]


def distinct_names(records: DataFrame, directory: DataFrame) -> DataFrame:
    """Return each standardized (country, name) with its record and directory entry counts."""
    submitted = records.selectExpr("record_id", "name", "country").distinct()
    all_names = submitted.selectExpr("name", "country", "false AS listed").unionByName(
        directory.selectExpr("name", "country", "true AS listed")
    )
    standardized = with_pushdown_barrier(
        all_names,
        std_name=text.standardize_name("name"),
        std_country=text.clean_text("country"),
    )
    return aggregate(
        standardized.where("std_name IS NOT NULL AND std_country IS NOT NULL"),
        ["std_country AS country", "std_name AS name"],
        records="count_if(NOT listed)",
        entries="count_if(listed)",
    )


def generate_signature_pairs(
    members: DataFrame,
    split_fn: SplitFunction,
    pairs_per_row: float,
    skew_condition: str | None = None,
) -> DataFrame:
    """Generate candidate pairs of submitted and ``listed`` members that share a ``signature``.

    Their columns are prefixed with ``record_`` and ``entry_``, respectively. ``split_fn`` replaces
    members with rows that have finer signatures. Each member's ``split_cost`` is the cost of doing
    so, or null if it cannot be split. Groups are split while that is cheaper than comparing their
    pairs. Groups that remain large are salted to spread the join across tasks.

    ``skew_condition`` is an aggregate predicate on a group's listed members that must hold for a
    split to be worthwhile. It avoids having to count submitted members in the other groups.
    """
    pair_dfs = []
    while True:
        members_to_count = members
        if skew_condition:
            hot_signatures, hot_metrics = run_with_metrics(
                staged, _find_hot_signatures(members, skew_condition), groups="count(1)"
            )
            if not hot_metrics["groups"]:
                return reduce(
                    DataFrame.unionByName, pair_dfs, _join_on_signature(members)
                )
            if is_broadcastable(hot_signatures):
                members_to_count = members.join(
                    hot_signatures, "signature", "left_semi"
                )
        group_stats = aggregate(
            members_to_count,
            ["signature"],
            pairs="double(count_if(listed)) * count_if(NOT listed)",
            cost=f"greatest(sum(split_cost), {_MIN_SPLIT_COST})",
            can_split="count(split_cost) = count(1)",
        )
        split_plan = group_stats.selectExpr(
            "signature",
            f"can_split AND pairs > {pairs_per_row}D * cost AS to_split",
            f"int(ceil(sqrt(pairs / {_PAIRS_PER_TILE}))) AS strips",
        )
        skewed_groups, skew_metrics = run_with_metrics(
            staged,
            split_plan.where("to_split OR strips > 1"),
            to_split="count_if(to_split)",
            to_tile="count_if(NOT to_split)",
        )
        if not any(skew_metrics.values()):
            return reduce(DataFrame.unionByName, pair_dfs, _join_on_signature(members))
        pair_dfs.append(
            _join_on_signature(
                splittable_join(members, skewed_groups, ["signature"], "left_anti")
            )
        )
        skewed_members = staged(
            splittable_join(members, skewed_groups, ["signature"], "inner")
        )
        if skew_metrics["to_tile"]:
            pair_dfs.append(
                _join_on_signature(
                    skewed_members.where("NOT to_split").drop("to_split")
                )
            )
        if not skew_metrics["to_split"]:
            return reduce(DataFrame.unionByName, pair_dfs)
        members = split_fn(skewed_members.where("to_split").drop("to_split", "strips"))


def _find_hot_signatures(members: DataFrame, skew_condition: str) -> DataFrame:
    """Find signatures with enough listed members that their group may need splitting or salting."""
    hot_condition = f"({skew_condition}) OR count(1) > sqrt({_PAIRS_PER_TILE})"
    flagged = aggregate(members.where("listed"), ["signature"], suspect=hot_condition)
    return flagged.where("suspect").select("signature")


def _join_on_signature(members: DataFrame) -> DataFrame:
    """Join submitted members to listed members on ``signature``.

    If ``strips`` is present, each side of a group is salted into that many buckets, and each pair
    of buckets forms one tile.
    """
    columns = [column for column in members.columns if column != "strips"]
    is_salted = columns != members.columns

    def build_join_side(condition: str, prefix: str, other_prefix: str) -> DataFrame:
        salt_exprs = [
            f"pmod(hash({', '.join(columns)}), strips) AS {prefix}_strip",
            f"explode(sequence(0, strips - 1)) AS {other_prefix}_strip",
        ]
        aliases = (f"{column} AS {prefix}_{column}" for column in columns)
        return members.where(condition).selectExpr(
            "signature", *aliases, *(salt_exprs if is_salted else ())
        )

    salt_keys = ["record_strip", "entry_strip"] if is_salted else []
    # Force a sort-merge join: size estimates miss the signature fan-out, so a broadcast is unsafe.
    entries = build_join_side("listed", "entry", "record").hint("merge")
    return (
        build_join_side("NOT listed", "record", "entry")
        .join(entries, ["signature", *salt_keys])
        .drop(*salt_keys)
    )
