"""A MinHash LSH forest: one prefix trie per tree, each stored as a sorted run of labels.

Two sets with Jaccard similarity s share a prefix of length d in one tree with probability s**d. In
sorted order every trie node is a contiguous range, so one sort serves all prefix lengths. Each
branch has its own prefix length, so no group of texts can lower the recall of another.

Bawa, Condie and Ganesan: LSH forest: self-tuning indexes for similarity search, 2005.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firmmatch.llm.corpus import stored
from firmmatch.llm.features import run_start_mask
from firmmatch.llm.minhash import LABEL_LENGTH
from firmmatch.operators.joins import lookup
from firmmatch.operators.keyed import aggregate

# Membership fingerprint: these aggregates identify branches that contain the same nodes.
MEMBERSHIP_AGGREGATES = {
    "hub": "min(node)",
    "members": "count(1)",
    "roster": "bit_xor(xxhash64(node))",
}


def recall_at(similarity: float, depth: int, trees: int) -> float:
    """Return the probability that two sets this similar share a ``depth``-long prefix in any tree."""
    return 1 - (1 - similarity**depth) ** trees


class LshForest:
    """Prefix tries over (node, labels) rows, for finding pairs with similarity >= ``threshold``.

    ``floor`` is the minimum prefix length, chosen so that even pairs exactly at the threshold are
    found with ``target_recall``.
    """

    def __init__(
        self, signatures: DataFrame, trees: int, threshold: float, target_recall: float
    ):
        self.floor = find_min_prefix_length(trees, threshold, target_recall)
        entries = signatures.selectExpr("posexplode(labels) AS (tree, label)", "node")
        # Including the node in the range partitioning key spreads hot prefixes across many tasks.
        tries = entries.repartitionByRange(*entries.columns).sortWithinPartitions(
            "tree", "label"
        )
        self.entries = stored(_drop_singleton_leaves(tries, self.floor))

    def search(self) -> DataFrame:
        """Return (branch, node, hub, members, depth) for branches that contain candidate pairs.

        A text's matched prefix is shortened only as far as that adds candidates, and never below
        ``floor``. Branches with the same members in several trees are deduplicated, keeping the
        longest prefix. Near-identical texts therefore match on full labels, only less similar ones
        use shorter prefixes, and every pair sharing a prefix of length ``floor`` is a candidate.
        ``hub`` is the smallest node in the branch.
        """
        prefix_expr = f"shiftrightunsigned(label, {prefix_shift(self.floor)})"
        memberships = self.entries.selectExpr(
            f"xxhash64(tree, {prefix_expr}) AS branch", "label", "node"
        )
        # The common prefix of a sorted range is the common prefix of its first and last labels.
        depth_expr = " + ".join(
            f"int(shiftrightunsigned(min(label) ^ max(label), {prefix_shift(length)}) = 0)"
            for length in range(1, LABEL_LENGTH + 1)
        )
        candidate_branches = aggregate(
            memberships, ["branch"], depth=depth_expr, **MEMBERSHIP_AGGREGATES
        ).where("members > 1")
        deepest_branches = aggregate(
            candidate_branches,
            list(MEMBERSHIP_AGGREGATES),
            best="max(struct(depth, branch))",
        )
        unique_branches = stored(deepest_branches.select("best.*", "hub", "members"))
        return stored(
            lookup(memberships.drop("label"), unique_branches, ["branch"], "inner")
        )


def find_min_prefix_length(trees: int, threshold: float, target_recall: float) -> int:
    for depth in range(LABEL_LENGTH, 0, -1):
        if recall_at(threshold, depth, trees) >= target_recall:
            return depth
    raise ValueError(
        f"{trees} trees cannot reach a recall of {target_recall}; use more"
    )


def prefix_shift(depth: int) -> int:
    """Return the right shift, in bits, that keeps only a label's first ``depth`` values."""
    return 8 * (LABEL_LENGTH - depth)


def _drop_singleton_leaves(tries: DataFrame, depth: int) -> DataFrame:
    """Drop entries that share no prefix of length ``depth`` with either neighbour in sort order."""
    shift = prefix_shift(depth)

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_run_start = run_start_mask(batch["label"].to_numpy() >> shift)
            # Always keep the first and last entries, which may match a neighbour in another batch.
            is_singleton = np.zeros(len(batch), bool)
            is_singleton[1:-1] = is_run_start[1:-1] & is_run_start[2:]
            yield batch.filter(~is_singleton)

    return tries.mapInArrow(prune_partition, tries.schema)
