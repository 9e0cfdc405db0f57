"""Cluster near-duplicate documents with a Jaccard similarity self-join on word shingles.

Exact duplicates collapse into one node. An LSH forest identifies candidate nodes without ever
materializing the candidate pairs. Nodes are partitioned into blocks of bounded size, and two blocks
that share a forest branch form a tile. A task computes exact similarities for a tile and returns
only each node's link count and a spanning set of links. This distributes a group of any size across
many tasks without losing links.

In a large group, nodes that are highly similar to the hub form a core. Jaccard distance satisfies
the triangle inequality, so they are all linked to each other and can be counted without tiles.
Nodes that only share a template are marked as distant, and are compared with each other only if
they also share rare shingles.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr, lit, when, xxhash64

from firmmatch.llm import minhash
from firmmatch.llm.corpus import (
    TEXT,
    TEXT_DIGEST,
    VALID_TEXT,
    repartition_if_small,
    stored,
)
from firmmatch.llm.lsh_forest import LshForest, find_min_prefix_length
from firmmatch.llm.sieve import split_by_bloom_filter, drop_marked_duplicates
from firmmatch.llm.templates import find_distant_texts
from firmmatch.operators.graphs import connected_components_from_edges
from firmmatch.operators.joins import lookup
from firmmatch.operators.keyed import aggregate
from firmmatch.validation import require_columns, require_positive

TEXTS_PER_BLOCK = 512

_BLOCK_BYTES = 2 << 20
# Pairing the blocks of a branch uses one task (lane) per this many branch members.
_MEMBERS_PER_LANE = 50_000
# Core IDs are odd. Distant nodes share a sentinel ID so that, like a core, they are not paired.
_NO_CORE, _DISTANT = 0, 2


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    target_recall: float = 0.999,
    trees: int = 24,
    block_texts: int = TEXTS_PER_BLOCK,
    count_links: bool = True,
) -> DataFrame:
    """Link and cluster documents whose shingle sets meet the Jaccard similarity threshold.

    Returns (doc_id, class_id, n_links, class_size, kept, digest) for every row. Each cluster is a
    connected component; its ``class_id`` is its smallest ``doc_id``, and that document is marked
    ``kept``. ``n_links`` counts the other rows a row is directly linked to. Every link is verified
    on all shingles, as 64-bit hashes; words are case-insensitive runs of letters and digits.
    Disabling ``count_links`` omits ``n_links``, which saves most of the work in large groups.

    Identical texts are always linked, including null and empty ones. A text shorter than a shingle
    counts as one shingle, and a text without words links only to identical texts. Texts are never
    truncated. A null ID becomes the cluster ID only if the cluster has no other ID. Duplicate rows
    are counted separately and get the same result. Other columns are ignored, and empty input
    produces empty output.
    """
    require_columns(documents, ["doc_id", "text"])
    require_positive(shingle_words=shingle_words, trees=trees, block_texts=block_texts)
    if not 0 < threshold <= 1:
        raise ValueError(
            f"threshold is {threshold!r}; use a number above 0 and up to 1"
        )
    find_min_prefix_length(trees, threshold, target_recall)

    texts = documents.select("doc_id", "text")
    labels = _labels(shingle_words, trees)
    labelled = stored(
        _as_nodes(repartition_if_small(texts)).withColumn("labels", labels).drop("text")
    )
    nodes = stored(
        aggregate(
            labelled,
            ["node", "n_bytes", "labels"],
            copies="count(1)",
            first="min(doc_id)",
        )
    )
    branches = LshForest(nodes, trees, threshold, target_recall).search()

    candidates = _select_candidates(texts, nodes, branches)
    # A link to the hub is enough for clustering. To guarantee pairwise links, nodes must be within
    # half the maximum Jaccard distance of the hub.
    core_threshold = (1 + threshold) / 2 if count_links else threshold
    cores = stored(
        _assign_cores(candidates, core_threshold, shingle_words, block_texts)
    )
    cores, shingle_branches = _separate_distant_nodes(
        cores, candidates, threshold, shingle_words, block_texts
    )
    placed = stored(_assign_blocks(cores, block_texts))

    tiles = candidates.join(
        _seats(branches, shingle_branches, placed), "node"
    ).selectExpr("node", "text", "copies", "inline(seats)")
    verified_links = tiles.groupBy("low", "high").applyInArrow(
        _make_verifier(threshold, shingle_words),
        "node binary, link binary, partners long",
    )
    core_links = placed.where("core % 2 != 0").selectExpr(
        "node", "home AS link", "partners"
    )
    clusters = stored(_assign_clusters(nodes, stored(verified_links).union(core_links)))
    return lookup(labelled.select("doc_id", "node"), clusters, ["node"]).selectExpr(
        "doc_id",
        "head.first AS class_id",
        *(["n_links"] if count_links else []),
        "class_size",
        "node = head.node AND doc_id <=> head.first AS kept",
        "node AS digest",
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return one row, with all columns, per document kept by ``cluster_near_duplicates``."""
    clusters = cluster_near_duplicates(documents, count_links=False, **options)
    return drop_marked_duplicates(documents, clusters.where("class_size > 1"))


def _as_nodes(texts: DataFrame) -> DataFrame:
    size_expr = f"octet_length({TEXT}) AS n_bytes"
    return texts.selectExpr(
        "doc_id", f"{TEXT_DIGEST} AS node", size_expr, f"{VALID_TEXT} AS text"
    )


def _select_candidates(
    texts: DataFrame, nodes: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return the nodes that appear in any branch, with their text, ``home`` and ``crowd``.

    ``home`` is the node's smallest hub and ``crowd`` is the size of its largest branch. The texts
    of other nodes are not shuffled.
    """
    node_hubs = aggregate(branches, ["node"], home="min(hub)", crowd="max(members)")
    node_hubs = stored(node_hubs.join(nodes.drop("labels"), "node"))
    candidate_texts, _ = split_by_bloom_filter(
        texts, node_hubs.selectExpr("first AS doc_id")
    )
    distinct_texts = (
        _as_nodes(candidate_texts).select("node", "text").dropDuplicates(["node"])
    )
    return stored(distinct_texts.join(node_hubs.hint("merge"), "node"))


def _labels(shingle_words: int, trees: int) -> Column:
    permutations = minhash.generate_permutations(trees)

    @arrow_udf("array<long>")
    def compute_labels(texts: pa.Array) -> pa.Array:
        shingle_sets = minhash.iter_shingle_sets(texts, shingle_words)
        return pa.array(
            [minhash.labels(s, permutations) for s in shingle_sets],
            pa.list_(pa.int64()),
        )

    return compute_labels("text")


def _assign_cores(
    candidates: DataFrame, core_threshold: float, shingle_words: int, block_texts: int
) -> DataFrame:
    """Assign each node a ``core`` ID. Small ``home`` groups get no core."""

    @arrow_udf("boolean")
    def is_similar_to_hub(texts: pa.Array, hub_texts: pa.Array) -> pa.Array:
        pairs = zip(
            *(
                minhash.iter_shingle_sets(side, shingle_words)
                for side in (texts, hub_texts)
            )
        )
        return pa.array(
            [minhash.jaccard(*pair) >= core_threshold for pair in pairs], pa.bool_()
        )

    large_groups = aggregate(candidates, ["home"], members="count(1)").where(
        f"members > {block_texts}"
    )
    texts = candidates.selectExpr("node AS home", "text AS hub_text")
    with_hub_text = lookup(
        candidates, stored(texts.join(large_groups, "home", "left_semi")), ["home"]
    )
    in_core = is_similar_to_hub(
        expr("if(hub_text IS NULL, '', text)"), expr("coalesce(hub_text, '')")
    )
    core = (
        when(in_core, xxhash64("home").bitwiseOR(1)).otherwise(_NO_CORE).alias("core")
    )
    return with_hub_text.select("node", "home", "crowd", "copies", "n_bytes", core)


def _separate_distant_nodes(
    cores: DataFrame,
    candidates: DataFrame,
    threshold: float,
    shingle_words: int,
    block_texts: int,
) -> tuple[DataFrame, DataFrame]:
    """Mark distant nodes among those that are in a large branch but not in a large core.

    Also returns the shingle-based (branch, node, members) rows used to pair them with each other
    in place of the forest's branches.
    """
    core_sizes = aggregate(
        cores.where(f"core != {_NO_CORE}"), ["core"], members="count(1)"
    )
    eligible = lookup(
        cores.where(f"crowd > {block_texts}"),
        core_sizes.where(f"members > {block_texts}"),
        ["core"],
        "anti",
    )
    if eligible.count() <= block_texts:
        return cores, cores.limit(0).selectExpr("0L AS branch", "node", "0L AS members")
    eligible_texts = candidates.join(eligible.select("node"), "node", "left_semi")
    distant = find_distant_texts(eligible_texts, threshold, shingle_words, block_texts)
    marked = cores.join(distant.nodes.withColumn("mark", lit(_DISTANT)), "node", "left")
    marked = marked.withColumn("core", coalesce("mark", "core")).drop("mark")
    return stored(marked), distant.branches


def _assign_blocks(nodes: DataFrame, block_texts: int) -> DataFrame:
    """Add ``block`` and ``partners``, the row count of other nodes with the same home and core.

    Blocks are assigned per (home, core), which confines a group of near duplicates to few tiles.
    """
    num_blocks_expr = (
        f"ceil(greatest(count(1) / {block_texts}, sum(n_bytes) / {_BLOCK_BYTES}))"
    )
    groups = aggregate(
        nodes, ["home", "core"], parts=num_blocks_expr, total="sum(copies)"
    )
    block_expr = "xxhash64(home, core, pmod(xxhash64(node), parts)) AS block"
    return lookup(nodes, groups, ["home", "core"]).selectExpr(
        "node", "home", "core", block_expr, "total - copies AS partners"
    )


def _seats(
    branches: DataFrame, shingle_branches: DataFrame, placed: DataFrame
) -> DataFrame:
    """Return each node's tile assignments in ``seats``.

    An assignment holds a (low, high) tile where the node has candidates, plus the node's own block.
    Each node belongs to one block, so each pair belongs to one tile. Forest branches never pair two
    blocks of the same core, or two blocks of distant nodes.
    """
    forest_members = branches.select(shingle_branches.columns).join(placed, "node")
    shingle_members = shingle_branches.join(placed, "node").withColumn(
        "core", lit(_NO_CORE)
    )
    keys = ["branch", "core", "block", f"ceil(members / {_MEMBERS_PER_LANE}) AS lanes"]
    branch_blocks = stored(
        aggregate(
            forest_members.union(shingle_members), keys, nodes="collect_list(node)"
        )
    )
    left = branch_blocks.selectExpr(
        "branch", "pmod(block, lanes) AS lane", "core", "block", "nodes"
    )
    right = branch_blocks.selectExpr(
        "branch",
        "explode(sequence(0, lanes - 1)) AS lane",
        "core AS other_core",
        "block AS other",
    )
    block_pairs = (
        left.join(right.drop("other").distinct(), ["branch", "lane"])
        .where(f"core = {_NO_CORE} OR core != other_core")
        .join(right, ["branch", "lane", "other_core"])
        .where("block != other OR size(nodes) > 1")
    )
    tile_sides = aggregate(
        block_pairs,
        ["block", "other"],
        nodes="array_distinct(flatten(collect_set(nodes)))",
    )
    assignment_expr = (
        "struct(least(block, other) AS low, greatest(block, other) AS high, block)"
    )
    assignments = tile_sides.selectExpr(
        "explode(nodes) AS node", f"{assignment_expr} AS seat"
    )
    return aggregate(assignments, ["node"], seats="collect_list(seat)")


def _make_verifier(
    threshold: float, shingle_words: int
) -> Callable[[pa.Table], pa.Table]:
    def verify_tile(tile: pa.Table) -> pa.Table:
        """Return the linked row count and the component root for each linked node."""
        tile = tile.sort_by("node").combine_chunks()
        blocks = tile["block"].to_numpy()
        copies = tile["copies"].to_numpy()
        left, right = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        shingle_sets = list(
            minhash.iter_shingle_sets(tile["text"].chunk(0), shingle_words)
        )
        similarities = minhash.jaccard_matrix(
            [shingle_sets[i] for i in left], [shingle_sets[i] for i in right]
        )
        adjacency = np.zeros((len(tile), len(tile)), bool)
        adjacency[np.ix_(left, right)] = (similarities >= threshold) & (
            left[:, None] != right
        )
        adjacency |= adjacency.T

        linked_indices = np.flatnonzero(adjacency.any(axis=1))
        return pa.table(
            {
                "node": tile["node"].take(linked_indices),
                "link": tile["node"].take(
                    _find_component_roots(adjacency)[linked_indices]
                ),
                "partners": adjacency[linked_indices] @ copies,
            }
        )

    return verify_tile


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]


def _assign_clusters(nodes: DataFrame, verified_links: DataFrame) -> DataFrame:
    """Return each node's link count, cluster size and cluster representative (``head``)."""
    link_counts = aggregate(verified_links, ["node"], partners="sum(partners)")
    edges = verified_links.where("node > link").selectExpr(
        "node AS high", "link AS low"
    )
    members = stored(
        nodes.join(link_counts, "node", "left")
        .join(connected_components_from_edges(edges), "node", "left")
        .selectExpr(
            "node",
            "first",
            "copies",
            "copies - 1 + coalesce(partners, 0) AS n_links",
            "coalesce(cluster, node) AS cluster",
        )
    )
    representative_expr = "min(struct(first IS NULL, first, node))"
    cluster_stats = aggregate(
        members, ["cluster"], class_size="sum(copies)", head=representative_expr
    )
    return lookup(members, cluster_stats, ["cluster"]).select(
        "node", "n_links", "class_size", "head"
    )
