"""Tree traversal and connected components for graphs of any depth, in O(log depth) iterations."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from firmmatch.operators.joins import lookup, splittable_join
from firmmatch.operators.keyed import aggregate
from firmmatch.sources.scratch import run_with_metrics, staged


@dataclass(frozen=True)
class Forest:
    """Resolved roots and ancestor jump tables for a set of parent links.

    ``roots`` has (node, root, depth) for every node with a parent; root and depth are null if its
    ancestry contains a cycle. ``jumps[k]`` has (node, ancestor) for the ancestor 2**k levels up.
    """

    roots: DataFrame
    jumps: list[DataFrame]


def build_forest(parent_links: DataFrame) -> Forest:
    """Resolve each node's root from (node, parent) links, given one link per node.

    Uses pointer jumping: each iteration moves to the ancestor's ancestor, doubling the distance.
    A tree has nodes at every depth up to its maximum, so once an iteration resolves no nodes,
    all remaining nodes lead into cycles. The input is read several times.
    """
    unresolved = parent_links.selectExpr(
        "node", "parent AS ancestor", "1L AS depth", "false AS top"
    )
    resolved, jumps = [], []
    while True:
        jumps.append(unresolved.selectExpr("node", "ancestor"))
        next_hops = reduce(DataFrame.unionByName, resolved, unresolved).selectExpr(
            "node AS ancestor",
            "ancestor AS next",
            "depth AS next_depth",
            "top AS next_top",
        )
        advanced = lookup(unresolved, next_hops, ["ancestor"]).selectExpr(
            "node",
            "coalesce(next, ancestor) AS ancestor",
            "depth + coalesce(next_depth, 0) AS depth",
            "coalesce(next_top, true) AS top",
        )
        advanced, metrics = run_with_metrics(
            staged, advanced, done="count_if(top)", left="count_if(NOT top)"
        )
        resolved.append(advanced.where("top"))
        unresolved = advanced.where("NOT top")
        if not metrics["done"] or not metrics["left"]:
            break
    roots = reduce(DataFrame.unionByName, resolved, unresolved).selectExpr(
        "node", "if(top, ancestor, NULL) AS root", "if(top, depth, NULL) AS depth"
    )
    return Forest(roots, jumps)


def compute_subtree_sums(forest: Forest, node_values: DataFrame) -> DataFrame:
    """Sum every column except ``node`` over each node and its descendants.

    A node whose ancestry contains a cycle keeps only its own values. Every distance is a unique sum
    of distinct powers of two, so applying each jump table once propagates a value to every ancestor
    exactly once, and the running totals never have more than one row per node.
    """
    value_columns = [column for column in node_values.columns if column != "node"]
    cyclic_nodes = forest.roots.where("root IS NULL")
    sums = node_values.join(cyclic_nodes, "node", "left_anti")
    for jump in forest.jumps:
        propagated = sums.join(jump, "node", "left").selectExpr(
            "explode(array(node, ancestor)) AS node", *value_columns
        )
        sums = aggregate(
            propagated.where("node IS NOT NULL"),
            ["node"],
            **{column: f"sum({column})" for column in value_columns},
        )
    return sums.unionByName(node_values.join(cyclic_nodes, "node", "left_semi"))


def connected_components(memberships: DataFrame) -> DataFrame:
    """Find connected components from (node, link) rows, connecting nodes that share a link.

    Returns (node, cluster), where cluster is the component's smallest node, itself omitted. Nodes
    are connected to their link's smallest node, so a link costs one edge per node, not per pair.
    """
    hubs = aggregate(memberships, ["link"], low="min(node)", holders="count(1)")
    edges = (
        lookup(memberships, hubs.where("holders > 1"), ["link"], "inner")
        .where("node > low")
        .selectExpr("node AS high", "low")
    )
    return connected_components_from_edges(edges)


def connected_components_from_edges(edges: DataFrame) -> DataFrame:
    """Return (node, cluster) from (high, low) edges, omitting each component's smallest node.

    Each iteration attaches every node to its smallest neighbour and contracts the resulting trees
    to their roots, which at least halves the node count every two iterations.
    """
    edges, levels = staged(edges.distinct()), []
    while True:
        roots = build_forest(
            aggregate(edges, ["high AS node"], parent="min(low)")
        ).roots
        levels.append(roots.selectExpr("node", "root AS cluster"))
        # Hubs are the low endpoint of their edges, so the join on "low" is the skewed one.
        contracted = _map_nodes_to_clusters(
            _map_nodes_to_clusters(edges, "low", levels[-1], lookup), "high", levels[-1]
        )
        cross_cluster_edges = contracted.where("high != low").selectExpr(
            "greatest(high, low) AS high", "least(high, low) AS low"
        )
        edges, metrics = run_with_metrics(
            staged, cross_cluster_edges.distinct(), edges="count(1)"
        )
        if not metrics["edges"]:
            break
    clusters = levels[0]
    for level in levels[1:]:
        clusters = _map_nodes_to_clusters(clusters, "cluster", level).unionByName(level)
    return clusters


def _map_nodes_to_clusters(
    rows: DataFrame,
    column: str,
    clusters: DataFrame,
    join_fn: Callable = splittable_join,
) -> DataFrame:
    """Replace each node in ``column`` with its cluster, leaving unmapped nodes unchanged."""
    mapping = clusters.selectExpr(f"node AS {column}", "cluster AS _target")
    other_columns = [name for name in rows.columns if name != column]
    return join_fn(rows, mapping, [column]).selectExpr(
        *other_columns, f"coalesce(_target, {column}) AS {column}"
    )
