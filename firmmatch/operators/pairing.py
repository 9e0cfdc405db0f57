"""Distributed greedy one-to-one matching, equivalent to a sequential pass over the sorted pairs.

The sequential algorithm visits pairs by descending weight, then by left and right id, and links
those whose endpoints are both unmatched. A pair that ranks first for both endpoints is therefore
always linked. These *dominant* pairs are linked in parallel, which resolves most members.

The remaining links form dependency chains that grow with the number of tied members. The remaining
edges are therefore sorted by connected component, and each component is resolved in a single pass.

Members with identical pairs form an equivalence *class*. Edges connect classes, so duplicates add
no edges.

Preis: Linear time 1/2-approximation algorithm for maximum weighted matching, 1999.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_first
from pyspark.sql.pandas.types import to_arrow_schema

from firmmatch.operators import sorted_pass
from firmmatch.operators.graphs import connected_components_from_edges
from firmmatch.operators.joins import lookup, splittable_join
from firmmatch.operators.keyed import aggregate
from firmmatch.operators.timelines import with_running_count
from firmmatch.sources.scratch import run_with_metrics, staged

# Pickle by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sorted_pass)

LINK_COLUMNS = ("left_id", "right_id", "weight")

_EXPLODE_CLASSES_EXPR = "explode(array(left_class, right_class)) AS class"

# Up to this many remaining edges, a single pass is faster than computing connected components.
_UNDIVIDED_EDGES = 1_000_000


def link_greedily(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the greedy matching and return its links as ``LINK_COLUMNS``.

    ``edges`` has columns (left_class, right_class, weight) and ``members`` has (is_left, class, id).
    An edge represents all member pairs between its two classes. Each class must belong to only one
    side, edges must be unique per class pair, and ids must be unique within each side.
    """
    edges, edge_metrics = run_with_metrics(
        staged, _with_class_heads(edges, members), edges="count(1)"
    )
    if not edge_metrics["edges"]:
        return edges.selectExpr("0L AS left_id", "0L AS right_id", "weight")
    mutual = _find_mutual_best_edges(edges)
    blocks, block_metrics = run_with_metrics(
        staged, _dominant_blocks(mutual), crowds="count_if(is_crowd)"
    )
    links = blocks.where("NOT is_crowd").select(*LINK_COLUMNS)
    members = members.select("is_left", "class", "id")
    if block_metrics["crowds"]:
        tied_edges = splittable_join(
            mutual, blocks.where("is_crowd"), LINK_COLUMNS, "left_semi"
        )
        tied_classes = tied_edges.selectExpr(
            "left_id AS queue", "weight", _EXPLODE_CLASSES_EXPR
        ).distinct()
        tied_members = lookup(members, tied_classes, ["class"], "inner")
        links = staged(links.unionByName(link_by_rank(tied_members)))

    members = staged(get_unlinked_members(members, links))
    edges, edge_metrics = run_with_metrics(
        staged, _with_class_heads(edges, members), edges="count(1)"
    )
    if not edge_metrics["edges"]:
        return links
    return links.unionByName(
        staged(_link_by_component(edges, members, edge_metrics["edges"]))
    )


def link_by_rank(members: DataFrame) -> DataFrame:
    """Link (queue, is_left, id, weight) rows by rank, where all pairs in a queue have equal weight.

    The n-th left id is linked to the n-th right id without materializing the cross product.
    """
    queued_members = members.select("queue", "is_left", "id", "weight")
    ids_by_rank = aggregate(
        with_running_count(queued_members, ["queue", "is_left"], ["id"]),
        ["queue", "running", "weight"],
        left_id="min(id) FILTER (WHERE is_left)",
        right_id="min(id) FILTER (WHERE NOT is_left)",
    )
    return ids_by_rank.where("left_id IS NOT NULL AND right_id IS NOT NULL").select(
        *LINK_COLUMNS
    )


def get_unlinked_members(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return the members that do not appear in any link."""
    linked_ids = links.selectExpr(
        "stack(2, true, left_id, false, right_id) AS (is_left, id)"
    )
    return members.join(linked_ids, ["is_left", "id"], "left_anti")


def _with_class_heads(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Add both classes' minimum id and member count to each edge; drop edges to empty classes."""
    class_stats = aggregate(members, ["class"], head="min(id)", waiting="count(1)")
    edges = edges.select("left_class", "right_class", "weight")
    for side in ("left", "right"):
        side_stats = class_stats.toDF(
            *(f"{side}_{column}" for column in class_stats.columns)
        )
        edges = splittable_join(edges, side_stats, [f"{side}_class"], "inner")
    return edges


def _link_by_component(
    edges: DataFrame, members: DataFrame, num_edges: int
) -> DataFrame:
    """Link the edges from ``_with_class_heads`` in one sorted pass per connected component."""
    endpoints = edges.selectExpr(
        """stack(2, left_class, left_head, left_waiting, right_class, right_head, right_waiting)
           AS (class, head, waiting)"""
    )
    multi_member_classes = (
        endpoints.where("waiting > 1").select("class", "head").distinct()
    )
    adjacency_lists = aggregate(
        edges,
        ["left_class AS class", "left_head AS head", "weight"],
        options="collect_list(right_head)",
    )
    class_members = lookup(members, multi_member_classes, ["class"], "inner")
    rows = class_members.unionByName(adjacency_lists, allowMissingColumns=True)
    if num_edges <= _UNDIVIDED_EDGES:
        rows = rows.selectExpr("*", "0 AS cluster")
    else:
        class_columns = "left_class, right_class"
        canonical_edges = edges.selectExpr(
            f"greatest({class_columns}) AS high", f"least({class_columns}) AS low"
        )
        rows = lookup(
            rows,
            connected_components_from_edges(canonical_edges).toDF("class", "cluster"),
            ["class"],
        )
        rows = rows.selectExpr(
            "* EXCEPT (cluster)", "coalesce(cluster, class) AS cluster"
        )

    sorted_rows = rows.repartition("cluster").sortWithinPartitions(
        "cluster", desc_nulls_first("weight"), "head", "id"
    )
    link_schema = edges.selectExpr(
        "left_head AS left_id", "right_head AS right_id", "weight"
    ).schema
    link_partition = partial(
        sorted_pass.link_batches, schema=to_arrow_schema(link_schema)
    )
    return sorted_rows.drop("class").mapInArrow(link_partition, link_schema)


def _find_mutual_best_edges(edges: DataFrame) -> DataFrame:
    """Find edges that have the maximum weight at both endpoints, with each endpoint's tie count.

    ``left_id`` is the right endpoint's top-ranked member, and ``right_id`` is the left endpoint's.
    """
    endpoints = edges.selectExpr("*", _EXPLODE_CLASSES_EXPR).selectExpr(
        "*",
        "class = left_class AS is_left",
        "rank() OVER (PARTITION BY class ORDER BY weight DESC) AS place",
    )
    best_edges = endpoints.where("place = 1").selectExpr(
        "*",
        "count(1) OVER (PARTITION BY class) AS ties",
        "min(if(is_left, right_head, left_head)) OVER (PARTITION BY class) AS favourite",
    )
    return aggregate(
        best_edges,
        edges.columns,
        left_id="min(favourite) FILTER (WHERE NOT is_left)",
        right_id="min(favourite) FILTER (WHERE is_left)",
        left_ties="min(ties) FILTER (WHERE is_left)",
        right_ties="min(ties) FILTER (WHERE NOT is_left)",
    ).where("left_id IS NOT NULL AND right_id IS NOT NULL")


def _dominant_blocks(mutual: DataFrame) -> DataFrame:
    """Return the dominant pairs; ``is_crowd`` marks the first of a block of guaranteed links.

    Such a block is a set of classes fully connected by tied edges, with no ties to other classes.
    """
    blocks = aggregate(
        mutual,
        LINK_COLUMNS,
        dominant="bool_or(left_head = left_id AND right_head = right_id)",
        is_crowd="""count(1) = max(left_ties) * max(right_ties)
                    AND max(right_ties * left_waiting) > 1
                    AND max(left_ties * right_waiting) > 1""",
    )
    return blocks.where("dominant").drop("dominant")
