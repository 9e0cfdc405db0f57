"""Propagate trust and distrust over the host link graph with personalised PageRank.

Trust propagates along links, from a trusted host to the hosts it links to. Distrust propagates in
reverse, from a blocked host to the hosts that link to it. A host therefore cannot penalize another
by linking to it, or gain trust by linking to a trusted one. Both scores are computed together with
joins and sums. Edges are bucketed, so an iteration shuffles only contributions, never the graph.

Gyöngyi, Garcia-Molina and Pedersen: Combating web spam with TrustRank, 2004.
Krishnan and Raj: Web spam detection with Anti-Trust Rank, 2006.
"""

from functools import reduce

from pyspark.sql import DataFrame

from firmmatch.llm.corpus import stored
from firmmatch.operators.joins import estimate_size_bytes, lookup
from firmmatch.operators.keyed import aggregate
from firmmatch.sources.bucketed import BucketedTable, estimate_num_buckets
from firmmatch.sources.files import Location
from firmmatch.sources.output import Output
from firmmatch.sources.scratch import run_with_metrics

SCORE_KINDS = ("trust", "distrust")

# To limit skew, a host's edges are salted into parts of about this many edges.
_EDGES_PER_PART = 100_000
# In task memory, a link's forward and reverse edges take about this multiple of its compressed size.
_EDGE_GROWTH = 16
_NODE_KEY = ["kind", "host"]
_PARTITION_KEY_EXPR = "concat_ws(' ', kind, string(part), string(host)) AS lane"
_MASS_AGGREGATES = {
    kind: f"coalesce(sum(if(kind = '{kind}', mass, 0)), 0)" for kind in SCORE_KINDS
}


def compute_host_reputations(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return (host, trust, distrust) for each host connected to a seed by (source, target) links.

    ``seeds`` holds the initial (host, trust, distrust) weights. Each score is the host's PageRank,
    with all restarts at the seeds, scaled by the total seed weight: a score of 1 equals the mass of
    one full-weight seed, regardless of graph size. Dangling hosts also restart at the seeds.

    Each iteration propagates a ``damping`` fraction of the previous iteration's mass to adjacent
    hosts, until the mass falls to ``tolerance`` times the seed weight. Each one is materialized.
    Links are deduplicated; self-loops, null hosts and null weights are ignored.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("use a damping from 0 to below 1, and a tolerance above 0")
    degrees, edges = _edges(links)
    seed_weights = seeds.selectExpr(
        "host", *(f"double({kind}) AS {kind}" for kind in SCORE_KINDS)
    )
    frontier = seed_weights.unpivot("host", SCORE_KINDS, "kind", "mass").where(
        "host IS NOT NULL AND mass > 0"
    )
    frontiers, masses = [], []
    while True:
        frontier, mass = run_with_metrics(stored, frontier, **_MASS_AGGREGATES)
        frontiers.append(frontier)
        masses.append(mass)
        if all(mass[kind] <= tolerance * masses[0][kind] for kind in SCORE_KINDS):
            break
        contributions = frontier.join(degrees, _NODE_KEY).selectExpr(
            *_NODE_KEY,
            f"{float(damping)}D * mass / heirs AS share",
            "explode(sequence(0, parts - 1)) AS part",
        )
        messages = edges.join(
            contributions.selectExpr(_PARTITION_KEY_EXPR, "kind", "share"), "lane"
        )
        frontier = aggregate(messages, ["kind", "heir AS host"], mass="sum(share)")

    # Restarts repeat the same propagation with less mass, so they only rescale all scores uniformly.
    def build_score_expr(kind: str) -> str:
        total_mass = sum(mass[kind] for mass in masses)
        return f"{_MASS_AGGREGATES[kind]} * {masses[0][kind] / total_mass if total_mass else 0.0}D"

    all_frontiers = reduce(DataFrame.unionByName, frontiers)
    return aggregate(
        all_frontiers,
        ["host"],
        **{kind: build_score_expr(kind) for kind in SCORE_KINDS},
    )


def _edges(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the degree table and the edges bucketed by the salted join key ``lane``.

    The degree table holds the out-degree (``heirs``) and salt count (``parts``) per kind and host.
    """
    distinct_links = stored(
        links.select("source", "target").where("source != target").distinct()
    )
    directed_edges = distinct_links.selectExpr(
        "stack(2, 'trust', source, target, 'distrust', target, source) AS (kind, host, heir)"
    )
    salt_count_expr = f"ceil(count(1) / {_EDGES_PER_PART})"
    degrees = stored(
        aggregate(directed_edges, _NODE_KEY, heirs="count(1)", parts=salt_count_expr)
    )
    salted_edges = lookup(directed_edges, degrees, _NODE_KEY, "inner").selectExpr(
        "*", "pmod(xxhash64(heir), parts) AS part"
    )
    scratch = Output(links.sparkSession)
    edge_table = BucketedTable(scratch, "edges", "lane")
    n_buckets = estimate_num_buckets(_EDGE_GROWTH * estimate_size_bytes(distinct_links))
    edge_table.replace(salted_edges.selectExpr(_PARTITION_KEY_EXPR, "heir"), n_buckets)
    Location(scratch.spark, scratch.folder).remove_at_exit()
    return degrees, edge_table.read()
