import random
from collections import Counter

from firmmatch.operators import families, graphs
from tests.rows import assert_rows, frame


def test_connected_components_match_brute_force(spark):
    rng = random.Random(5)
    shuffled = rng.sample(range(1000, 1040), 40)
    groups = [[node, node + 1] for node in range(40)]
    groups += [shuffled[i : i + 2] for i in range(39)]
    groups += [[2999, node] for node in range(2000, 2030)]
    groups += [list(range(3000, 3200)), [4000], [4001, 4001]]
    groups += [rng.sample(range(5000, 5100), 2) for _ in range(50)]

    component_by_node = {node: {node} for group in groups for node in group}
    for group in groups:
        merged = set().union(*(component_by_node[node] for node in group))
        component_by_node |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    ]

    memberships = [(node, link) for link, group in enumerate(groups) for node in group]
    assert_rows(
        graphs.connected_components(frame("node int, link int", memberships)), expected
    )


PARENTS = {
    **{f"deep{n}": f"deep{n - 1}" for n in range(1, 41)},
    **{f"leaf{n}": "deep7" for n in range(30)},
    "top": None,
    "own": "own",
    "child": "own",
    "ring1": "ring2",
    "ring2": "ring3",
    "ring3": "ring1",
    "tail1": "ring1",
    "tail2": "tail1",
    "pair1": "pair2",
    "pair2": "pair1",
}


def chain(company: str) -> list[str] | None:
    """Return the company followed by its ancestors, or None if the path contains a cycle."""
    path = [company]
    while (parent := PARENTS.get(path[-1])) not in (None, path[-1]):
        if parent in path:
            return None
        path.append(parent)
    return path


def test_ultimate_parents_with_deep_chains_unknown_parents_and_cycles(spark):
    expected = [
        (
            (company, path[-1], len(path) - 1, False)
            if (path := chain(company))
            else (company, None, None, True)
        )
        for company in PARENTS
    ]
    profiles = frame("duns string, parent_duns string", PARENTS.items())
    assert_rows(families.find_ultimate_parents(profiles), expected)


def test_rollup_counts_accounts_once_per_ancestor(spark):
    direct_counts = {
        "deep40": 1,
        "deep33": 2,
        "deep7": 4,
        "leaf1": 8,
        "child": 3,
        "stranger": 5,
    }
    direct_counts |= {"tail2": 6, "ring1": 7}
    accounts, companies = Counter(), Counter()
    for company, count in direct_counts.items():
        for ancestor in chain(company) or [company]:
            accounts[ancestor] += count
            companies[ancestor] += 1
    rollup = families.roll_up_accounts(
        frame("duns string, accounts bigint", direct_counts.items()),
        frame("duns string, parent_duns string", PARENTS.items()),
    )
    assert_rows(
        rollup,
        [
            (key, direct_counts.get(key, 0), accounts[key], companies[key])
            for key in accounts
        ],
    )


def test_iteration_count_is_logarithmic_in_depth(spark):
    forest = graphs.build_forest(
        spark.range(1, 1001).selectExpr("id AS node", "id - 1 AS parent")
    )
    assert len(forest.jumps) == 10
    assert forest.roots.where("root = 0 AND depth = node").count() == 1000
