import random
from itertools import product

import pytest
from firmmatch.operators import linking, pairing
from firmmatch.operators.pairing import link_greedily
from tests import brute_force
from tests.crowds import company, corrupt_company
from tests.rows import assert_rows, timestamp_at, frame, table, values


@pytest.fixture
def passes(monkeypatch) -> list:
    calls, original_fn = [], pairing._dominant_blocks
    monkeypatch.setattr(
        pairing, "_dominant_blocks", lambda df: calls.append(1) or original_fn(df)
    )
    return calls


def assert_matches_greedy_links(
    edges: dict[tuple[int, int], int], members: list[tuple]
) -> None:
    ids_by_class = {
        class_id: [n for _, member_class, n in members if member_class == class_id]
        for _, class_id, _ in members
    }
    pairs = [
        (*pair, 0, edges[a, b])
        for a, b in edges
        for pair in product(ids_by_class[a], ids_by_class[b])
    ]
    actual = link_greedily(
        frame(
            "left_class int, right_class int, weight int",
            [(*e, w) for e, w in edges.items()],
        ),
        frame("is_left boolean, class int, id long", members),
    )
    assert_rows(actual, [link[:3] for link in brute_force.greedy_links(pairs)])


def test_dominant_pair_linking_matches_sequential_greedy(spark):
    rng, edges = random.Random(0), {}
    for left in range(200):
        for right in rng.choices(range(left // 4 * 4, left // 4 * 4 + 4), k=2):
            edges[left, 200 + right] = rng.randrange(2)
    classes = [*range(400), *rng.sample(range(400), 150)]
    ids = rng.sample(range(1000), len(classes))
    assert_matches_greedy_links(
        edges, [(class_id < 200, class_id, n) for class_id, n in zip(classes, ids)]
    )


def test_large_tied_classes_are_linked_in_one_pass(spark, many_partitions, passes):
    members = [(True, n % 2, n) for n in range(200)] + [
        (False, 2 + n % 3, n) for n in range(150)
    ]
    assert_matches_greedy_links(
        {(left, right): 7 for left in (0, 1) for right in (2, 3, 4)}, members
    )
    assert len(passes) == 1


def test_dependent_links_need_no_extra_passes(spark, passes, monkeypatch):
    monkeypatch.setattr(pairing, "_UNDIVIDED_EDGES", 0, raising=False)
    rng = random.Random(1)
    # Most weights tie in each of the three components, so nodes compete for the same match
    # and links resolve one at a time.
    pairs = [
        (a, 30 + b)
        for a, b in product(range(30), repeat=2)
        if a % 3 == b % 3 and a != b
    ]
    edges = {pair: int(rng.random() < 0.1) for pair in pairs}
    classes = [*range(60), *rng.choices(range(60), k=40)]
    ids = rng.sample(range(-500, 500), len(classes))
    assert_matches_greedy_links(
        edges, [(class_id < 30, class_id, n) for class_id, n in zip(classes, ids)]
    )
    assert len(passes) == 1


def test_account_linking_with_skewed_keys_matches_brute_force(spark, monkeypatch):
    sparse_record = dict.fromkeys(company(0)) | {"name": "Acme Coffee", "country": "GB"}
    left = [
        {"source_id": n, **(corrupt_company(company(n), n) if n % 7 else sparse_record)}
        for n in range(60)
    ]
    right = [
        {"source_id": n, **corrupt_company(company(80 - n), -n)} for n in range(60)
    ]
    pairs = brute_force.score_pairs(
        [{"record_id": row["source_id"], **row} for row in left],
        [{"duns": row["source_id"], **row} for row in right],
        max_block=len(right),
    )
    links = brute_force.greedy_links([pair for pair in pairs if pair[-1] >= 5])
    assert (5, 100) in {link[2:] for link in links}
    unmatched = [
        (n, None, None, None) for n in set(range(60)) - {link[0] for link in links}
    ]
    unmatched += [
        (None, n, None, None) for n in set(range(60)) - {link[1] for link in links}
    ]

    thresholds, original_fn = [], linking._edges
    monkeypatch.setattr(
        linking,
        "_edges",
        lambda *args: thresholds.append(args[1]) or original_fn(*args),
    )
    monkeypatch.setattr(linking, "_PAIRS_PER_CLASS", 0.5)
    input_dfs = (table("company_records", *rows) for rows in (left, right))
    assert_rows(linking.link_accounts(*input_dfs, crowded_entries=3), links + unmatched)
    assert len(thresholds) > 1
