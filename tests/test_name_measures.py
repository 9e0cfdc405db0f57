from collections import Counter
from itertools import product
from math import hypot, log
from unicodedata import normalize

import pytest

from firmmatch.operators import spellings
from firmmatch.operators.word_weights import with_weighted_score
from firmmatch.session import temporary_settings
from tests import brute_force
from tests.plans import get_final_plan
from tests.rows import ACME, assert_rows, candidate, frame, table, values


def standard(name: str | None) -> str | None:
    return brute_force.standardized(ACME | {"name": name})[0]


def similarity(left: str | None, right: str | None) -> int:
    max_len = max(len(left), len(right)) if left and right else 0
    return (
        max_len and 100 * (max_len - brute_force.edit_distance(left, right)) // max_len
    )


def soft_tfidf(directory_names: list[str | None]):
    """Return a pure-Python Soft TF-IDF scorer with IDF weights from the given names."""
    names = set(filter(None, map(standard, directory_names)))
    doc_freq = Counter(token for name in names for token in set(name.split()))

    def vectorize(name: str | None) -> dict[str, float]:
        tokens = sorted((name or "").split())
        weights = {
            token: 1 + log((len(names) + 1) / (doc_freq[token] + 1)) for token in tokens
        }
        return {
            token: weight / hypot(*weights.values())
            for token, weight in weights.items()
        }

    def find_closest(token: str, candidates: dict) -> str:
        return max(candidates, key=lambda other: similarity(token, other))

    def score(left: str | None, right: str | None) -> float:
        left_vec = vectorize(left)
        right_vec = vectorize(right)
        return sum(
            left_vec[a] * right_vec[b] * similarity(a, b)
            for a, b in product(left_vec, right_vec)
            if similarity(a, b) >= 70
            and (find_closest(a, right_vec), find_closest(b, left_vec)) == (b, a)
        )

    return score


def test_weighted_scores_match_brute_force_without_python_udfs(spark):
    directory_names = [
        "Ardal Consulting Ltd",
        "Belkor Consulting",
        None,
        *["Chain"] * 30,
    ]
    directory_names += [f"Firm{n} Consulting" for n in range(40)]
    names = [
        "ARDAL CONSULTING",
        "CONSULTING ARDAL",
        "BELKOR CONSULTING",
        "ARDAAL",
        None,
        "CHAIN",
    ]
    names += ["ARDAL ARDAL ARDAX ARDAY", "ARDAZ 𠀀𠀁𠀂𠀃", "ARDAX 𠀀𠀁𠀂"]
    names += [" ".join(map(str, range(990, 1020)))]
    pairs = frame("std_name string, entry_std_name string", product(names, names))
    result = with_weighted_score(pairs, frame("name string", zip(directory_names)))
    actual = {row[:2]: row[2] for row in values(result)}
    score = soft_tfidf(directory_names)
    assert actual == pytest.approx(
        {pair: score(*pair) for pair in product(names, names)}, abs=1e-5
    )
    assert actual[names[0], names[1]] == 100 and actual[names[0], names[2]] < 10
    assert "Python" not in get_final_plan(result)


def test_variants_map_to_most_frequent_spelling_using_sort_merge_join(
    spark, many_partitions
):
    directory = table(
        "company_directory", *({"name": name} for name in ("Öl", "Öl Ltd", "Ol"))
    )
    records = table(
        "company_records", {"name": normalize("NFD", "Öl")}, {"name": "Unlisted é"}
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        variants = spellings.find_spelling_variants(records, directory)
        assert "SortMergeJoin" in get_final_plan(variants)
        assert_rows(
            variants,
            [("name", variant, "ÖL") for variant in ("OL", normalize("NFD", "ÖL"))],
        )
