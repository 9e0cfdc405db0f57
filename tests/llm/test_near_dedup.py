import re

import numpy as np
import pyarrow as pa
import pytest

from firmmatch.llm import minhash, near_dedup
from firmmatch.llm.lsh_forest import LshForest, recall_at
from firmmatch.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from firmmatch.llm.queries import near_copies
from firmmatch.llm.sql import NEAR_COPIES_SQL
from tests.compare import assert_same_table
from tests.llm.texts import (
    documents,
    edited,
    generate_prose,
    run_corpus_sql,
    with_conflicting_columns,
    make_documents,
)
from tests.rows import assert_rows, frame, values


def shingles(text: str) -> set:
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def classes(texts: list[str]) -> list[tuple]:
    """Return the expected (doc_id, class_id, n_links, class_size) rows by comparing all pairs."""
    shingle_sets = list(map(shingles, texts))
    adjacency = np.array(
        [[5 * len(a & b) >= 4 * len(a | b) for b in shingle_sets] for a in shingle_sets]
    )
    reachable = adjacency
    for _ in range(len(texts).bit_length()):
        reachable = reachable @ reachable
    return [
        (n, reachable[n].argmax(), adjacency[n].sum() - 1, reachable[n].sum())
        for n in range(len(texts))
    ]


def compute_minhash_labels(texts: list[str]) -> list[np.ndarray]:
    permutations = minhash.generate_permutations(24)
    return [
        minhash.labels(shingle_set, permutations)
        for shingle_set in minhash.iter_shingle_sets(pa.array(texts), 5)
    ]


def test_query_matches_reference_sql(spark, tables):
    assert_same_table(
        near_copies(spark, tables).toArrow(), run_corpus_sql(NEAR_COPIES_SQL, tables)
    )


def test_splitting_large_group_into_blocks_preserves_all_edges(
    spark, monkeypatch, many_partitions
):
    base_text = generate_prose("base", 110)
    chain_words = generate_prose("chain", 300).split()
    texts = [
        *(
            edited(base_text, *range(n % 97, 110, 30 + n), word=f"x{n}")
            for n in range(150)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)),
        *(
            generate_prose(n, 30) + " " + generate_prose("shared", 60)
            for n in range(60)
        ),
        *[base_text] * 20,
    ]
    monkeypatch.setattr(near_dedup, "_MEMBERS_PER_LANE", 30)
    clusters_df = cluster_near_duplicates(documents(*texts), block_texts=16)
    expected = classes(texts)
    assert_rows(clusters_df, expected, "doc_id", "class_id", "n_links", "class_size")
    deduplicated_df = drop_near_duplicates(documents(*texts), block_texts=16)
    assert_rows(deduplicated_df, {row[1:2] for row in expected}, "doc_id")


def test_counts_edges_in_highly_similar_group_without_pairwise_comparison(
    spark, monkeypatch
):
    base_text = generate_prose("base", 300)
    assignment_dfs = []
    original_seats = near_dedup._seats
    monkeypatch.setattr(
        near_dedup,
        "_seats",
        lambda *args: assignment_dfs.append(original_seats(*args)) or assignment_dfs[0],
    )
    corpus_df = documents(
        *(edited(base_text, n % 300, word=f"x{n}") for n in range(3000))
    )
    assert_rows(
        cluster_near_duplicates(corpus_df), [(0, 2999)] * 3000, "class_id", "n_links"
    )
    assert assignment_dfs[0].isEmpty()


def test_prunes_candidates_that_only_share_a_template(spark, monkeypatch):
    template = generate_prose("template", 80)
    assignment_dfs = []
    original_seats = near_dedup._seats
    monkeypatch.setattr(
        near_dedup,
        "_seats",
        lambda *args: assignment_dfs.append(original_seats(*args))
        or assignment_dfs[-1],
    )
    for num_pages in (1000, 4000):
        pages = [f"{template} {generate_prose(n, 20)}" for n in range(num_pages)]
        near_duplicates = [edited(pages[n], 5 * n) for n in range(20)]
        duplicates_df = cluster_near_duplicates(
            documents(*pages, *near_duplicates), block_texts=64
        ).where("n_links > 0")
        expected = [(n + offset, n, 1) for n in range(20) for offset in (0, num_pages)]
        assert_rows(duplicates_df, expected, "doc_id", "class_id", "n_links")
        assert (
            assignment_dfs[-1].selectExpr("sum(size(seats))").first()[0] < num_pages / 5
        )


def test_outliers_keep_edges_to_each_other_and_to_template(spark):
    template = generate_prose("template", 64)
    pages = [f"{template} {generate_prose(n, 4 + n % 20)}" for n in range(200)]
    extended_pages = [
        f"{page} {generate_prose(-n, n % 25, 'de')}"
        for n, page in enumerate(pages[:100])
    ]
    texts = [template, *pages, *extended_pages]
    clusters_df = cluster_near_duplicates(
        documents(*texts), block_texts=16, trees=48, target_recall=0.999_999
    )
    assert_rows(
        clusters_df, classes(texts), "doc_id", "class_id", "n_links", "class_size"
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_prose("long", 100_000)
    words = generate_prose("edge", 14).split()
    rows = [
        *(
            (1, None),
            (2, ""),
            (3, "?!"),
            (4, "Two words"),
            (5, "two, WORDS!"),
            (6, "two"),
        ),
        *(
            (None, long_text),
            (7, edited(long_text, 99_999)),
            (8, "twice"),
            (8, "twice"),
            (None, "no id"),
        ),
        # Sharing 8 of 10 shingles meets the Jaccard threshold exactly; 6 of 8 falls below it.
        *((9, " ".join(words)), (10, " ".join(words[:12])), (11, " ".join(words[:10]))),
    ]
    corpus_df = with_conflicting_columns(make_documents(rows))
    expected = [
        *(
            (1, 1, 1),
            (2, 1, 1),
            (3, 3, 0),
            (4, 4, 1),
            (5, 4, 1),
            (6, 6, 0),
            (None, 7, 1),
        ),
        *(
            (7, 7, 1),
            (8, 8, 1),
            (8, 8, 1),
            (None, None, 0),
            (9, 9, 1),
            (10, 9, 1),
            (11, 11, 0),
        ),
    ]
    assert_rows(
        cluster_near_duplicates(corpus_df), expected, "doc_id", "class_id", "n_links"
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert_rows(
        deduplicated_df, [(n,) for n in (1, 3, 4, 6, 7, 8, None, 9, 11)], "doc_id"
    )
    assert cluster_near_duplicates(documents()).isEmpty()


def test_prefix_collision_rate_matches_theoretical_recall():
    full_texts = [generate_prose(n, 104) for n in range(1500)]
    truncated_texts = [" ".join(text.split()[:84]) for text in full_texts]
    label_diffs = np.array(compute_minhash_labels(full_texts)) ^ np.array(
        compute_minhash_labels(truncated_texts)
    )
    for depth in (8, 7, 6):
        collision_rate = (label_diffs >> 8 * (8 - depth) == 0).any(axis=1).mean()
        assert collision_rate == pytest.approx(recall_at(0.8, depth, 24), abs=0.01)


@pytest.mark.parametrize("kept_words, depths", [(103, [8]), (84, [6, 7])])
def test_search_shortens_prefixes_only_as_needed_per_text(spark, kept_words, depths):
    full_texts = [generate_prose(n, 104) for n in range(600)]
    texts = full_texts + [" ".join(text.split()[:kept_words]) for text in full_texts]
    signatures_df = frame(
        "node long, labels array<long>", enumerate(compute_minhash_labels(texts))
    )
    branches_df = LshForest(
        signatures_df, 24, threshold=0.8, target_recall=0.997
    ).search()
    depth_by_node = dict(values(branches_df, "node", "depth"))
    assert min(depth_by_node.values()) in depths
    assert list(depth_by_node.values()).count(8) >= 0.97 * len(texts)
    assert 0.995 * len(texts) <= len(depth_by_node) == branches_df.count()


def test_finds_pair_at_threshold_among_many_highly_similar_pairs(spark):
    full_texts = [generate_prose(n, 104, "de") for n in range(600)]
    truncated_texts = [" ".join(text.split()[:84]) for text in full_texts]
    label_diffs = np.array(compute_minhash_labels(full_texts)) ^ np.array(
        compute_minhash_labels(truncated_texts)
    )
    matches_prefix_only = (label_diffs >> 16 == 0).any(axis=1) & (label_diffs != 0).all(
        axis=1
    )
    pair_index = np.flatnonzero(matches_prefix_only)[0]
    similar_texts = [
        generate_prose(n, num_words) for n in range(1200) for num_words in (103, 104)
    ]
    clusters_df = cluster_near_duplicates(
        documents(full_texts[pair_index], truncated_texts[pair_index], *similar_texts),
        target_recall=0.997,
    )
    assert_rows(
        clusters_df.where("doc_id < 2"), [(0, 1), (0, 1)], "class_id", "n_links"
    )


def test_raises_when_too_few_trees_for_target_recall(spark):
    with pytest.raises(ValueError, match="trees"):
        cluster_near_duplicates(documents("a"), trees=2)
