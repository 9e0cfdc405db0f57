import re
from collections import Counter, defaultdict
from math import floor, log

import pyarrow as pa
import pytest

from firmmatch.llm import lexical_search, term_automaton
from firmmatch.llm.lexical_search import Bm25, rank_documents
from firmmatch.llm.queries import benchmark_search
from firmmatch.llm.sql import BENCHMARK_SEARCH_SQL
from firmmatch.llm.term_automaton import TermAutomaton
from tests.compare import assert_same_table
from tests.llm.texts import (
    documents,
    generate_prose,
    run_corpus_sql,
    with_conflicting_columns,
    make_documents,
)
from tests.rows import assert_rows, frame


def items(*rows: tuple):
    return frame("item_id long, text string", rows)


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def ranking(
    rows: list[tuple], queries: list[tuple], k: int, bm25: Bm25 = Bm25()
) -> list[tuple]:
    """Return the top-k (item_id, rank, doc_id, score) rows per item by scoring every document."""
    doc_term_counts = [
        (doc_id, count_terms(text)) for doc_id, text in rows if count_terms(text)
    ]
    doc_freq = Counter(
        term for _, term_counts in doc_term_counts for term in term_counts
    )
    total_terms = sum(term_counts.total() for _, term_counts in doc_term_counts)
    length_percent = bm25.length_percent

    def score_document(term_counts: Counter, terms: set) -> int:
        length_norm = (
            100
            - length_percent
            + length_percent * term_counts.total() * len(doc_term_counts) // total_terms
        )
        return sum(
            floor(1000 * log((2 * len(doc_term_counts) + 2) / (2 * doc_freq[term] + 1)))
            * (
                10**9
                * term_counts[term]
                // (1000 * term_counts[term] + bm25.saturation * length_norm)
            )
            for term in terms & term_counts.keys()
        )

    terms_by_item, results = defaultdict(set), []
    for item_id, text in queries:
        terms_by_item[item_id].update(count_terms(text))
    for item_id, terms in terms_by_item.items():
        scores = [
            (doc_id, score_document(term_counts, terms))
            for doc_id, term_counts in doc_term_counts
        ]
        scores.sort(key=lambda row: (-row[1], row[0] is None, row[0]))
        results += [
            (item_id, rank, *row)
            for rank, row in enumerate(scores[:k], 1)
            if row[1] > 0
        ]
    return results


def test_query_matches_reference_sql(spark, tables):
    expected = run_corpus_sql(BENCHMARK_SEARCH_SQL, tables)
    assert_same_table(benchmark_search(spark, tables).toArrow(), expected)


def test_automaton_matches_whole_terms_only():
    automaton = TermAutomaton(pa.array([["he", "the"], ["é", "he"]]))
    lengths, hits = automaton.scan(
        [b"He,he_HE then", b"", b"t", b"he", "É é thé".encode()]
    )
    assert lengths.tolist() == [4, 0, 1, 1, 3]
    assert list(zip(*hits)) == [(0, 0, 3), (3, 0, 1), (4, 2, 1)]


def test_ranking_is_unaffected_by_batching_partitioning_and_skew(spark, monkeypatch):
    texts = [generate_prose("hot" if n % 3 == 0 else n, 5 + n % 40) for n in range(900)]
    rows = [((n * 37) % 1000, text) for n, text in enumerate(texts)]
    queries = [(n, generate_prose(-n, 12)) for n in range(12)] + [
        (12, generate_prose("hot", 4))
    ]
    block_sizes = []
    automaton_cls = lexical_search.TermAutomaton
    monkeypatch.setattr(
        lexical_search,
        "TermAutomaton",
        lambda terms: block_sizes.append(len(terms)) or automaton_cls(terms),
    )
    monkeypatch.setattr(lexical_search, "_TASKS_PER_HEAT", 2)
    monkeypatch.setattr(term_automaton, "_CELLS_AT_ONCE", 300)
    bm25 = Bm25(saturation=12, length_percent=75)
    ranked_df = rank_documents(
        make_documents(rows).repartition(5), items(*queries), 7, bm25, 500
    )
    assert_rows(ranked_df, ranking(rows, queries, 7, bm25))
    assert len(block_sizes) > 1 and sum(block_sizes) == len(queries)


def test_handles_edge_case_rows(spark):
    rows = [
        *(
            (1, None),
            (2, ""),
            (3, "?!"),
            (None, "tie"),
            (9, "TIE"),
            (4, "tie"),
            (4, "tie"),
        ),
        *(
            (5, generate_prose("long", 200_000) + " needle"),
            (6, "Ünï\0ünï 𠀀\xa0x"),
            (7, "needles"),
        ),
    ]
    queries = [
        (1, "tie tie"),
        (2, None),
        (3, ""),
        (None, "needle"),
        (4, "ünï"),
        (4, "𠀀\xa0x TIE"),
    ]
    corpus_df, queries_df = (
        with_conflicting_columns(df)
        for df in (make_documents(rows), items(*queries * 2))
    )
    expected = ranking(rows, queries, 50)
    assert [row[2] for row in expected if row[0] == 1] == [4, 4, 9, None]
    assert_rows(rank_documents(corpus_df, queries_df), expected)


@pytest.mark.parametrize(
    "texts, asked", [([], [(1, "a")]), (["a"], []), ([None], [(1, "a")])]
)
def test_handles_empty_tables(spark, texts, asked):
    ranked_df = rank_documents(documents(*texts), items(*asked))
    assert (
        ranked_df.columns == ["item_id", "rank", "doc_id", "score"]
        and ranked_df.isEmpty()
    )
