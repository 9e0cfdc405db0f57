"""BM25 top-k retrieval over a corpus for many query items, without an inverted document index.

The query terms are compiled into an automaton, which is broadcast and counts term occurrences
directly in the texts. One scan computes corpus statistics, and a second scores each document for
every item it shares a term with. Text is never shuffled or materialized: tasks emit only their
counts, then their local top-k documents per item. Items are processed in blocks of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from firmmatch.llm.corpus import VALID_TEXT, broadcast_with_code, stored
from firmmatch.llm.features import iter_text_batches
from firmmatch.llm.term_automaton import TermCounts, TopKDocuments, TermAutomaton
from firmmatch.operators.keyed import aggregate
from firmmatch.sources.scratch import run_with_metrics
from firmmatch.validation import require_columns, require_positive

# Maximum size in bytes of a block's query terms, excluding its largest item.
# The automaton needs up to about 50 bytes of memory per term byte.
BLOCK_BYTES = 2 << 20

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Sentinel term id for corpus-wide totals over all terms, including non-query terms.
_ANY_TERM = -1
# Each item's top-k results are merged in groups of this many tasks, then globally.
_TASKS_PER_HEAT = 1000


@dataclass(frozen=True)
class Bm25:
    """Parameters for BM25 in integer arithmetic, so scores do not depend on summation order.

    ``saturation`` is k1 in tenths, and ``length_percent`` is b in percent.
    """

    saturation: int = 20
    length_percent: int = 50


@dataclass(frozen=True)
class _Scorer:
    """BM25 parameters together with corpus document and token counts and per-term IDF weights."""

    formula: Bm25
    n_texts: int
    n_terms: int
    weights: np.ndarray

    def gains(self, doc_lengths: np.ndarray, term_counts: TermCounts) -> np.ndarray:
        b_percent = self.formula.length_percent
        # The intermediate product can overflow 64 bits before the division.
        relative_lengths = (
            doc_lengths.astype(object)
            * b_percent
            * self.n_texts
            // max(self.n_terms, 1)
        )
        length_norms = self.formula.saturation * (
            100 - b_percent + relative_lengths.astype(np.int64)
        )
        saturated_tf = (
            10**9
            * term_counts.count
            // (1000 * term_counts.count + length_norms[term_counts.text])
        )
        return self.weights[term_counts.term] * saturated_tf


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int = 50,
    formula: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (item_id, rank, doc_id, score) for the top ``k`` documents per (item_id, text) item.

    Terms are runs of ASCII letters, ASCII digits and non-ASCII characters; only A to Z are
    lowercased. Terms are deduplicated within an item. Only positive scores are ranked, with ties
    broken by ascending ``doc_id``, nulls last.

    Texts are never truncated. A null or empty text has no terms: such documents are excluded from
    the statistics and the ranking, and such items produce no rows. Duplicate document rows are
    counted and ranked separately. Item rows with the same id, including null, are merged into one
    item with the union of their terms. Other columns are ignored, and empty input returns no rows.
    """
    require_columns(documents, ["doc_id", "text"])
    require_columns(items, ["item_id", "text"])
    require_positive(k=k, block_bytes=block_bytes)
    if formula.saturation < 0 or not 0 <= formula.length_percent <= 100:
        raise ValueError(
            f"{formula} needs a saturation of 0 or more and a percentage up to 100"
        )
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"binary({VALID_TEXT}) AS text"
    )
    rankings = [
        _rank_block(texts, block, k, formula) for block in _blocks(items, block_bytes)
    ]
    empty_ranking = items.limit(0).selectExpr(
        "item_id", "0 AS rank", "0L AS doc_id", "0L AS score"
    )
    return reduce(DataFrame.unionByName, rankings, empty_ranking)


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield blocks of (item_id, terms) rows, checking block sizes before collecting them."""
    lowercase_expr = (
        f"translate({VALID_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    terms_expr = (
        f"explode(regexp_extract_all({lowercase_expr}, r'{_TERM_PATTERN}', 0)) AS term"
    )
    item_terms = aggregate(
        items.selectExpr("item_id", terms_expr).distinct(),
        ["item_id"],
        terms="collect_list(term)",
        size="sum(octet_length(term) + 1)",
    )
    item_terms, metrics = run_with_metrics(
        stored, item_terms, size="coalesce(sum(size), 0)"
    )
    n_blocks = metrics["size"] // block_bytes + 1
    while True:
        block_expr = f"pmod(xxhash64(item_id), {n_blocks})"
        block_sizes = dict(
            aggregate(item_terms, [block_expr], load="sum(size) - max(size)").collect()
        )
        if max(block_sizes.values(), default=0) <= block_bytes:
            break
        n_blocks += n_blocks // 2 + 1
    for block_id in sorted(block_sizes):
        yield item_terms.where(f"{block_expr} = {block_id}").select(
            "item_id", "terms"
        ).toArrow()


def _rank_block(texts: DataFrame, block: pa.Table, k: int, formula: Bm25) -> DataFrame:
    """Materialize one block's ranking, so that only one automaton is in memory at a time."""
    spark = texts.sparkSession
    automaton = broadcast_with_code(
        spark, TermAutomaton(block["terms"].combine_chunks())
    )
    partition_top_k = _search_partition_top_k(
        texts, automaton, _build_scorer(texts, automaton, formula), k
    )
    merge_groups = partition_top_k.selectExpr(
        "*", f"spark_partition_id() div {_TASKS_PER_HEAT} AS heat"
    )
    group_top_k = _best(merge_groups, "item, heat", k).drop("heat", "rank")
    item_ids = spark.createDataFrame(
        pa.table({"item": range(len(block)), "item_id": block["item_id"]})
    )
    global_top_k = _best(group_top_k, "item", k).join(broadcast(item_ids), "item")
    ranking = stored(global_top_k.select("item_id", "rank", "doc_id", "score"))
    automaton.destroy()
    return ranking


def _build_scorer(texts: DataFrame, shared: Broadcast, formula: Bm25) -> _Scorer:
    """Build a scorer from corpus statistics, collecting one row per query term to the driver."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        doc_freqs = np.zeros(automaton.n_terms, np.int64)
        n_texts = 0
        n_terms = 0
        for batch in batches:
            for doc_lengths, term_counts in map(
                automaton.scan, iter_text_batches(batch["text"])
            ):
                np.add.at(doc_freqs, term_counts.term, 1)
                n_texts = n_texts + np.count_nonzero(doc_lengths)
                n_terms = n_terms + doc_lengths.sum()
        matched_terms = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {
                "term": matched_terms,
                "holders": doc_freqs[matched_terms],
                "uses": 0 * matched_terms,
            }
        )
        yield pa.record_batch(
            {"term": [_ANY_TERM], "holders": [n_texts], "uses": [n_terms]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_terms, "term long, holders long, uses long"
    )
    totals = aggregate(
        partial_counts, ["term"], holders="sum(holders)", uses="sum(uses)"
    )
    term_stats = {
        term: (doc_freq, occurrences)
        for term, doc_freq, occurrences in totals.collect()
    }
    n_texts, n_terms = term_stats.pop(_ANY_TERM, (0, 0))
    idf_weights = np.zeros(shared.value.n_terms, np.int64)
    for term, (doc_freq, _) in term_stats.items():
        idf_weights[term] = floor(1000 * log((2 * n_texts + 2) / (2 * doc_freq + 1)))
    return _Scorer(formula, n_texts, n_terms, idf_weights)


def _search_partition_top_k(
    texts: DataFrame, shared: Broadcast, scorer: _Scorer, k: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        top_k = TopKDocuments(automaton.n_items, k)
        for batch in batches:
            offset = 0
            for doc_lengths, term_counts in map(
                automaton.scan, iter_text_batches(batch["text"])
            ):
                for rows, scores in automaton.scores(
                    term_counts, scorer.gains(doc_lengths, term_counts)
                ):
                    top_k.offer(batch["doc_id"].take(offset + rows), scores)
                offset += len(doc_lengths)
        yield from top_k.batches()

    return texts.mapInArrow(search_partition, "item long, doc_id long, score long")


def _best(rows: DataFrame, partition_by: str, k: int) -> DataFrame:
    rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, doc_id NULLS LAST)"
    return rows.selectExpr("*", f"{rank_expr} AS rank").where(f"rank <= {k}")
