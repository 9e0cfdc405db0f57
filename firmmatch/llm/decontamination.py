"""Exact detection of benchmark contamination in a corpus, using weighted shingles.

An item's anchors are its highest-weighted shingles, chosen so that the combined weight of the rest
is below the threshold (prefix filtering). Every passage that reaches the threshold therefore
contains an anchor. Anchors are looked up at every word position of every document, and the
item-length passages around each hit are compared with the item.

Words are case-insensitive runs of letters, marks and digits. No Python runs on the executors,
and candidate passages are the only corpus text that is shuffled.
"""

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from firmmatch.llm.corpus import TEXT, TEXT_DIGEST, stored
from firmmatch.llm.sieve import drop_documents
from firmmatch.operators.documents import with_pushdown_barrier
from firmmatch.operators.joins import lookup
from firmmatch.operators.keyed import aggregate
from firmmatch.validation import require_columns, require_positive

# Larger indexes are sharded, with one corpus scan per shard. A key takes about 60 bytes.
MAX_BROADCAST_KEYS = 2_000_000

# Normalize to upper case, which also makes ß match its upper-case form SS.
_WORDS_EXPR = rf"regexp_extract_all(upper({TEXT}), r'[\p{{L}}\p{{M}}\p{{N}}]+', 0)"
# Floating-point weight sums are inexact; this tolerance errs towards selecting an extra anchor.
_ROUNDING_TOLERANCE = 1e-9


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Find each document's best passage for every (item_id, text) benchmark item it contains.

    Returns (doc_id, digest, item_id, first_word, n_words, similarity), with 0-based word positions.
    Similarity is the fraction of the item's shingle weight found in the passage, and is at least
    ``threshold``. A shingle's weight is 1 / the number of distinct item texts containing it, which
    downweights wording shared by many items. Ties go to the earliest passage.

    Every passage that reaches the threshold is found, even if edited or truncated. Items shorter
    than a shingle must match in full, and items without words match nothing. Duplicate documents
    and items count once.
    """
    require_columns(documents, ["doc_id", "text"])
    require_columns(benchmark, ["item_id", "text"])
    require_positive(shingle_words=shingle_words, max_broadcast_keys=max_broadcast_keys)
    if not 0 < threshold <= 1:
        raise ValueError("use a threshold above 0 and up to 1")

    tokenized = benchmark.selectExpr("item_id", f"{_WORDS_EXPR} AS words").distinct()
    tokenized = stored(
        tokenized.selectExpr("*", "xxhash64(words) AS item", "size(words) AS n_words")
    )
    items = tokenized.where("n_words > 0").drop("item_id").distinct()
    shingles = _build_weighted_shingles(items, shingle_words)
    passages = _find_candidate_passages(
        documents, _select_anchors(shingles, threshold), max_broadcast_keys
    )

    scored = _verify_passages(
        passages, _group_shingles_by_weight(shingles), shingle_words
    )
    best_passages = aggregate(
        scored,
        ["doc_id", "digest", "item"],
        best="max(struct(similarity, -first_word AS earliness, n_words))",
    )
    matches = stored(best_passages.where(f"best.similarity >= {threshold}D"))
    return lookup(
        matches, tokenized.select("item", "item_id"), ["item"], "inner"
    ).selectExpr(
        "doc_id",
        "digest",
        "item_id",
        "-best.earliness AS first_word",
        "best.n_words",
        "best.similarity",
    )


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return (doc_id, contaminated, n_items, item_ids, similarity) for every document row.

    ``item_ids`` is sorted, and ``similarity`` is the best match's score, or 0; see
    ``find_benchmark_matches`` for details and options. Texts of any length are searched in full,
    and null or empty ones are clean. IDs may be null, and duplicate rows get identical results.
    Other columns are ignored. An empty corpus returns no rows, and an empty benchmark leaves all
    documents clean.
    """
    matches = aggregate(
        find_benchmark_matches(documents, benchmark, **options),
        ["struct(doc_id, digest) AS key"],
        items="array_sort(collect_list(struct(item_id)))",
        similarity="max(similarity)",
    )
    document_keys = documents.selectExpr(
        f"struct(doc_id, {TEXT_DIGEST} AS digest) AS key"
    )
    return lookup(document_keys, stored(matches), ["key"]).selectExpr(
        "key.doc_id",
        "items IS NOT NULL AS contaminated",
        "bigint(coalesce(array_size(items), 0)) AS n_items",
        "coalesce(items.item_id, array()) AS item_ids",
        "coalesce(similarity, 0) AS similarity",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` would flag, preserving all columns."""
    return drop_documents(
        documents, find_benchmark_matches(documents, benchmark, **options)
    )


def _select_anchors(shingles: DataFrame, threshold: float) -> DataFrame:
    """Select each item's highest-weighted shingles, as a hash ``key`` and a ``size`` in words."""
    cumulative_weight = "sum(weight) OVER (PARTITION BY item ORDER BY weight, shingle)"
    total_weight = "sum(weight) OVER (PARTITION BY item)"
    words_expr = "split(shingle, ' ') AS words"
    ranked = shingles.selectExpr(
        "*", words_expr, f"{cumulative_weight} / {total_weight} AS share"
    )
    anchors = ranked.where(col("share") >= threshold - _ROUNDING_TOLERANCE)
    return stored(
        anchors.selectExpr(
            "item", "n_words", "size(words) AS size", "xxhash64(words) AS key"
        )
    )


def _find_candidate_passages(
    documents: DataFrame, anchors: DataFrame, max_keys: int
) -> DataFrame:
    """Extract the ``words`` around each occurrence of an item's anchor in a document."""
    # Safe to collect: at most one row per shingle size.
    size_counts = aggregate(anchors, ["size"], anchors="count(1)").collect()
    probes = _explode_shingles(documents, sorted(row.size for row in size_counts))

    n_shards = max(ceil(sum(row.anchors for row in size_counts) / max_keys), 1)
    shard = pmod(xxhash64("item", "key"), lit(n_shards))
    hits = [
        _join_anchors(probes, anchors.where(shard == shard_id))
        for shard_id in range(n_shards)
    ]
    # Materialize each shard's hits separately, so that only one shard is in memory at a time.
    return reduce(
        DataFrame.unionByName, [stored(passages.distinct()) for passages in hits]
    )


def _explode_shingles(documents: DataFrame, sizes: list[int]) -> DataFrame:
    """Return one row per shingle of each size. Codegen passes ``words`` on without copying."""
    # Without the barrier, the digest and words would be recomputed for every shingle.
    texts = documents.select("doc_id", "text")
    texts = with_pushdown_barrier(texts, digest=TEXT_DIGEST, words=_WORDS_EXPR).drop(
        "text"
    )
    if not sizes:
        texts, sizes = texts.where("false"), [1]
    starts = "if(size(words) < size, NULL, sequence(0, size(words) - size))"
    return (
        texts.selectExpr("*", f"explode(array({', '.join(map(str, sizes))})) AS size")
        .selectExpr("*", f"explode({starts}) AS start")
        .selectExpr("* EXCEPT (size)", "xxhash64(slice(words, start + 1, size)) AS key")
    )


def _join_anchors(probes: DataFrame, anchors: DataFrame) -> DataFrame:
    hits = probes.join(broadcast(anchors.drop("size")), "key")
    # Hits in the same item-length chunk share a passage: that chunk and its two neighbours.
    passage_start = "int(greatest(start div n_words - 1, 0) * n_words)"
    words_expr = f"slice(words, {passage_start} + 1, 3 * n_words) AS words"
    return hits.selectExpr(
        "doc_id", "digest", "item", "n_words", f"{passage_start} AS begin", words_expr
    )


def _verify_passages(
    passages: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """Score each item-length window between a passage's first and last matching shingle.

    No other window can contain more matching shingles. Usually one window covers them all.
    """
    joined = lookup(passages, items, ["item"], "inner")
    shingled = with_pushdown_barrier(joined, shingles=_shingles_expr(shingle_words))
    overlapping = with_pushdown_barrier(
        shingled, first=_first_shared_position_expr("shingles")
    ).where("first >= 0")
    window_size = f"greatest(n_words - {shingle_words - 1}, 1)"
    last_start = f"size(shingles) - {_first_shared_position_expr('reverse(shingles)')} - {window_size}"
    starts = f"sequence(first, greatest(first, {last_start}))"
    aligned = overlapping.selectExpr("*", f"explode({starts}) AS skipped")
    window = f"slice(shingles, skipped + 1, {window_size})"
    matched_weight = f"size(array_intersect(part.shingles, {window})) * part.weight"
    return aligned.selectExpr(
        "doc_id",
        "digest",
        "item",
        "begin + skipped AS first_word",
        "least(n_words, size(words) - skipped) AS n_words",
        f"round(aggregate(parts, 0D, (sum, part) -> sum + {matched_weight}) / total, 12) AS similarity",
    )


def _first_shared_position_expr(shingles: str) -> str:
    """Return SQL for the 0-based index of the first shingle in the item's ``parts``, or -1."""
    shared = f"array_intersect({shingles}, flatten(parts.shingles))"
    return f"int(coalesce(array_position({shingles}, get({shared}, 0)), 0) - 1)"


def _build_weighted_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per item and distinct ``shingle``, with its inverse-frequency ``weight``."""
    distinct_shingles = f"array_distinct({_shingles_expr(shingle_words)})"
    shingles = items.selectExpr(
        "item", "n_words", f"explode({distinct_shingles}) AS shingle"
    )
    weights = aggregate(shingles, ["shingle"], weight="1 / count(1)")
    return stored(lookup(shingles, weights, ["shingle"]))


def _group_shingles_by_weight(shingles: DataFrame) -> DataFrame:
    """Group each item's shingles into equal-weight ``parts`` and compute their ``total`` weight."""
    weight_groups = aggregate(
        shingles, ["item", "weight"], shingles="collect_list(shingle)"
    )
    return stored(
        aggregate(
            weight_groups,
            ["item"],
            parts="array_sort(collect_list(struct(weight, shingles)))",
            total="sum(weight * size(shingles))",
        )
    )


def _shingles_expr(shingle_words: int) -> str:
    """Return SQL for the shingles of ``words`` in order, with size capped at the item's length."""
    length = f"least({shingle_words}, n_words)"
    starts = f"sequence(1, greatest(size(words) - {length} + 1, 1))"
    return f"transform({starts}, i -> array_join(slice(words, i, {length}), ' '))"
