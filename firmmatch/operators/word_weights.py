"""Token-based name similarity using Soft TF-IDF, which weights rare words above common ones.

By edit distance, "Ardal Consulting" is close to "Belkor Consulting" and far from "Consulting
Ardal". Soft TF-IDF reverses that ranking. Each name is a unit vector of its distinct words,
weighted by inverse document frequency (IDF) across directory names. Words that are mutual best
matches are aligned, and each pair contributes the product of its weights and its similarity.

Cohen, Ravikumar and Fienberg: A comparison of string distance metrics for name-matching, 2003.
"""

from pyspark.sql import DataFrame

from firmmatch.functions import text
from firmmatch.functions.similarity import CLOSE_SIMILARITY_THRESHOLD, similarity
from firmmatch.operators.documents import with_pushdown_barrier
from firmmatch.operators.joins import lookup, splittable_join
from firmmatch.operators.keyed import aggregate, with_null_row
from firmmatch.sources.scratch import run_with_metrics, staged

_NAME_COLUMNS = ("std_name", "entry_std_name")


def with_weighted_score(pairs: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``weighted_score``, the Soft TF-IDF similarity of ``std_name`` and ``entry_std_name``.

    The score ranges from 0 to 100 and is 0 if either name is null. Words can be aligned only if
    their similarity meets ``CLOSE_SIMILARITY_THRESHOLD``, with ties broken alphabetically.
    ``pairs`` is scanned multiple times.
    """
    names = pairs.selectExpr(
        f"explode(array({', '.join(_NAME_COLUMNS)})) AS name"
    ).distinct()
    vectors = staged(build_name_vectors(names, directory))
    input_vectors, entry_vectors = (
        vectors.toDF(column, f"_{column}") for column in _NAME_COLUMNS
    )
    with_vectors = splittable_join(
        lookup(pairs, input_vectors, _NAME_COLUMNS[:1]),
        entry_vectors,
        _NAME_COLUMNS[1:],
    )

    word_pairs = f"""flatten(transform(_std_name, a -> transform(_entry_std_name, b -> struct(
                    -({similarity('a.word', 'b.word')}) AS distance,
                    a.word AS own, b.word AS other, a.weight * b.weight AS weight))))"""
    with_close_pairs = with_pushdown_barrier(
        with_vectors,
        _close=f"filter({word_pairs}, pair -> -pair.distance >= {CLOSE_SIMILARITY_THRESHOLD})",
    )
    has_better_match = "exists(_close, it -> (it.own = pair.own OR it.other = pair.other) AND it < pair)"
    pair_score = f"if({has_better_match}, 0, -pair.distance * pair.weight)"
    score = f"coalesce(round(aggregate(_close, 0D, (sum, pair) -> sum + {pair_score}), 6), 0)"
    return with_close_pairs.selectExpr(*pairs.columns, f"{score} AS weighted_score")


def build_name_vectors(names: DataFrame, directory: DataFrame) -> DataFrame:
    """Build an L2-normalized ``vector`` of (word, weight) for each distinct standardized ``name``.

    Directory names are deduplicated first, so a chain with many entries does not inflate the
    document frequency of its own words.
    """
    directory_names = directory.selectExpr(
        f"{text.standardize_name('name')} AS name"
    ).distinct()
    directory_names, metrics = run_with_metrics(
        staged, directory_names, names="count(name)"
    )
    doc_frequencies = staged(
        aggregate(_tokenize_names(directory_names), ["word"], holders="count(1)")
    )
    idf_expr = f"1 + ln({metrics['names'] + 1} / (coalesce(holders, 0) + 1)) AS weight"
    weighted_words = lookup(
        _tokenize_names(names), doc_frequencies, ["word"]
    ).selectExpr("*", idf_expr)
    raw_vectors = aggregate(
        weighted_words, ["name"], words="sort_array(collect_list(struct(word, weight)))"
    )
    norm_expr = (
        "sqrt(aggregate(words, 0D, (sum, one) -> sum + one.weight * one.weight))"
    )
    return with_pushdown_barrier(raw_vectors, norm=norm_expr).selectExpr(
        "name",
        "transform(words, one -> struct(one.word, one.weight / norm AS weight)) AS vector",
    )


def evaluate_similarity_measures(
    labeled_pairs: DataFrame, directory: DataFrame
) -> DataFrame:
    """Compute precision and recall for each name similarity measure at each score threshold.

    ``labeled_pairs`` provides the ground truth as (name, match_name, verdict) rows.
    """
    pairs = labeled_pairs.where("verdict IS NOT NULL").selectExpr(
        f"{text.standardize_name('name')} AS std_name",
        f"{text.standardize_name('match_name')} AS entry_std_name",
        "verdict",
    )
    score_buckets = aggregate(
        with_weighted_score(staged(pairs), directory),
        [
            f"{similarity(*_NAME_COLUMNS)} div 10 AS by_edits",
            "floor(weighted_score / 10) AS by_words",
        ],
        confirmed="count_if(verdict)",
        refuted="count_if(NOT verdict)",
    )
    with_thresholds = (
        with_null_row(score_buckets)
        .selectExpr("*", "explode(sequence(10, 100, 10)) AS minimum_score")
        .selectExpr(
            "*",
            "stack(2, 'edit_distance', by_edits, 'soft_tfidf', by_words) AS (measure, tens)",
        )
    )
    meets_threshold = "10 * tens >= minimum_score"
    return aggregate(
        with_thresholds,
        ["measure", "minimum_score"],
        true_accepts=f"sum(if({meets_threshold}, confirmed, 0))",
        false_accepts=f"sum(if({meets_threshold}, refuted, 0))",
        missed=f"sum(if(NOT {meets_threshold}, confirmed, 0))",
    ).selectExpr(
        "*",
        "try_divide(true_accepts, true_accepts + false_accepts) AS match_precision",
        "try_divide(true_accepts, true_accepts + missed) AS match_recall",
    )


def _tokenize_names(names: DataFrame) -> DataFrame:
    return names.selectExpr("name", "explode(array_distinct(split(name, ' '))) AS word")
