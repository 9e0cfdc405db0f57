"""Evaluate match quality against manual reviews and the service's own responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, posexplode

from firmmatch.functions import text
from firmmatch.functions.statistics import wilson_lower_bound
from firmmatch.operators.blocking import DirectoryIndex
from firmmatch.operators.inputs import (
    standardize,
    standardize_inquiries,
    with_inquiry_id,
)
from firmmatch.operators.joins import lookup, splittable_join
from firmmatch.operators.keyed import aggregate, latest, with_null_row
from firmmatch.operators.matching import (
    best_candidates,
    rank_candidates,
    score_inquiries,
)
from firmmatch.operators.neighbourhood import (
    ORDERS,
    WINDOW,
    needed_windows,
    with_second_search,
)
from firmmatch.operators.replies import parse_match_responses, get_usable_candidates
from firmmatch.operators.results import (
    MINIMUM_CONFIDENCE,
    accept_matches,
    select_graded_candidates,
    classify_response_outcomes,
)
from firmmatch.schemas import INQUIRY_FIELDS
from firmmatch.sources.scratch import checkpointed, staged
from firmmatch.validation import CONFIDENCE_CODES, require_positive

REVIEW_KEY = ("response_id", "duns")

_PRECISION = "try_divide(true_accepts, true_accepts + false_accepts) AS match_precision"


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each reviewed candidate's ``verdict``: its latest non-null ``is_match``."""
    return aggregate(
        reviews.where("is_match IS NOT NULL"),
        REVIEW_KEY,
        verdict="max_by(is_match, struct(reviewed_at, review_id))",
    )


def with_reviewed_account(reviews: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each review's account (``source_id``) and exclusion reason (``problem``).

    ``responses`` must be parsed. ``problem`` is null for a valid review, otherwise 'undecided',
    'no_such_candidate' (not found in a response with status 'ok') or 'no_account'.
    """
    candidates = get_usable_candidates(responses).selectExpr(
        *REVIEW_KEY, "source_id", "true AS offered"
    )
    return splittable_join(reviews, candidates.distinct(), REVIEW_KEY).selectExpr(
        *reviews.columns,
        "source_id",
        """CASE WHEN is_match IS NULL THEN 'undecided'
                WHEN offered IS NULL THEN 'no_such_candidate'
                WHEN source_id IS NULL THEN 'no_account' END AS problem""",
    )


def final_matches(auto_matches: DataFrame, valid_reviews: DataFrame) -> DataFrame:
    """Apply valid reviews to the automatic (source_id, duns) match of each account.

    The latest review per account and company is the verdict for that pair. An account's latest
    positive verdict makes its match 'confirmed' or 'corrected'. Without one, the match is
    'withdrawn' if the automatic match has a negative verdict, and 'unreviewed' otherwise.
    """
    order_by = ["reviewed_at", "review_id"]
    keys = ["source_id", "duns"]
    verdicts = checkpointed(
        latest(valid_reviews.select(*keys, "is_match", *order_by), keys, order_by)
    )
    approved = latest(verdicts.where("is_match"), ["source_id"], order_by).selectExpr(
        "source_id", "duns AS approved_duns", "review_id AS approval"
    )
    rejected = verdicts.where("NOT is_match").selectExpr(*keys, "review_id AS refusal")
    matches = (
        auto_matches.select(*keys)
        .join(rejected, keys, "left")
        .join(approved, "source_id", "full")
    )
    return matches.withColumnRenamed("duns", "automatic_duns").selectExpr(
        "source_id",
        "coalesce(approved_duns, if(refusal IS NULL, automatic_duns, NULL)) AS duns",
        "automatic_duns",
        """CASE WHEN approved_duns = automatic_duns THEN 'confirmed'
                WHEN approved_duns IS NOT NULL THEN 'corrected'
                WHEN refusal IS NOT NULL THEN 'withdrawn'
                ELSE 'unreviewed' END AS outcome""",
        "coalesce(approval, refusal) AS review_id",
    )


def get_candidates_with_verdicts(
    responses: DataFrame, reviews: DataFrame, *columns: str
) -> DataFrame:
    """Select the given columns and ``verdict`` for each usable candidate in the parsed responses.

    The verdict is null if no review reached a decision.
    """
    candidates = select_graded_candidates(responses, "duns", *columns)
    return splittable_join(candidates, get_latest_verdicts(reviews), REVIEW_KEY)


def threshold_sweep(responses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute acceptance counts, precision and recall at each confidence threshold from 1 to 10.

    ``responses`` must be parsed.
    """
    counts_by_account = aggregate(
        get_candidates_with_verdicts(
            responses, reviews, "source_id", "confidence_code"
        ),
        ["source_id", "confidence_code"],
        candidates="count(1)",
        confirmed="count_if(verdict)",
        refuted="count_if(NOT verdict)",
    ).selectExpr("*", "max(confidence_code) OVER (PARTITION BY source_id) AS best_code")

    # Count each account only at its highest code so that the counts are additive across codes.
    counts_by_code = aggregate(
        counts_by_account,
        ["confidence_code"],
        **{
            column: f"sum({column})"
            for column in ("candidates", "confirmed", "refuted")
        },
        accounts="count(source_id) FILTER (WHERE confidence_code = best_code)",
    )
    thresholds = with_null_row(counts_by_code).selectExpr(
        "*",
        f"explode(sequence({CONFIDENCE_CODES[0]}, {CONFIDENCE_CODES[-1]})) AS minimum_confidence",
    )
    meets_threshold = "confidence_code >= minimum_confidence"
    return aggregate(
        thresholds,
        ["minimum_confidence"],
        accepted=f"sum(if({meets_threshold}, candidates, 0))",
        accounts=f"sum(if({meets_threshold}, accounts, 0))",
        true_accepts=f"sum(if({meets_threshold}, confirmed, 0))",
        false_accepts=f"sum(if({meets_threshold}, refuted, 0))",
        missed=f"sum(if(NOT {meets_threshold}, confirmed, 0))",
    ).selectExpr(
        "*",
        _PRECISION,
        "try_divide(true_accepts, true_accepts + missed) AS match_recall",
    )


def compute_grade_precision(responses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute precision per custom grade in the parsed responses, with a 95% Wilson lower bound."""
    return aggregate(
        get_candidates_with_verdicts(responses, reviews, "grade"),
        ["grade"],
        candidates="count(1)",
        reviewed="count(verdict)",
        confirmed="count_if(verdict)",
    ).selectExpr(
        "*",
        "try_divide(confirmed, reviewed) AS match_precision",
        f"{wilson_lower_bound('confirmed', 'reviewed')} AS precision_low",
    )


def evaluate_matcher(
    responses: DataFrame,
    reviews: DataFrame,
    index: DirectoryIndex,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
) -> DataFrame:
    """Compute the directory matcher's precision and recall on reviewed pairs, per country.

    Companies missing from the directory are excluded. Only reviewed inquiries are matched, and the
    response JSON is not read.
    """
    reviewed = _get_reviewed_inquiries(responses, reviews, index.directory)
    ranked = accept_matches(
        rank_candidates(score_inquiries(reviewed, index)), minimum_confidence
    )
    retrieved = ranked.selectExpr(
        "inquiry_id", "duns", "accepted AND candidate_no = 1 AS chosen"
    )
    return aggregate(
        lookup(reviewed, retrieved, ["inquiry_id", "duns"]),
        [f"{text.clean_text('country')} AS country"],
        confirmed="count_if(verdict)",
        reachable="count_if(verdict AND chosen IS NOT NULL)",
        true_accepts="count_if(verdict AND chosen)",
        false_accepts="count_if(NOT verdict AND chosen)",
    ).selectExpr("*", _PRECISION, "try_divide(true_accepts, confirmed) AS match_recall")


def compute_recovery_gain(
    responses: DataFrame,
    reviews: DataFrame,
    index: DirectoryIndex,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    window_size: int = WINDOW,
) -> DataFrame:
    """Count, per country, confirmed pairs accepted via blocking keys or via a second search.

    ``gained`` counts the second search's true positives and ``false_gains`` its false positives.
    """
    reviewed = _get_reviewed_inquiries(responses, reviews, index.directory)
    best = with_second_search(
        reviewed.drop("inquiry_id"), index, minimum_confidence, window_size
    )
    matches = accept_matches(best, minimum_confidence).where("accepted")
    return aggregate(
        lookup(
            reviewed,
            matches.select("inquiry_id", "duns", "recovered"),
            ["inquiry_id", "duns"],
        ),
        [f"{text.clean_text('country')} AS country"],
        confirmed="count_if(verdict)",
        found_by_keys="count_if(verdict AND NOT recovered)",
        gained="count_if(verdict AND recovered)",
        false_gains="count_if(NOT verdict AND recovered)",
    )


def compute_window_recall(
    responses: DataFrame,
    reviews: DataFrame,
    directory: DataFrame,
    window_sizes: Sequence[int],
    sort_orders: Sequence[Sequence[str]] = ORDERS,
) -> DataFrame:
    """Compute sorted-neighbourhood recall per sort order and window size, for tuning both.

    The sort order 'any' is the union of all orders. ``by_one_order`` counts the confirmed pairs
    found by exactly one order, which would be lost without it. Only reviewed pairs whose company
    is in the directory are included.
    """
    require_positive(windows=min(window_sizes, default=0))
    reviewed = _get_reviewed_inquiries(responses, reviews, directory)
    keys = ["inquiry_id", "duns"]
    verdict_counts = aggregate(
        reviewed, keys, ayes="count_if(verdict)", noes="count_if(NOT verdict)"
    )
    labelled = staged(verdict_counts)
    standardized = standardize_inquiries(reviewed), standardize(directory, "duns")
    min_windows = aggregate(
        needed_windows(labelled, *standardized, sort_orders),
        keys,
        needs="collect_list(struct(order_no, needed))",
    )
    order_names = [*map(", ".join, sort_orders), "any"]
    parameter_grid = (
        with_null_row(labelled.join(min_windows, keys, "left"))
        .select("*", explode(lit(sorted(set(window_sizes)))).alias("window_size"))
        .selectExpr(
            "*", "filter(needs, need -> need.needed <= window_size).order_no AS ways"
        )
        .select("*", posexplode(lit(order_names)).alias("order_no", "sort_order"))
    )
    in_window = f"if(order_no = {len(sort_orders)}, size(ways) > 0, array_contains(ways, order_no))"
    return aggregate(
        parameter_grid,
        ["sort_order", "window_size"],
        confirmed="coalesce(sum(ayes), 0)",
        confirmed_reached=f"sum(if({in_window}, ayes, 0))",
        refuted_reached=f"sum(if({in_window}, noes, 0))",
        by_one_order=f"sum(if({in_window} AND size(ways) = 1, ayes, 0))",
    ).selectExpr("*", "try_divide(confirmed_reached, confirmed) AS recall")


def compute_service_agreement(
    responses: DataFrame,
    index: DirectoryIndex,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
) -> DataFrame:
    """Count per country how often the directory matcher and the service accept the same company."""
    outcomes = classify_response_outcomes(
        parse_match_responses(responses), minimum_confidence
    )
    service_results = with_inquiry_id(outcomes.where("outcome != 'failed'")).selectExpr(
        "response_id",
        "source_id",
        "inquiry_id",
        f"{text.clean_text('country')} AS country",
        "if(accepted, duns, NULL) AS service_duns",
    )
    best = accept_matches(
        best_candidates(score_inquiries(responses, index)), minimum_confidence
    )
    local_matches = best.where("accepted").selectExpr(
        "inquiry_id", "duns AS local_duns"
    )
    outcome = """CASE WHEN service_duns = local_duns THEN 'same'
                      WHEN service_duns != local_duns THEN 'different'
                      WHEN service_duns IS NOT NULL THEN 'service_only'
                      WHEN local_duns IS NOT NULL THEN 'local_only'
                      ELSE 'neither' END AS outcome"""
    return aggregate(
        lookup(service_results.distinct(), local_matches, ["inquiry_id"]),
        ["country", outcome],
        replies="count(1)",
        accounts="count(DISTINCT source_id)",
    )


def _get_reviewed_inquiries(
    responses: DataFrame, reviews: DataFrame, directory: DataFrame
) -> DataFrame:
    """Join the latest verdicts on companies in the directory to their inquiries."""
    verdicts = splittable_join(
        get_latest_verdicts(reviews), directory, ["duns"], "left_semi"
    )
    inquiries = responses.selectExpr("response_id", *INQUIRY_FIELDS).distinct()
    joined = splittable_join(verdicts, inquiries, ["response_id"], "inner")
    return checkpointed(with_inquiry_id(joined))
