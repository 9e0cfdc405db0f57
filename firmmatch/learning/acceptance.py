"""A classifier, trained on reviews, that predicts which of the service's candidates match."""

from pyspark.sql import DataFrame

from firmmatch.functions import text
from firmmatch.functions.similarity import is_match_rating, similarity
from firmmatch.learning.logistic import INTERCEPT, LogisticModel
from firmmatch.operators.grading import decode_match_codes, add_match_flags
from firmmatch.operators.joins import lookup, splittable_join
from firmmatch.operators.keyed import aggregate
from firmmatch.operators.replies import get_usable_candidates
from firmmatch.operators.reviews import REVIEW_KEY, get_latest_verdicts
from firmmatch.schemas import ADDRESS_FLAGS, IDENTITY_FLAGS

_RATED_GRADE_COMPONENTS = (
    "MG_Name",
    "MG_StreetNumber",
    "MG_StreetName",
    "MG_City",
    "MG_State",
    "MG_PostCode",
    "MG_Uniqueness",
)

# Candidate features are derived from the input and the reply's content, never from IDs.
_FEATURE_EXPRS = {
    "confidence": "confidence_code / 10",
    "confidence_squared": "power(confidence_code / 10, 2)",
    "service_name_score": "least(greatest(nameMatchScore, 0), 100) / 100",
    "no_name_score": "name_score IS NULL",
    "name_similarity": f"{similarity('asked_name', 'found_name')} / 100",
    "first_word_similarity": f"{similarity('asked_word', 'found_word')} / 100",
    "first_word_found": "contains(asked_name, found_word)",
    "no_name": "asked_name IS NULL",
    "later_candidate": "candidate_no > 1",
    "rivals": "ln(candidate_count)",
    "not_active": "match_status != 'Active'",
    **{
        f"{component}_equal": f"{component} = 'A'"
        for component in _RATED_GRADE_COMPONENTS
    },
    **{
        f"{component}_differs": f"{component} = 'F'"
        for component in _RATED_GRADE_COMPONENTS
    },
    "same_name_elsewhere": f"{is_match_rating('MG_Name')} AND MG_StreetName = 'F'",
    **{flag: flag for flag in (*IDENTITY_FLAGS, *ADDRESS_FLAGS)},
}
_FEATURES = {name: name for name in _FEATURE_EXPRS}

# Fallback when there are no reviews to train on; equivalent to the default confidence threshold.
_CONFIDENCE_ONLY_MODEL = LogisticModel({INTERCEPT: -4.5, "confidence": 10.0})


def build_candidate_features(replies: DataFrame) -> DataFrame:
    """Return one row per usable candidate, with the model's numeric and boolean features."""
    candidates = add_match_flags(
        decode_match_codes(get_usable_candidates(replies))
    ).selectExpr(
        "*",
        f"{text.standardize_name('name')} AS asked_name",
        f"{text.standardize_name('match_name')} AS found_name",
        "substring_index(asked_name, ' ', 1) AS asked_word",
        "substring_index(found_name, ' ', 1) AS found_word",
    )
    feature_exprs = (
        f"{expression} AS {name}" for name, expression in _FEATURE_EXPRS.items()
    )
    return candidates.selectExpr(
        "response_id", "candidate_no", "duns", *feature_exprs
    ).distinct()


def fit_acceptance_model(features: DataFrame, reviews: DataFrame) -> LogisticModel:
    """Fit a logistic regression model, using the latest review verdicts as labels."""
    examples = splittable_join(
        features, get_latest_verdicts(reviews), REVIEW_KEY, "inner"
    )
    return LogisticModel.fit(examples, _FEATURES, fallback=_CONFIDENCE_ONLY_MODEL)


def score(features: DataFrame, model: LogisticModel) -> DataFrame:
    """Predict each candidate's match ``probability`` and mark it ``accepted`` at 0.5 or above."""
    return features.selectExpr(
        "response_id",
        "candidate_no",
        "duns",
        f"{model.probability(_FEATURES)} AS probability",
        "probability >= 0.5 AS accepted",
    )


def evaluate_predictions(predictions: DataFrame, reviews: DataFrame) -> dict:
    """Compute ROC AUC, the Brier score and the Brier score of the best constant baseline.

    Reviews are first binned by probability to four decimals, which bounds the rows to be ranked.
    """
    bins = aggregate(
        lookup(reviews, predictions, REVIEW_KEY, "inner"),
        ["round(probability, 4) AS level"],
        yes="double(count_if(is_match))",
        no="double(count_if(NOT is_match))",
        error="sum(power(probability - int(is_match), 2))",
    )
    ranked = bins.selectExpr("*", "sum(no) OVER (ORDER BY level) - no / 2 AS outranked")
    metrics = aggregate(
        ranked,
        [],
        reviews="coalesce(bigint(sum(yes + no)), 0)",
        area_under_roc="try_divide(sum(yes * outranked), sum(yes) * sum(no))",
        squared_error="sum(error) / sum(yes + no)",
        squared_error_of_constant="sum(yes) * sum(no) / power(sum(yes + no), 2)",
    )
    return metrics.first().asDict()
