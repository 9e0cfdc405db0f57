"""Calibration of the service's confidence codes to match probabilities."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame

from firmmatch.operators.keyed import aggregate
from firmmatch.operators.reviews import get_candidates_with_verdicts
from firmmatch.sources.scratch import checkpointed


def calibrate_confidence(replies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Estimate a ``probability`` per reviewed code by isotonic regression on confirmation rates."""
    reviewed = get_candidates_with_verdicts(replies, reviews, "confidence_code").where(
        "verdict IS NOT NULL"
    )
    code_counts = checkpointed(
        aggregate(
            reviewed,
            ["confidence_code"],
            reviewed="count(1)",
            confirmed="count_if(verdict)",
        )
    )
    if code_counts.isEmpty():
        return code_counts.selectExpr("*", "double(NULL) AS probability")
    training_data = code_counts.selectExpr(
        "*", "double(confidence_code) AS code", "confirmed / reviewed AS share"
    )
    estimator = IsotonicRegression(
        featuresCol="code",
        labelCol="share",
        weightCol="reviewed",
        predictionCol="probability",
    )
    return estimator.fit(training_data).transform(training_data).drop("code", "share")
