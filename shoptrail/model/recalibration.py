"""Platt scaling: calibrate class-weighted scores with a linear transform of their log-odds."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, least, lit, log, try_divide

from shoptrail.functions.numbers import log_loss, coalesce_zero, sigmoid
from shoptrail.session import checkpoint_to_shared_folder

LOWEST, HIGHEST = 0.001, 0.999


def clipped_log_odds(probability: Column) -> Column:
    clipped = least(greatest(probability, lit(LOWEST)), lit(HIGHEST))
    return log(clipped / (1 - clipped))


class Correction(NamedTuple):
    intercept: float
    slope: float

    def apply(self, probability: Column) -> Column:
        """Return the calibrated purchase probability."""
        return sigmoid(self.intercept + self.slope * clipped_log_odds(probability))


def fit_recalibration(predictions: DataFrame) -> DataFrame:
    """Return one row with the fitted ``Correction`` and the mean log loss before and after it.

    The coefficients and ``loss_after`` are null if there is no unique finite solution.
    """
    log_odds = clipped_log_odds(col("probability")).alias("log_odds")
    score_counts = checkpoint_to_shared_folder(
        predictions.groupBy(log_odds, "label").count()
    )
    intercept, slope = (
        lit(value).cast("double")
        for value in _fit_correction(score_counts) or (None, None)
    )

    def mean_loss(log_odds: Column) -> Column:
        weighted_loss = col("count") * log_loss(log_odds, col("label"))
        return try_divide(F.sum(weighted_loss), F.sum("count"))

    return score_counts.agg(
        coalesce_zero(F.sum("count")).alias("cases"),
        intercept.alias("intercept"),
        slope.alias("slope"),
        mean_loss(col("log_odds")).alias("loss_before"),
        mean_loss(intercept + slope * col("log_odds")).alias("loss_after"),
    )


def _fit_correction(score_counts: DataFrame) -> Correction | None:
    # If the classes are separable, a steeper slope always lowers the loss: no finite optimum exists.
    label_ranges = (
        score_counts.groupBy("label")
        .agg(F.min("log_odds"), F.max("log_odds"))
        .collect()
    )
    if len(label_ranges) < 2:
        return None
    (_, low, high), (_, other_low, other_high) = label_ranges
    if high <= other_low or other_high <= low:
        return None
    vectors = score_counts.withColumn("features", array_to_vector(array("log_odds")))
    model = LogisticRegression(
        weightCol="count", regParam=0.0, tol=1e-12, maxIter=200
    ).fit(vectors)
    return Correction(model.intercept, float(model.coefficients[0]))
