"""Queries that apply the saved model or evaluate its scores."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.events import CART
from shoptrail.ingest.messages import parse_events
from shoptrail.model import diagnostics, evaluation
from shoptrail.model.bundle import PurchaseModel
from shoptrail.model.features import complete_examples, with_label, with_stored_counts
from shoptrail.model.recalibration import fit_recalibration
from shoptrail.model.scoring import HISTORY_SCORES, Scorer
from shoptrail.schemas import (
    CART_SCORES,
    CATEGORY_COUNTERS,
    MODEL_FEATURES,
    SESSION_COUNTERS,
    TOPIC_MESSAGES,
)
from shoptrail.session import run_concurrently
from shoptrail.warehouse import Warehouse


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged scores, each labelled by whether its session has a purchase."""
    source = Warehouse(spark, data_dir)
    return with_label(source.read(CART_SCORES), source.events())


def _load_model_and_carts(source: Warehouse) -> tuple[Scorer, DataFrame]:
    """Compile the saved model and build features and labels for all carts concurrently."""
    jobs = partial(Scorer, PurchaseModel.load(source)), partial(
        complete_examples, source.events()
    )
    return tuple(run_concurrently(source.spark, jobs))


def batch_cart_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score all historical carts using the training feature definitions, and store the scores."""
    scorer, carts_df = _load_model_and_carts(Warehouse(spark, data_dir))
    scores_df = scorer.score(carts_df)
    return Warehouse(spark, out_dir).publish(HISTORY_SCORES, scores_df)


def boosting_round_curve(
    spark: SparkSession, data_dir: str, rounds: Sequence[int] = range(50, 501, 50)
) -> DataFrame:
    """Measure loss and accuracy every 50 boosting rounds, to see how many trees are useful."""
    scorer, carts_df = _load_model_and_carts(Warehouse(spark, data_dir))
    return diagnostics.loss_curve(carts_df, scorer, rounds)


def model_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's features by how much ablating each one changes the scores of real carts."""
    scorer, carts_df = _load_model_and_carts(Warehouse(spark, data_dir))
    return diagnostics.feature_ablation(carts_df, scorer)


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores from stored counters with scores from full features, by category."""
    source = Warehouse(spark, data_dir)
    counters = source.read(SESSION_COUNTERS), source.read(CATEGORY_COUNTERS)
    return diagnostics.serving_skew(
        source.events(), *counters, Scorer(PurchaseModel.load(source))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the features of incoming carts with the saved scaler, to see if it is stale."""
    source = Warehouse(spark, data_dir)
    fields = ["user_session", "category_code", "price"]
    carts_df = parse_events(source.read(TOPIC_MESSAGES), CART, fields=fields)
    counters = source.read(SESSION_COUNTERS), source.read(CATEGORY_COUNTERS)
    features_df = with_stored_counts(carts_df, *counters)
    return diagnostics.feature_drift(features_df, source.read(MODEL_FEATURES))


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the categories of incoming carts that have no one-hot feature in the saved model."""
    source = Warehouse(spark, data_dir)
    carts_df = parse_events(source.read(TOPIC_MESSAGES), CART, fields=["category_code"])
    return diagnostics.unseen_categories(carts_df, source.read(MODEL_FEATURES))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the logged predictions, per class and averaged."""
    return evaluation.classification_report(_load_labelled_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the logged scores."""
    return evaluation.roc_auc(_load_labelled_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logged scores at each decision threshold from 5% to 95%."""
    return evaluation.threshold_sweep(_load_labelled_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged probabilities with observed purchase rates in ten bins."""
    return evaluation.calibration_bins(_load_labelled_scores(spark, data_dir))


def weekly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track weekly accuracy and ROC AUC of the logged scores, to decide when to retrain."""
    return evaluation.compute_weekly_metrics(_load_labelled_scores(spark, data_dir))


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mapping from the logged scores to calibrated purchase probabilities."""
    return fit_recalibration(_load_labelled_scores(spark, data_dir))
