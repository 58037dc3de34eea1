"""Queries that train purchase models. Models and their reports are saved to ``out_dir``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.model import selection
from shoptrail.model.bundle import MODEL_BUNDLE, PurchaseModel
from shoptrail.model.features import CART_KEY, build_labelled_examples
from shoptrail.model.scoring import Scorer
from shoptrail.model.training import (
    COMPACT_PARAMS,
    BoostingParams,
    Trainer,
    train_and_evaluate,
)
from shoptrail.plans.defaults import BACKTEST_CUTOFF
from shoptrail.schemas import CART_SCORES, TOPIC_MESSAGES
from shoptrail.session import checkpoint_to_shared_folder
from shoptrail.streaming.scoring import full_feature_scoring, message_scores
from shoptrail.warehouse import Warehouse


def model_training_job(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingParams = BoostingParams(),
    out_dir: str | None = None,
) -> DataFrame:
    """Train, evaluate and save the production model, and return its score for every cart."""
    events = Warehouse(spark, data_dir).events()
    return train_and_evaluate(events, Warehouse(spark, out_dir), settings)


def train_then_serve_job(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingParams = COMPACT_PARAMS,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Train and save a model on the fact table, then score streamed carts with the same features.

    A resumed run reuses the saved model instead of retraining.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, out_dir)
    historical_events = source.events()
    if not target.table(MODEL_BUNDLE).exists():
        Trainer(
            checkpoint_to_shared_folder(build_labelled_examples(historical_events))
        ).fit(settings).save(target)
    scorer = Scorer(PurchaseModel.load(target))
    scores_table = target.table(CART_SCORES).create()
    messages = source.stream(TOPIC_MESSAGES, batch_files)
    job = full_feature_scoring(
        messages, historical_events, scorer, scores_table, target
    )
    job.catch_up(target.checkpoint("full_feature_scoring"))
    return message_scores(scores_table).drop("price")


def model_time_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = BACKTEST_CUTOFF,
    settings: BoostingParams = COMPACT_PARAMS,
) -> DataFrame:
    """Simulate production by training on data before ``cutoff`` and scoring the carts after it."""
    scores = selection.backtest(Warehouse(spark, data_dir).events(), cutoff, settings)
    return scores.select(*CART_KEY, "label", "probability", "prediction")


def model_retraining_gain(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = BACKTEST_CUTOFF,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Compare the saved model with a retrained candidate on the carts after ``cutoff``."""
    source = Warehouse(spark, data_dir)
    baseline_scorer = Scorer(PurchaseModel.load(source))
    return selection.compare_with_retrained(
        source.events(), baseline_scorer, cutoff, settings
    )


def model_cross_validation(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingParams = COMPACT_PARAMS,
    out_dir: str | None = None,
) -> DataFrame:
    """Return out-of-fold cart scores using session-grouped folds, and report ROC AUC per fold."""
    events = Warehouse(spark, data_dir).events()
    scores = selection.cross_validate(events, Warehouse(spark, out_dir), settings)
    return scores.select(*CART_KEY, "label", "fold", "probability")


def boosting_early_stopping(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingParams = selection.UNSAMPLED,
    out_dir: str | None = None,
) -> DataFrame:
    """Train with early stopping on validation loss, save the best model and return loss by round."""
    events = Warehouse(spark, data_dir).events()
    return selection.train_with_early_stopping(
        events, Warehouse(spark, out_dir), settings
    )


def model_tuning(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[BoostingParams] = selection.DEFAULT_GRID,
    out_dir: str | None = None,
) -> DataFrame:
    """Grid-search tree depth, learning rate and sampling rate by held-out ROC AUC; save the best."""
    return selection.tune_hyperparameters(
        Warehouse(spark, data_dir).events(), Warehouse(spark, out_dir), grid
    )
