"""Model selection: evaluate hyperparameters on held-out sessions or a later time period."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, fields, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_last,
    lit,
    posexplode,
    row_number,
    struct,
)

from shoptrail.model.diagnostics import loss_curve
from shoptrail.model.evaluation import (
    AUC_COLUMNS,
    compute_classification_metrics,
    roc_auc,
)
from shoptrail.model.features import build_examples_since, build_labelled_examples
from shoptrail.model.scoring import Scorer
from shoptrail.model.splits import balanced_weight, session_fold
from shoptrail.model.training import COMPACT_PARAMS, BoostingParams, Trainer
from shoptrail.period import timestamp_literal
from shoptrail.schemas import TableSpec
from shoptrail.session import checkpoint_to_shared_folder, run_concurrently
from shoptrail.warehouse import Warehouse

log = logging.getLogger(__name__)

FOLDS = 5

FOLD_AUC = TableSpec("fold_auc", {"fold": "int", **AUC_COLUMNS})
BEST_SETTINGS = TableSpec(
    "best_settings",
    {
        field.name: "double" if field.type == "float" else "int"
        for field in fields(BoostingParams)
    },
)

# Without subsampling, the validation loss is smooth enough to locate its minimum.
UNSAMPLED = BoostingParams(
    max_depth=3, learning_rate=0.1, row_sampling=1.0, feature_sampling=1.0
)

# Stop once this many rounds together give a relative loss improvement below MIN_LOSS_DELTA.
EARLY_STOPPING_PATIENCE = 15
MIN_LOSS_DELTA = 1e-4

# Up to this many carts, early stopping starts with its shortest training run.
FEW_CARTS = 1_000

# The production hyperparameters and three alternatives, all with the full number of rounds. The
# grid is orthogonal: each pairwise combination of depth, learning rate and sampling appears once.
DEFAULT_GRID = (
    BoostingParams(),
    BoostingParams(max_depth=3, learning_rate=0.02),
    BoostingParams(max_depth=3, row_sampling=0.6, feature_sampling=0.6),
    BoostingParams(learning_rate=0.02, row_sampling=0.6, feature_sampling=0.6),
)


def cross_validate(
    events: DataFrame,
    warehouse: Warehouse,
    settings: BoostingParams = COMPACT_PARAMS,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Run k-fold cross-validation grouped by session and return the out-of-fold scores.

    Each fold is scored with a model, scaler and vocabulary fitted on the other folds. Per-fold
    ROC AUC is written to the ``fold_auc`` table in ``warehouse``.
    """
    examples = checkpoint_to_shared_folder(
        build_labelled_examples(events).withColumn("fold", session_fold(num_folds))
    )

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        model = Trainer(examples.where(~is_held_out)).fit(settings)
        return checkpoint_to_shared_folder(
            Scorer(model).score_as_trained(examples.where(is_held_out))
        )

    fold_scores = run_concurrently(
        warehouse.spark, [partial(score_fold, fold) for fold in range(num_folds)]
    )
    scores = reduce(DataFrame.unionByName, fold_scores)
    for row in warehouse.publish(FOLD_AUC, roc_auc(scores, ["fold"])).collect():
        log.info("Fold %s: ROC AUC %s", row.fold, row.auc)
    return scores


def backtest(
    events: DataFrame, cutoff: datetime, settings: BoostingParams = COMPACT_PARAMS
) -> DataFrame:
    """Score carts at or after ``cutoff`` with a model trained only on earlier events.

    Training labels also respect the cutoff: a session that only purchases after it is labelled 0.
    """
    return _fit_before(events, cutoff, settings).score_as_trained(
        _build_examples_since(events, cutoff)
    )


def compare_with_retrained(
    events: DataFrame,
    saved: Scorer,
    cutoff: datetime,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Evaluate a saved model and one retrained up to ``cutoff`` on the same later carts.

    Returns accuracy and ROC AUC per ``model``. If the saved model has no category means, it falls
    back to those of the retrained model.
    """
    retrained = _fit_before(events, cutoff, settings)
    carts = _build_examples_since(events, cutoff)
    for name, scorer in {"saved": saved, "retrained": retrained}.items():
        means_source = retrained if scorer.model.category_means is None else scorer
        enriched = means_source.with_saved_means(carts)
        carts = enriched.withColumn(name, scorer.probability()).drop("category_avg")
    predictions = carts.unpivot("label", ["saved", "retrained"], "model", "probability")
    return compute_classification_metrics(predictions, ["model"])


def _fit_before(
    events: DataFrame, cutoff: datetime, settings: BoostingParams
) -> Scorer:
    training_events = events.where(col("event_time") < timestamp_literal(cutoff))
    return Scorer(
        Trainer(
            checkpoint_to_shared_folder(build_labelled_examples(training_events))
        ).fit(settings)
    )


def _build_examples_since(events: DataFrame, cutoff: datetime) -> DataFrame:
    return build_examples_since(events, timestamp_literal(cutoff))


def _split_by_session(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    examples = checkpoint_to_shared_folder(build_labelled_examples(events))
    is_held_out = session_fold(FOLDS) == 0
    return examples.where(~is_held_out), examples.where(is_held_out)


def find_stopping_round(losses: Sequence[float], patience: int) -> int | None:
    """Return the first round (1-based) with no improvement for ``patience`` rounds, or None."""
    best_round, best_loss = 0, math.inf
    for current_round, loss in enumerate(losses, start=1):
        if loss < best_loss * (1 - MIN_LOSS_DELTA):
            best_round, best_loss = current_round, loss
        elif current_round - best_round >= patience:
            return current_round
    return None


def build_round_schedule(carts: int, patience: int, most: int) -> list[int]:
    """Return the round counts to try in order until early stopping triggers.

    The schedule affects only training cost, not the stopping round. Larger datasets take longer to
    overfit, so the initial count doubles with each tenfold increase in carts. Each later count is
    twice the previous one, capped at ``most``. If the first two would total at least ``most``
    rounds, the schedule is a single run of ``most`` rounds.
    """
    orders_of_magnitude = math.log10(max(1, carts / FEW_CARTS))
    initial_rounds = max(1, math.ceil(3 * patience * 2**orders_of_magnitude))
    schedule = [initial_rounds if 3 * initial_rounds < most else most]
    while schedule[-1] < most:
        schedule.append(2 * schedule[-1])
    return [*schedule[:-1], most]


def train_with_early_stopping(
    events: DataFrame,
    folder: Warehouse,
    settings: BoostingParams = UNSAMPLED,
    patience: int = EARLY_STOPPING_PATIENCE,
) -> DataFrame:
    """Train until the loss on held-out sessions stops improving, and save the best round's model.

    Returns the class-weighted validation loss and accuracy for each round up to the stopping round.
    Spark can't warm-start a model, so a run that ends too soon is refitted with more rounds.
    """
    train_df, validation_df = _split_by_session(events)
    if validation_df.isEmpty():
        raise ValueError("There are no held-out sessions to measure the loss on.")
    trainer = Trainer(train_df)
    weight = balanced_weight(trainer.label_counts)
    for rounds in build_round_schedule(
        sum(trainer.label_counts.values()), patience, settings.rounds
    ):
        scorer = Scorer(trainer.fit(replace(settings, rounds=rounds)))
        carts = scorer.with_saved_means(validation_df)
        curve = checkpoint_to_shared_folder(
            loss_curve(carts, scorer, range(1, rounds + 1), weight)
        )
        losses = [row.log_loss for row in curve.collect()]
        if stopping_round := find_stopping_round(losses, patience):
            break

    best_round = 1 + losses.index(min(losses[:stopping_round]))
    replace(
        scorer.model, trees=scorer.model.trees.where(col("tree_id") <= best_round)
    ).save(folder)
    truncated_curve = curve.where(col("rounds") <= (stopping_round or rounds))
    return truncated_curve.withColumn("is_saved", col("rounds") == best_round)


def tune_hyperparameters(
    events: DataFrame, folder: Warehouse, grid: Sequence[BoostingParams] = DEFAULT_GRID
) -> DataFrame:
    """Rank candidates by ROC AUC on held-out sessions; save the best hyperparameters and model.

    All candidates share one encoded training set and are fitted concurrently as memory allows.
    """
    train_df, validation_df = _split_by_session(events)
    trainer = Trainer(train_df)

    def fit(settings: BoostingParams) -> Scorer:
        return Scorer(trainer.fit(settings))

    fit_jobs = [partial(fit, settings) for settings in grid]
    scorers = run_concurrently(folder.spark, fit_jobs, trainer.fits_at_once())
    scores = array(*[scorer.probability() for scorer in scorers])
    predictions = (
        scorers[0]
        .with_saved_means(validation_df)
        .select("label", posexplode(scores).alias("candidate", "probability"))
    )
    param_structs = [
        struct(*[lit(value).alias(name) for name, value in asdict(settings).items()])
        for settings in grid
    ]
    rank_window = Window.orderBy(desc_nulls_last("auc"), "candidate")
    trials = checkpoint_to_shared_folder(
        roc_auc(predictions, ["candidate"])
        .withColumn("settings", array(*param_structs)[col("candidate")])
        .select(
            row_number().over(rank_window).alias("auc_rank"),
            "candidate",
            "settings.*",
            "auc",
        )
    )
    best_trial_df = trials.where((col("auc_rank") == 1) & col("auc").isNotNull())
    best_trial = best_trial_df.first()
    if best_trial is None:
        raise ValueError(
            "Settings can't be compared unless held-out sessions have both labels."
        )
    folder.table(BEST_SETTINGS).replace(best_trial_df)
    scorers[best_trial.candidate].model.save(folder)
    return trials


def best_settings(folder: Warehouse) -> BoostingParams:
    """Load the hyperparameters saved by ``tune_hyperparameters``."""
    return BoostingParams(**folder.read(BEST_SETTINGS).first().asDict())
