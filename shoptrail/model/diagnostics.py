"""Diagnostics for a saved model: loss curves, feature ablation, training-serving skew and drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from shoptrail.functions.events import CATEGORY_LEVELS
from shoptrail.functions.numbers import log_loss, sigmoid
from shoptrail.model.encoding import NUMERIC_FEATURES, summarize_scaled_features
from shoptrail.model.features import (
    UNSERVED_FEATURES,
    complete_examples,
    with_stored_counts,
)
from shoptrail.model.predictions import predicts_purchase
from shoptrail.model.scoring import Scorer
from shoptrail.session import checkpoint_to_shared_folder

FEATURE_GROUPS = (*NUMERIC_FEATURES, *CATEGORY_LEVELS)


def _count_flipped_predictions(baseline: Column, variant: Column) -> Column:
    return count_if(predicts_purchase(baseline) != predicts_purchase(variant)).alias(
        "flipped"
    )


def loss_curve(
    examples: DataFrame,
    scorer: Scorer,
    rounds: Sequence[int],
    weight: Column | None = None,
) -> DataFrame:
    """Compute log loss and accuracy at each given boosting round, in one pass over the trees."""
    rounds = list(rounds)
    weight = lit(1) if weight is None else weight
    log_odds = col("log_odds")
    label = col("label")
    is_correct = (predicts_purchase(sigmoid(log_odds)) == label).cast("int")
    metrics = (
        examples.withColumn("staged", scorer.log_odds(stages=rounds))
        .select("label", posexplode_outer("staged").alias("id", "log_odds"))
        .groupBy("id")
        .agg(
            (F.sum(weight * log_loss(log_odds, label)) / F.sum(weight)).alias(
                "log_loss"
            ),
            (F.sum(weight * is_correct) / F.sum(weight)).alias("accuracy"),
        )
    )
    stages = examples.sparkSession.range(len(rounds), numPartitions=1)
    return (
        stages.join(metrics, "id", "left")
        .select(lit(rounds)[col("id")].alias("rounds"), "log_loss", "accuracy")
        .orderBy("rounds")
    )


def feature_ablation(carts: DataFrame, scorer: Scorer) -> DataFrame:
    """Measure score changes and flipped predictions when each feature group's inputs are zeroed."""
    ablations = [None, *FEATURE_GROUPS]
    scored = carts.select(scorer.log_odds(blanked=ablations).alias("log_odds"))
    baseline, *ablated_scores = (
        sigmoid(col("log_odds")[i]) for i in range(len(ablations))
    )
    effects = [
        struct(
            lit(group).alias("feature_group"),
            avg(F.abs(ablated - baseline)).alias("mean_abs_change"),
            _count_flipped_predictions(baseline, ablated),
        )
        for group, ablated in zip(FEATURE_GROUPS, ablated_scores)
    ]
    effects_df = scored.agg(array(*effects).alias("effects")).select(inline("effects"))
    return effects_df.orderBy(desc("mean_abs_change"))


def serving_skew(
    events: DataFrame, sessions: DataFrame, categories: DataFrame, scorer: Scorer
) -> DataFrame:
    """Compare scores from historical features with scores from stored counters, per category."""
    carts = complete_examples(events).withColumn("as_trained", scorer.inputs())
    carts_without_counts = carts.drop("user_activity_count", "category_popularity")
    scores = {
        "training": scorer.probability(col("as_trained")),
        "serving": scorer.probability(),
    }
    training, serving = map(col, scores)
    return (
        with_stored_counts(carts_without_counts, sessions, categories)
        .withColumns(dict.fromkeys(UNSERVED_FEATURES, lit(0)))
        .withColumns(scores)
        .groupBy("category_level1")
        .agg(
            count("*").alias("carts"),
            avg(training).alias("mean_training"),
            avg(serving).alias("mean_serving"),
            avg(F.abs(training - serving)).alias("mean_abs_gap"),
            _count_flipped_predictions(training, serving),
        )
    )


def feature_drift(carts: DataFrame, model_features: DataFrame) -> DataFrame:
    """Return each scaled feature's current statistics and its shift in mean since training.

    The shift is measured in units of the saved standard deviation.
    """
    std = when(col("scale_std") == 0, 1.0).otherwise(col("scale_std"))
    return (
        summarize_scaled_features(carts)
        .join(model_features, "feature_name", "left")
        .select(
            "feature_name",
            "observed",
            col("mean").alias("current_mean"),
            col("std").alias("current_std"),
            ((col("mean") - col("scale_mean")) / std).alias("mean_shift"),
        )
    )


def unseen_categories(carts: DataFrame, model_features: DataFrame) -> DataFrame:
    """Return the category values that have no one-hot feature, with their share of all carts."""
    counts = checkpoint_to_shared_folder(carts.groupBy(*CATEGORY_LEVELS).count())
    total_carts = counts.agg(F.sum("count")).scalar()
    one_hot_name = concat(lit("category_level"), "level_no", lit("_"), "category")
    return (
        counts.select(
            posexplode(array(*CATEGORY_LEVELS)).alias("place", "category"), "count"
        )
        .where(col("category") != "")
        .groupBy((col("place") + 1).alias("level_no"), "category")
        .agg(F.sum("count").alias("carts"))
        .join(model_features, one_hot_name == col("feature_name"), "left_anti")
        .withColumn("cart_share", col("carts") / total_carts)
    )
