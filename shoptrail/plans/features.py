"""Queries for each feature engineering step, from cart event to model input."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shoptrail.functions.events import CART
from shoptrail.ingest.messages import parse_events
from shoptrail.model import encoding, features, splits
from shoptrail.model.features import CART_KEY, get_cart_events
from shoptrail.schemas import (
    CATEGORY_COUNTERS,
    MODEL_FEATURES,
    SESSION_COUNTERS,
    TOPIC_MESSAGES,
)
from shoptrail.session import checkpoint_to_shared_folder, run_concurrently
from shoptrail.warehouse import Warehouse


def cart_purchase_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cart by whether its session has a purchase, before or after the cart event."""
    events_df = Warehouse(spark, data_dir).events()
    return features.with_label(get_cart_events(events_df).select(*CART_KEY), events_df)


def cart_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each cart's stored session and category counters, defaulting to 0."""
    source = Warehouse(spark, data_dir)
    carts_df = get_cart_events(source.events()).select(*CART_KEY, "category_code")
    counters = source.read(SESSION_COUNTERS), source.read(CATEGORY_COUNTERS)
    return features.with_stored_counts(carts_df, *counters)


def session_activity_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cart, count the earlier events in its session."""
    events_df = Warehouse(spark, data_dir).events()
    return features.get_carts_with_prior_counts(
        events_df, CART_KEY, ["user_activity_count"]
    )


def category_popularity_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cart, count the events with the same category code earlier that day."""
    events_df = Warehouse(spark, data_dir).events()
    return features.get_carts_with_prior_counts(
        events_df, [*CART_KEY, "category_code"], ["category_popularity"]
    )


def cart_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's weekday, hour and weekend flag features for each cart."""
    carts_df = get_cart_events(Warehouse(spark, data_dir).events())
    return features.with_time_features(carts_df.select(*CART_KEY, "event_weekday"))


def price_vs_category_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cart's price relative to the mean cart price of its category code."""
    carts_df = get_cart_events(Warehouse(spark, data_dir).events())
    prices_df = carts_df.select(*CART_KEY, "category_code", "price")
    return features.with_relative_price(prices_df, features.category_means(carts_df))


def category_one_hot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and store the one-hot category features, in feature vector order."""
    vocabulary = encoding.fit_vocabulary(
        get_cart_events(Warehouse(spark, data_dir).events())
    )
    one_hot_df = encoding.category_flags(vocabulary)
    return Warehouse(spark, out_dir).publish(encoding.CATEGORY_FLAGS, one_hot_df)


def feature_scaler_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and store the scaler's mean and standard deviation for price, activity and popularity."""
    events_df = Warehouse(spark, data_dir).events()
    scaler_df = encoding.fit_scaler(
        features.get_carts_with_prior_counts(events_df, ["price"])
    )
    return Warehouse(spark, out_dir).publish(encoding.FEATURE_SCALER, scaler_df)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set of labelled carts with scaled and encoded features."""
    examples_df = checkpoint_to_shared_folder(
        features.build_labelled_examples(Warehouse(spark, data_dir).events())
    )
    fit_funcs = [
        encoding.scaled_features,
        encoding.fit_vocabulary,
        features.category_means,
    ]
    scaled, vocabulary, means = run_concurrently(
        spark, [partial(fit, examples_df) for fit in fit_funcs]
    )
    features_df = features.with_relative_price(examples_df, means)
    return encoding.with_level_indexes(features_df, vocabulary).select(
        *CART_KEY,
        "event_weekday",
        "label",
        scaled["price"].input().alias("price_z"),
        scaled["user_activity_count"].input().alias("activity_z"),
        scaled["category_popularity"].input().alias("popularity_z"),
        col("hour").alias("event_hour"),
        "is_weekend",
        "price_vs_category_avg",
        "level1_index",
        "level2_index",
    )


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Split carts 80/20, stratified by label, with balanced class weights for the training set."""
    split_df = splits.with_holdout(cart_purchase_label(spark, data_dir), seed=seed)
    is_training = ~col("held_out")
    class_weight = splits.balanced_weight(
        splits.label_counts(split_df.where(is_training))
    )
    return split_df.select(
        *CART_KEY,
        "label",
        when(is_training, "train").otherwise("test").alias("subset"),
        when(is_training, class_weight).alias("class_weight"),
    )


def serving_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature vector that online scoring passes to the saved model per cart message."""
    source = Warehouse(spark, data_dir)
    carts_df = parse_events(
        source.read(TOPIC_MESSAGES), CART, fields=features.SCORED_FIELDS
    )
    counters = source.read(SESSION_COUNTERS), source.read(CATEGORY_COUNTERS)
    vector = encoding.build_input_vector(
        encoding.read_features(source.read(MODEL_FEATURES))
    )
    features_df = features.with_serving_features(
        features.with_stored_counts(carts_df, *counters)
    )
    return features_df.select("message_id", vector.alias("features"))
