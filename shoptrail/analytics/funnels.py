"""Conversion funnel (view, cart, purchase) and cart abandonment metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    try_divide,
    when,
)

from shoptrail.functions.events import CART, PURCHASE, VIEW, is_event_type, price_tier
from shoptrail.functions.numbers import coalesce_zero
from shoptrail.model.features import with_label
from shoptrail.model.predictions import get_latest_predictions


def category_funnel(events: DataFrame) -> DataFrame:
    """Compute the session funnel per category. Each stage requires all preceding stages."""
    session_flags = (
        events.where(
            is_event_type(VIEW, CART, PURCHASE) & col("user_session").isNotNull()
        )
        .groupBy("category_level1", "user_session")
        .agg(
            *[
                bool_or(is_event_type(event_type)).alias(event_type)
                for event_type in (VIEW, CART, PURCHASE)
            ]
        )
    )
    stage_counts = session_flags.groupBy("category_level1").agg(
        count_if(VIEW).alias("viewed"),
        count_if(col(VIEW) & col(CART)).alias("carted"),
        count_if(col(VIEW) & col(CART) & col(PURCHASE)).alias("bought"),
    )
    return stage_counts.select(
        "*",
        try_divide("carted", "viewed").alias("cart_rate"),
        try_divide("bought", "carted").alias("buy_rate"),
    )


def abandonment_by_tier(events: DataFrame, history: DataFrame) -> DataFrame:
    """Compute cart abandonment per category and price tier.

    A cart in ``events`` is abandoned if its session has no purchase in ``history``.
    """
    carts = events.where(is_event_type(CART)).select(
        "user_session", "category_level1", "price"
    )
    is_abandoned = col("label") == 0
    return (
        with_label(carts, history)
        .groupBy("category_level1", price_tier().alias("tier"))
        .agg(
            count("*").alias("carts"),
            count_if(is_abandoned).alias("abandoned"),
            (count_if(is_abandoned) / count("*")).alias("abandon_rate"),
            coalesce_zero(F.sum(when(is_abandoned, col("price")))).alias(
                "abandoned_value"
            ),
        )
    )


def open_cart_sessions(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Return sessions with a cart but no purchase, with expected revenue from the latest score."""
    open_sessions = (
        events.where(is_event_type(CART, PURCHASE) & col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            bool_and(is_event_type(CART)).alias("only_carts"),
            count("*").alias("carts"),
            F.sum("price").alias("cart_value"),
            F.max("event_time").alias("last_cart_time"),
        )
        .where("only_carts")
        .drop("only_carts")
    )
    latest_predictions = get_latest_predictions(scores).select(
        "user_session", "probability", "prediction"
    )
    scored_sessions = open_sessions.join(latest_predictions, "user_session", "left")
    return scored_sessions.withColumn(
        "expected_revenue", col("probability") * col("cart_value")
    )
