"""Stored scoring outputs: the latest prediction per session and a bounded log for monitoring.

``scores`` arguments follow the ``cart_scores`` schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    max_by,
    row_number,
    struct,
    unix_millis,
    when,
)

from shoptrail.functions.numbers import coalesce_zero
from shoptrail.operators.ranking import top
from shoptrail.sinks.tables import BatchId, Table

THRESHOLD = 0.4
MAX_LOG_ENTRIES = 10_000

SCORE_ORDER = ("scored_at", "score_id")


def predicts_purchase(probability: Column, threshold: float = THRESHOLD) -> Column:
    """Return 1 at or above the threshold, 0 below it, and null for a null probability."""
    return (probability >= threshold).cast("int")


def get_latest_predictions(scores: DataFrame) -> DataFrame:
    """Return the latest prediction and score count for each session. Supports streaming input.

    Uses an aggregate rather than a window so skewed sessions are reduced before the shuffle.
    """
    latest = F.max(struct(*SCORE_ORDER, "probability"))
    return scores.groupBy("user_session").agg(
        latest["probability"].alias("probability"),
        predicts_purchase(latest["probability"]).alias("prediction"),
        latest["scored_at"].alias("scored_at"),
        count("*").alias("scores"),
    )


def build_log_entries(scores: DataFrame, length: int = MAX_LOG_ENTRIES) -> DataFrame:
    """Convert the latest ``length`` scores to log entries, with IDs starting at 1."""
    latest = top(scores, [desc(name) for name in SCORE_ORDER], length)
    return latest.select(
        row_number()
        .over(Window.orderBy(*SCORE_ORDER))
        .cast("bigint")
        .alias("entry_id"),
        unix_millis("scored_at").alias("ts"),
        "probability",
        predicts_purchase(col("probability")).alias("prediction"),
        "price",
    )


def append_to_log(
    log: Table,
    scores: DataFrame,
    delivery: BatchId | None = None,
    length: int = MAX_LOG_ENTRIES,
) -> None:
    """Append scores to the log, retaining only the latest ``length`` entries."""
    existing_entries = log.read()
    last_id = coalesce_zero(existing_entries.agg(F.max("entry_id")).scalar())
    new_entries = build_log_entries(scores, length).withColumn(
        "entry_id", col("entry_id") + last_id
    )
    log.replace(
        existing_entries.unionByName(new_entries)
        .orderBy(desc("entry_id"))
        .limit(length),
        delivery,
    )


def number_log_entries(entries: DataFrame) -> DataFrame:
    """Return log entries with a sequential ``log_no`` for the monitoring chart."""
    log_no = row_number().over(Window.orderBy("entry_id")).alias("log_no")
    return entries.select(log_no, "ts", "probability", "prediction", "price").orderBy(
        "log_no"
    )


def live_prediction(entries: DataFrame) -> DataFrame:
    """Return one row with the log length and latest non-null probability, prediction and price."""
    latest_non_null = [
        max_by(name, when(col(name).isNotNull(), col("entry_id"))).alias(name)
        for name in ("probability", "prediction", "price")
    ]
    return entries.agg(count("*").alias("log_length"), *latest_non_null)
