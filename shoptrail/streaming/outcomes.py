"""Incremental labelling of streamed carts as purchases arrive for their sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds, when

from shoptrail.functions.events import CART, PURCHASE, is_event_type
from shoptrail.ingest.messages import parse_events
from shoptrail.operators.asof import aggregate_before
from shoptrail.operators.joins import salted_lookup, lookup_small_table
from shoptrail.schemas import TableSpec
from shoptrail.session import cached
from shoptrail.sinks.tables import BatchId, Table
from shoptrail.streaming.job import StreamJob

CART_OUTCOMES = TableSpec(
    "cart_outcomes",
    {
        "message_id": "bigint",
        "user_session": "string",
        "event_time": "timestamp",
        "label": "int",
        "seconds_to_purchase": "bigint",
    },
    keys=("message_id",),
)
SESSION_PURCHASES = TableSpec(
    "session_purchases", {"user_session": "string", "event_time": "timestamp"}
)

_SESSION_KEYS = ["user_session"]
_CART_COLUMNS = ["message_id", "user_session", "event_time"]


def with_outcomes(carts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add ``label`` and the seconds to the session's first purchase at or after the cart.

    This is a forward as-of join: in reverse time order, the next purchase is the minimum purchase
    time among the rows preceding the cart. Purchase sort keys are offset by one so that a purchase
    in the same second as the cart is included.
    """
    event_seconds = unix_seconds("event_time")
    carts_with_sort_key = carts.withColumn("countdown", -event_seconds)
    timeline = purchases.withColumns(
        {"countdown": -event_seconds - 1, "bought": event_seconds}
    ).unionByName(carts_with_sort_key, allowMissingColumns=True)
    converted_sessions = (
        purchases.select(*_SESSION_KEYS).distinct().withColumn("label", lit(1))
    )
    labelled = salted_lookup(
        carts_with_sort_key, converted_sessions, _SESSION_KEYS
    ).fillna(0, "label")
    return (
        aggregate_before(
            labelled, timeline, _SESSION_KEYS, "countdown", "bought", F.min
        )
        .withColumn("seconds_to_purchase", col("bought") - event_seconds)
        .drop("countdown", "bought")
    )


def _get_affected_carts(
    stored_outcomes: DataFrame, new_purchases: DataFrame
) -> DataFrame:
    """Return the stored carts that new purchases may affect, without their outcome columns.

    This avoids rewriting unaffected carts for sessions that purchase in every batch, such as bots.
    """
    event_seconds = unix_seconds("event_time")
    purchase_ranges = new_purchases.groupBy(*_SESSION_KEYS).agg(
        F.min(event_seconds).alias("first"), F.max(event_seconds).alias("last")
    )
    delay = col("seconds_to_purchase")
    may_shorten_delay = (event_seconds <= col("last")) & (
        delay.isNull() | (col("first") < event_seconds + delay)
    )
    carts = lookup_small_table(
        stored_outcomes, purchase_ranges.withColumn("buys", lit(True)), _SESSION_KEYS
    ).where("buys")
    return carts.where((col("label") == 0) | may_shorten_delay).select(*_CART_COLUMNS)


def _get_relevant_purchases(purchases: DataFrame, carts: DataFrame) -> DataFrame:
    """Return the distinct purchases in the carts' sessions.

    Purchases before a session's earliest cart collapse into one row with a null ``event_time``.
    """
    first_cart_times = carts.groupBy(*_SESSION_KEYS).agg(
        F.min("event_time").alias("since")
    )
    matched = lookup_small_table(
        purchases, first_cart_times.withColumn("asks", lit(True)), _SESSION_KEYS
    ).where("asks")
    event_time = when(col("event_time") >= col("since"), col("event_time")).alias(
        "event_time"
    )
    return matched.select(*_SESSION_KEYS, event_time).distinct()


def cart_outcomes(messages: DataFrame, outcomes: Table, purchases: Table) -> StreamJob:
    """Upsert each cart's current outcome, updating it as purchases arrive for its session.

    ``purchases`` stores each session's purchase times so that late-arriving carts can be labelled.
    """

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        new_purchases = (
            batch_df.where(is_event_type(PURCHASE))
            .select(*SESSION_PURCHASES.columns)
            .distinct()
        )
        carts = (
            batch_df.where(is_event_type(CART))
            .select(*_CART_COLUMNS)
            .union(_get_affected_carts(outcomes.read(), new_purchases))
        )
        with cached(carts), cached(
            relevant_purchases := _get_relevant_purchases(
                purchases.read().union(new_purchases), carts
            )
        ):
            outcomes.upsert(with_outcomes(carts, relevant_purchases), batch_id)
        purchases.append(new_purchases, batch_id)

    events = parse_events(
        messages, CART, PURCHASE, fields=[*_SESSION_KEYS, "event_time"]
    )
    return StreamJob(events.select("event_type", *_CART_COLUMNS), process_batch)
