"""Online cart features, computed as of each cart event's arrival."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from shoptrail.files import HadoopFileSystem
from shoptrail.functions.events import CART, event_date, is_event_type
from shoptrail.functions.numbers import coalesce_zero
from shoptrail.ingest.messages import ARRIVAL_ORDER, parse_events
from shoptrail.model.features import SCORED_FIELDS
from shoptrail.operators.asof import aggregate_before
from shoptrail.operators.joins import salted_lookup
from shoptrail.operators.ranking import number_rows
from shoptrail.schemas import TableSpec
from shoptrail.session import cached
from shoptrail.sinks.tables import BatchId
from shoptrail.streaming.job import BatchHandler, StreamJob
from shoptrail.warehouse import Warehouse

ONLINE_FEATURES = TableSpec(
    "online_features",
    {
        "message_id": "bigint",
        "user_activity_count": "bigint",
        "category_popularity": "bigint",
    },
)

# Grouping keys for each count feature.
_FEATURE_KEYS = {
    "user_activity_count": ("user_session",),
    "category_popularity": ("category_code", "event_date"),
}
_KEYS = {"user_session": "string", "category_code": "string", "event_date": "date"}

# Historical counts that seed the streaming state. In each row, the other feature's keys are null.
_HISTORY_COUNTS = TableSpec("history_counts", {**_KEYS, "events": "bigint"})


def _all_not_null(keys: Sequence[str]) -> Column:
    return reduce(and_, map(isnotnull, keys))


def _explode_feature_keys(events: DataFrame, *extra_columns: Column) -> DataFrame:
    """Explode each event into one row of keys per feature, skipping features with a null key."""

    def build_key_struct(keys: Sequence[str]) -> Column:
        fields = [when(lit(name in keys), col(name)).alias(name) for name in _KEYS]
        return when(_all_not_null(keys), struct(*fields))

    exploded_keys = inline(array(*map(build_key_struct, _FEATURE_KEYS.values())))
    return events.select(exploded_keys, *extra_columns).dropna(
        "all", subset=list(_KEYS)
    )


def _history_stream(history: DataFrame, state: Warehouse) -> DataFrame:
    """Return a stream that emits all historical counts in its first micro-batch."""
    path = state.table(_HISTORY_COUNTS).plain_path
    fs = HadoopFileSystem(state.spark, path)
    if not fs.exists(path):
        grouped = _explode_feature_keys(history.select("*", event_date())).groupBy(
            *_KEYS
        )
        fs.publish_folder(path, grouped.agg(count("*").alias("events")).write.parquet)
    return state.stream(_HISTORY_COUNTS)


def _with_prior_event_counts(
    carts: DataFrame, batch_df: DataFrame, totals: DataFrame
) -> DataFrame:
    """Add each count feature: the key's running total minus the cart itself and later events."""
    enriched = carts
    for name, keys in _FEATURE_KEYS.items():
        increments = batch_df.withColumn(name, when(_all_not_null(keys), 1))
        feature_totals = totals.where(_all_not_null(keys)).select(*keys, "events")
        with_total = salted_lookup(enriched, feature_totals, keys, like=carts)
        enriched = (
            aggregate_before(with_total, increments, keys, "countdown", name, F.sum)
            .withColumn(name, coalesce_zero(col("events") - 1 - coalesce_zero(name)))
            .drop("events")
        )
    return enriched


def online_features(
    messages: DataFrame, history: DataFrame, state: Warehouse, emit: BatchHandler
) -> StreamJob:
    """Add session activity and category popularity to each batch's carts and pass them to ``emit``.

    Both features count the events in ``history`` plus the messages that arrived before the cart.
    Running counts are held in Spark's state store. ``history`` is read only once, when ``state``
    has no counts yet.
    """

    def process_batch(
        batch_df: DataFrame, batch_id: BatchId, totals: DataFrame
    ) -> None:
        numbered = number_rows(
            batch_df, [desc(name) for name in ARRIVAL_ORDER], "countdown"
        )
        carts = numbered.where(is_event_type(CART))
        with cached(carts) as row_count:
            if row_count:
                emit(_with_prior_event_counts(carts, numbered, totals), batch_id)

    events = parse_events(
        messages.select(*ARRIVAL_ORDER, "payload"), fields=SCORED_FIELDS
    )
    events = events.select("*", event_date())
    totals = (
        _explode_feature_keys(
            events, lit(1).alias("events"), is_event_type(CART).alias("has_cart")
        )
        .unionByName(_history_stream(history, state), allowMissingColumns=True)
        .groupBy(*_KEYS)
        .agg(F.sum("events").alias("events"), F.max("has_cart").alias("has_cart"))
    )
    return StreamJob(events, process_batch, totals=totals.where("has_cart"))
