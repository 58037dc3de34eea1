"""Event counters per user, session and category."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    date_format,
    explode,
    lit,
)

from shoptrail.functions.events import CART, is_event_type
from shoptrail.functions.numbers import coalesce_zero
from shoptrail.model.features import build_counter_keys
from shoptrail.schemas import TableSpec
from shoptrail.sinks.keyvalue import KeyValueStore
from shoptrail.sinks.tables import BatchId, Table

_COUNTER_COLUMNS = {"counter_key": "string", "events": "bigint"}
SERVING_COUNTERS = TableSpec(
    "serving_counters", _COUNTER_COLUMNS, keys=("counter_key",)
)
POPULARITY_COUNTERS = TableSpec(
    "popularity_counters", _COUNTER_COLUMNS, keys=("counter_key",)
)


def cart_counts(events: DataFrame) -> DataFrame:
    """Count cart events per user, grouping null user IDs into one row. Supports streaming."""
    return (
        events.where(is_event_type(CART))
        .groupBy("user_id")
        .agg(count("*").alias("cart_count"))
    )


def serving_counters(events: DataFrame) -> DataFrame:
    """Count events per session and per category code in one scan, keyed for the key-value store."""
    keys = array(*build_counter_keys().values())
    return _count_events_by_key(
        events.select(explode(keys).alias("counter_key")), SERVING_COUNTERS
    )


def popularity_counters(events: DataFrame) -> DataFrame:
    """Count daily events per category code, keyed for the key-value store. Supports streaming."""
    day = date_format("event_time", "yyyyMMdd")
    key = concat(lit("category:"), "category_code", lit(":popularity:"), day)
    return _count_events_by_key(
        events.select(key.alias("counter_key")), POPULARITY_COUNTERS
    )


def add_events(
    tables: Iterable[Table],
    events: DataFrame,
    delivery: BatchId,
    store: KeyValueStore | None = None,
) -> None:
    """Merge new event counts into the counter tables and, if given, the serving ``store``."""
    for table in tables:
        table.merge(_count_events_by_key(events, table.spec), delivery)
    if store:
        store.add_to_counters(serving_counters(events), delivery)


def rebuild_counters(table: Table, events: DataFrame) -> DataFrame:
    """Rebuild a counter table and return a one-row summary of how far its counts had drifted."""
    key_col, count_col = table.spec.columns
    previous_df = table.read().toDF(key_col, "before")
    table.replace(_count_events_by_key(events, table.spec))
    old_count = col("before")
    new_count = col(count_col)
    return previous_df.join(table.read(), key_col, "full").agg(
        lit(table.spec.name).alias("table_name"),
        count(new_count).alias("keys"),
        count_if(old_count.isNull()).alias("added"),
        count_if(old_count != new_count).alias("corrected"),
        count_if(new_count.isNull()).alias("retired"),
        avg(F.abs(new_count - coalesce_zero(old_count))).alias("mean_abs_error"),
    )


def _count_events_by_key(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Count events per non-null key, using the key and count column names from ``spec``."""
    key_col, count_col = spec.columns
    return (
        events.select(key_col)
        .dropna()
        .groupBy(key_col)
        .agg(count("*").alias(count_col))
    )
