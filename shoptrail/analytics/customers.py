"""Activity and spend per user and session.

Events are first reduced to mergeable aggregates: counts, sums, per-weekday counts and the set of
active dates. Even a very long bot session therefore produces one small row per task, and an
incremental refresh can merge new events into the stored aggregates without rescanning the history.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    every,
    flatten,
    least,
    lit,
    nullif,
    to_date,
    try_divide,
)

from shoptrail.functions.events import (
    CART,
    PURCHASE,
    VIEW,
    is_event_type,
    purchase_price,
)
from shoptrail.functions.numbers import coalesce_zero
from shoptrail.ingest.loads import LoadLog
from shoptrail.ingest.messages import parse_events
from shoptrail.period import timestamp_literal
from shoptrail.schemas import TableSpec
from shoptrail.session import cached, checkpoint_to_shared_folder, run_concurrently
from shoptrail.sinks.tables import Table
from shoptrail.warehouse import Warehouse

log = logging.getLogger(__name__)

CUSTOMER_KEY_COLUMNS = {"user_id": "bigint", "user_session": "string"}
COUNT_COLUMNS = ("total_events", "view_count", "cart_count", "purchase_count")
WEEKDAY_COUNT_COLUMNS = {day: f"weekday_{day}_events" for day in range(1, 8)}
ADDITIVE_COLUMNS = {
    **dict.fromkeys(
        [*COUNT_COLUMNS, *WEEKDAY_COUNT_COLUMNS.values(), "priced_events"], "bigint"
    ),
    "price_sum": "double",
    "total_spent": "double",
}
FEATURE_COLUMNS = {
    **CUSTOMER_KEY_COLUMNS,
    **dict.fromkeys(COUNT_COLUMNS, "int"),
    "avg_price": "double",
    "total_spent": "double",
    "active_days": "int",
    "most_active_weekday": "int",
}

LIVE_CUSTOMER_FEATURES = TableSpec(
    "live_customer_features", FEATURE_COLUMNS, keys=tuple(CUSTOMER_KEY_COLUMNS)
)
CUSTOMER_FEATURES = TableSpec(
    "customer_features",
    {**FEATURE_COLUMNS, "feature_timestamp": "timestamp"},
    keys=tuple(CUSTOMER_KEY_COLUMNS),
)

# Exact aggregates from which each feature table is derived.
AGGREGATE_COLUMNS = {
    **CUSTOMER_KEY_COLUMNS,
    **ADDITIVE_COLUMNS,
    "active_dates": "array<date>",
}
LIVE_CUSTOMER_AGGREGATES = TableSpec(
    "live_customer_tallies", AGGREGATE_COLUMNS, keys=tuple(CUSTOMER_KEY_COLUMNS)
)
CUSTOMER_AGGREGATES = TableSpec(
    "customer_tallies",
    {**AGGREGATE_COLUMNS, "feature_timestamp": "timestamp", "is_new": "boolean"},
    keys=tuple(CUSTOMER_KEY_COLUMNS),
)

INT32_MAX = 2**31 - 1


def aggregate_customer_events(events: DataFrame) -> DataFrame:
    """Compute ``AGGREGATE_COLUMNS`` per user and session. Supports streaming."""
    weekday = col("event_weekday")
    return events.groupBy(*CUSTOMER_KEY_COLUMNS).agg(
        count("*").alias("total_events"),
        *[
            count_if(is_event_type(event_type)).alias(f"{event_type}_count")
            for event_type in (VIEW, CART, PURCHASE)
        ],
        *[
            count_if(weekday == day).alias(name)
            for day, name in WEEKDAY_COUNT_COLUMNS.items()
        ],
        count("price").alias("priced_events"),
        F.sum("price").alias("price_sum"),
        coalesce_zero(F.sum(purchase_price())).alias("total_spent"),
        collect_set(to_date("event_time")).alias("active_dates"),
    )


def with_features(tallies: DataFrame) -> DataFrame:
    """Add ``FEATURE_COLUMNS`` to the aggregates, capping counts at ``INT32_MAX``."""
    weekday_counts = array(*WEEKDAY_COUNT_COLUMNS.values())
    max_weekday_count = nullif(array_max(weekday_counts), lit(0))
    return tallies.withColumns(
        {
            **{name: least(name, lit(INT32_MAX)).cast("int") for name in COUNT_COLUMNS},
            "avg_price": try_divide("price_sum", "priced_events"),
            "active_days": array_size("active_dates"),
            "most_active_weekday": array_position(
                weekday_counts, max_weekday_count
            ).cast("int"),
        }
    )


def report_overflow(tallies: DataFrame, table: Table) -> None:
    """Log a warning if any counts exceed ``INT32_MAX``. Expects stored or cached aggregates."""
    if overflow_count := tallies.where(col("total_events") > INT32_MAX).count():
        log.warning(
            "%d sessions have counts beyond 32 bits; %s has them.",
            overflow_count,
            table.path,
        )


def rebuild_features(
    events: DataFrame, target: Warehouse, as_of: datetime
) -> DataFrame:
    """Rebuild the feature and aggregate tables in ``target`` and return the features."""
    table = target.table(CUSTOMER_AGGREGATES)
    table.replace(
        _with_refresh_metadata(aggregate_customer_events(events), as_of, is_new=False)
    )
    LoadLog(table).forget()
    publish = partial(target.publish, CUSTOMER_FEATURES, with_features(table.read()))
    return run_concurrently(
        target.spark, [publish, partial(report_overflow, table.read(), table)]
    )[0]


def refresh_features(
    messages: DataFrame, target: Warehouse, as_of: datetime
) -> DataFrame:
    """Merge messages by user and session, skipping those already loaded since the last rebuild.

    Returns features for every key in ``messages``; ``is_new`` flags keys absent from that rebuild.
    """
    table = target.table(CUSTOMER_AGGREGATES)
    load_log = LoadLog(table)
    new_messages = load_log.unseen(messages)
    new_aggregates = _with_refresh_metadata(
        aggregate_customer_events(parse_events(new_messages)), as_of, is_new=True
    )
    with cached(new_aggregates):
        merged_aggregates = (
            table.read_keys(new_aggregates)
            .unionByName(new_aggregates)
            .groupBy(*CUSTOMER_KEY_COLUMNS)
            .agg(
                *[F.sum(name).alias(name) for name in ADDITIVE_COLUMNS],
                array_distinct(flatten(collect_list("active_dates"))).alias(
                    "active_dates"
                ),
                timestamp_literal(as_of).alias("feature_timestamp"),
                every("is_new").alias("is_new"),
            )
        )
        table.upsert(merged_aggregates, load_log.begin(new_messages))
    # Upsert features for every key in the messages, so a retry recovers from a crash at this point.
    keys = checkpoint_to_shared_folder(
        parse_events(messages, fields=[*CUSTOMER_KEY_COLUMNS])
        .select(*CUSTOMER_KEY_COLUMNS)
        .distinct()
    )
    affected_aggregates = checkpoint_to_shared_folder(table.read_keys(keys))
    report_overflow(affected_aggregates, table)
    target.table(CUSTOMER_FEATURES).upsert(with_features(affected_aggregates))
    return with_features(affected_aggregates).select(*FEATURE_COLUMNS, "is_new")


def _with_refresh_metadata(
    tallies: DataFrame, as_of: datetime, is_new: bool
) -> DataFrame:
    return tallies.withColumns(
        {"feature_timestamp": timestamp_literal(as_of), "is_new": lit(is_new)}
    )
