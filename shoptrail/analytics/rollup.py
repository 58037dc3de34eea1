"""Additive measures by time, event type, category, brand and price tier.

Panels query these measures rather than raw events, so the same panel code runs on event-level rows,
an hourly rollup or the stored daily rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_trunc, lit

from shoptrail.functions.events import event_date, price_tier
from shoptrail.period import Days
from shoptrail.schemas import RAW_EVENTS, TableSpec
from shoptrail.sinks.tables import BatchId, Table
from shoptrail.warehouse import Warehouse

DIMENSIONS = ("event_type", "category_level1", "brand", "tier")

DAILY_ROLLUP = TableSpec(
    "daily_rollup",
    {
        "event_date": "date",
        "event_type": "string",
        "category_level1": "string",
        "brand": "string",
        "tier": "int",
        "events": "bigint",
        "priced_events": "bigint",
        "price_sum": "double",
        "price_max": "double",
    },
    dated_by="event_date",
)


def as_measures(events: DataFrame) -> DataFrame:
    """Add the price tier and measure columns to each event without aggregating."""
    price = col("price")
    return events.withColumns(
        {
            "tier": price_tier(),
            "events": lit(1),
            "priced_events": price.isNotNull().cast("int"),
            "price_sum": price,
            "price_max": price,
        }
    )


def roll_up(measures: DataFrame, unit: str, *extra_keys: str) -> DataFrame:
    """Aggregate measures with ``event_time`` truncated to ``unit``, such as hour or day."""
    time_bucket = date_trunc(unit, "event_time").alias("event_time")
    return measures.groupBy(time_bucket, *DIMENSIONS, *extra_keys).agg(
        F.sum("events").alias("events"),
        F.sum("priced_events").alias("priced_events"),
        F.sum("price_sum").alias("price_sum"),
        F.max("price_max").alias("price_max"),
    )


def refresh_daily_rollup(
    fact_table: Table, rollup: Table, date_range: Days | None = None
) -> None:
    """Rebuild the rollup in full or only for ``date_range``, e.g. after late-arriving events."""
    rollup.replace(
        _to_daily_rollup(as_measures(fact_table.read(date_range))), days=date_range
    )


def get_or_create_daily_rollup(target: Warehouse, source: Warehouse) -> Table:
    """Return the rollup in ``target``, building it from the ``source`` fact table if missing."""
    rollup = target.table(DAILY_ROLLUP)
    if not rollup.exists():
        refresh_daily_rollup(source.table(RAW_EVENTS), rollup)
    return rollup


def add_to_rollup(rollup: Table, events: DataFrame, delivery: BatchId) -> None:
    """Append measures for new events. Panels re-aggregate, so a group may have multiple rows."""
    rollup.append(_to_daily_rollup(as_measures(events)), delivery)


def reaggregate_rollup(rollup_df: DataFrame) -> DataFrame:
    """Re-aggregate the daily rollup to one row per group."""
    return _to_daily_rollup(_with_event_time(rollup_df))


def read_rollup_measures(rollup: Table, date_range: Days | None = None) -> DataFrame:
    """Read the daily rollup and add the ``event_time`` column that panels expect."""
    return _with_event_time(rollup.read(date_range))


def _to_daily_rollup(measures: DataFrame) -> DataFrame:
    daily_df = roll_up(measures.where(col("event_time").isNotNull()), "day")
    return DAILY_ROLLUP.conform(daily_df.select("*", event_date()))


def _with_event_time(rollup_df: DataFrame) -> DataFrame:
    return rollup_df.withColumn("event_time", col("event_date").cast("timestamp"))
