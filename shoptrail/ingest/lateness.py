"""Event-time lateness within topic partitions, and the data that a lateness limit would drop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from shoptrail.functions.events import PURCHASE, is_event_type, purchase_price
from shoptrail.functions.numbers import coalesce_zero
from shoptrail.operators.running import running_aggregate

ALLOWED_LATENESS_SECONDS = 300

# From zero to one day.
CANDIDATE_LATENESS_SECONDS = (
    0,
    60,
    ALLOWED_LATENESS_SECONDS,
    900,
    3_600,
    21_600,
    86_400,
)


def with_high_watermark(events: DataFrame) -> DataFrame:
    """Add ``mark``, the maximum event time over earlier offsets in the same topic partition."""
    marked_events = events.withColumn("mark", col("event_time"))
    return running_aggregate(
        marked_events, ["topic_partition"], "topic_offset", "mark", F.max
    )


def seconds_behind(watermark: Column | str = "mark") -> Column:
    """Return the seconds behind the watermark: negative if ahead, null if either time is null."""
    return unix_seconds(watermark) - unix_seconds("event_time")


def sweep_lateness_limits(
    events: DataFrame, limits: Sequence[int] = CANDIDATE_LATENESS_SECONDS
) -> DataFrame:
    """Aggregate late events, purchases and revenue for each lateness limit, given in seconds."""

    def build_lateness_metrics(limit: int) -> Column:
        is_late = seconds_behind() > limit
        return struct(
            lit(limit).alias("limit_seconds"),
            count_if(is_late).alias("late_events"),
            try_divide(count_if(is_late), count("event_time")).alias("late_share"),
            count_if(is_late & is_event_type(PURCHASE)).alias("late_purchases"),
            coalesce_zero(F.sum(when(is_late, purchase_price()))).alias("late_revenue"),
        )

    totals = with_high_watermark(events).agg(
        array(*map(build_lateness_metrics, limits)).alias("limits")
    )
    return totals.select(inline("limits"))
