"""Streaming jobs that append raw, deduplicated or late events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, struct

from shoptrail.ingest.lateness import (
    ALLOWED_LATENESS_SECONDS,
    seconds_behind,
    with_high_watermark,
)
from shoptrail.ingest.messages import ARRIVAL_ORDER, parse_events
from shoptrail.operators.joins import lookup_small_table
from shoptrail.schemas import EVENT_COLUMNS, RAW_EVENTS, TableSpec
from shoptrail.sinks.tables import BatchId, Table
from shoptrail.streaming.job import StreamJob

UNIQUE_EVENTS = TableSpec(
    "unique_events", {"message_id": "bigint", "event_id": "string", **EVENT_COLUMNS}
)
LATE_EVENTS = TableSpec(
    "late_events",
    {
        "message_id": "bigint",
        "topic_partition": "bigint",
        "event_time": "timestamp",
        "seconds_behind": "bigint",
    },
)
PARTITION_WATERMARKS = TableSpec(
    "partition_marks",
    {"topic_partition": "bigint", "mark": "timestamp"},
    keys=("topic_partition",),
    merged_by={"mark": "max"},
)


def fact_append(messages: DataFrame, facts: Table) -> StreamJob:
    """Append one typed row per message, including late, duplicate and malformed messages."""
    events = parse_events(messages).select(*RAW_EVENTS.columns)
    return StreamJob(events, facts.append, reads_once=True)


def event_dedup(messages: DataFrame, unique: Table) -> StreamJob:
    """Deduplicate by event ID, appending the first message per ID and all messages without one.

    The state holds a running count per ID and never expires. An ID is new if its count in the
    current batch equals its running count. ``dropDuplicates`` would keep an arbitrary duplicate
    within a batch instead of the first, and would shuffle all rows of a hot key to one task.
    """

    def process_batch(
        batch_df: DataFrame, batch_id: BatchId, totals: DataFrame
    ) -> None:
        earliest_df = (
            batch_df.where("event_id IS NOT NULL")
            .groupBy("event_id")
            .agg(
                F.min(struct(*ARRIVAL_ORDER, *EVENT_COLUMNS)).alias("first"),
                count("*").alias("count"),
            )
        )
        new_df = earliest_df.join(totals, ["event_id", "count"]).select(
            "event_id", "first.*"
        )
        unique.append(
            new_df.union(batch_df.where("event_id IS NULL").select(*new_df.columns)),
            batch_id,
        )

    ids = parse_events(messages, fields=["event_id"]).where("event_id IS NOT NULL")
    return StreamJob(
        parse_events(messages), process_batch, totals=ids.groupBy("event_id").count()
    )


def late_events(
    messages: DataFrame,
    late: Table,
    marks: Table,
    seconds: int = ALLOWED_LATENESS_SECONDS,
) -> StreamJob:
    """Append messages that are more than ``seconds`` behind their partition's high watermark.

    The high watermark is the maximum event time at any earlier offset; ``marks`` persists it
    between batches.
    """
    keys = ["topic_partition"]

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        previous_watermarks = marks.read().withColumnRenamed("mark", "carried")
        joined = lookup_small_table(
            with_high_watermark(batch_df), previous_watermarks, keys
        )
        lag_df = joined.withColumn(
            "seconds_behind", seconds_behind(greatest("mark", "carried"))
        )
        late.append(lag_df.where(col("seconds_behind") > seconds), batch_id)
        marks.merge(
            batch_df.groupBy(*keys).agg(F.max("event_time").alias("mark")), batch_id
        )

    events = parse_events(messages, fields=["event_time"]).where(
        col("event_time").isNotNull()
    )
    return StreamJob(
        events.select("message_id", *keys, "topic_offset", "event_time"), process_batch
    )
