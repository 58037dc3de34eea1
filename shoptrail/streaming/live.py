"""Long-running processor that skips expired messages and tracks how many were lost."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shoptrail.schemas import TableSpec
from shoptrail.sinks.tables import BatchId, Table
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.processor import Processor

TOPIC_PROGRESS = TableSpec(
    "topic_progress",
    dict.fromkeys(
        ["topic_partition", "first_offset", "last_offset", "messages"], "bigint"
    ),
    keys=("topic_partition",),
    merged_by={"first_offset": "min", "last_offset": "max", "messages": "sum"},
)


def live_processor(
    messages: DataFrame, processor: Processor, progress: Table
) -> StreamJob:
    """Write each batch to the processor's sinks and record its offsets in ``progress``."""
    return processor.job(messages).then(partial(_record_offsets, progress))


def _record_offsets(progress: Table, events: DataFrame, delivery: BatchId) -> None:
    offset_ranges = events.groupBy("topic_partition").agg(
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
        count("*").alias("messages"),
    )
    progress.merge(offset_ranges, delivery)


def offset_report(progress: Table) -> DataFrame:
    """Return each partition's consumed offset range and how many offsets in it expired unread."""
    range_size = col("last_offset") - col("first_offset") + 1
    return progress.read().withColumn("expired_offsets", range_size - col("messages"))
