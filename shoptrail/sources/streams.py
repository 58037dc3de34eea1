"""Streaming sources for the event topic. Each produces the ``topic_messages`` schema."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    nullif,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from shoptrail.files import HadoopFileSystem
from shoptrail.schemas import TOPIC_MESSAGES, TableSpec

DEFAULT_TOPIC = "user_behavior"

# Low bits of a Kafka message ID reserved for the partition number; the high bits hold the offset.
PARTITION_BITS = 20


def _file_reader(spark: SparkSession, batch_files: int | None) -> DataStreamReader:
    reader = spark.readStream
    return reader.option("maxFilesPerTrigger", batch_files) if batch_files else reader


def parquet_stream(
    spark: SparkSession,
    path: str,
    spec: TableSpec = TOPIC_MESSAGES,
    batch_files: int | None = None,
    tolerate_expired: bool = False,
) -> DataFrame:
    """Stream a Parquet file or directory, oldest files first.

    Jobs that depend on arrival order sort within each micro-batch, so they need ``batch_files``
    unset, or files written in arrival order. ``tolerate_expired`` ignores files that were deleted
    between being listed and being read.
    """
    if not HadoopFileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"There is nothing to stream at {path}.")
    # Spark can stream a single file only if its path is a glob pattern.
    pattern = re.sub(r"(\w)/*$", r"[\1]", path)
    reader = _file_reader(spark, batch_files).option(
        "ignoreMissingFiles", tolerate_expired
    )
    return reader.schema(spec.ddl).parquet(pattern)


def json_lines_stream(
    spark: SparkSession, folder: str, batch_files: int | None = None
) -> DataFrame:
    """Stream a topic directory recursively, reading one payload per line.

    The arrival time is the file's modification time. Each file acts as a topic partition identified
    by a hash of its path, with line numbers as offsets. Message IDs are the sum of the two, so they
    are unique and increasing within a file. Numbering lines in a stream requires reading each file
    whole, so file sizes must be bounded, as they are by ``publish_to_folder``.
    """
    files = _file_reader(spark, batch_files).text(
        folder, wholetext=True, recursiveFileLookup=True
    )
    trimmed = when(col("value").endswith("\n"), expr("left(value, length(value) - 1)"))
    payloads = split(coalesce(trimmed, nullif("value", lit(""))), "\n")
    lines = files.select(
        shiftrightunsigned(xxhash64("_metadata.file_path"), 2).alias("topic_partition"),
        col("_metadata.file_modification_time").alias("arrived_at"),
        posexplode(payloads).alias("topic_offset", "payload"),
    )
    message_id = col("topic_partition") + col("topic_offset")
    return TOPIC_MESSAGES.conform(lines.withColumn("message_id", message_id))


def kafka_options(
    servers: str, topic: str = DEFAULT_TOPIC, messages_per_batch: int | None = None
) -> dict[str, str]:
    """Build Kafka source options that start at the earliest offset and skip expired offsets."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        # Without this, a single task reads all of a hot partition's records in a micro-batch.
        "maxRecordsPerPartition": "500000",
    }
    if messages_per_batch:
        options["maxOffsetsPerTrigger"] = str(messages_per_batch)
    return options


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``topic_messages`` schema."""
    return records.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("message_id"),
        col("partition").cast("bigint").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str = DEFAULT_TOPIC,
    messages_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Kafka topic. Requires Spark's Kafka connector on the classpath."""
    options = kafka_options(servers, topic, messages_per_batch)
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )
