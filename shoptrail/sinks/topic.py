"""Sinks that publish payloads to the event topic."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.files import HadoopFileSystem
from shoptrail.sources.streams import DEFAULT_TOPIC

COMPRESSION = "lz4"
MESSAGES_PER_FILE = 100_000

# Producer settings for bulk sends: compress, wait 50 ms for 512 KiB batches, buffer 128 MiB.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.compression.type": COMPRESSION,
    "kafka.linger.ms": 50,
    "kafka.batch.size": 512 * 1024,
    "kafka.buffer.memory": 128 * 1024 * 1024,
}


def publish_to_folder(messages: DataFrame, folder: str, name: str | None = None) -> str:
    """Write payloads to a topic directory as compressed text lines and return the output path.

    Each call writes to its own subdirectory, since Spark jobs that share an output directory delete
    each other's temporary files. The write is skipped if the ``name`` subdirectory is complete.
    """
    path = f"{folder}/{name or uuid.uuid4().hex}"
    if not HadoopFileSystem(messages.sparkSession, path).exists(f"{path}/_SUCCESS"):
        writer = messages.select("payload").write.option(
            "maxRecordsPerFile", MESSAGES_PER_FILE
        )
        writer.mode("append").text(path, compression=COMPRESSION)
    return path


def publish_to_kafka(
    messages: DataFrame, servers: str, topic: str = DEFAULT_TOPIC
) -> None:
    """Publish payloads without a message key, so a high-volume user can't cause a hot partition."""
    writer = messages.select(col("payload").alias("value")).write.format("kafka")
    writer.option("kafka.bootstrap.servers", servers).save(
        topic=topic, **KAFKA_PRODUCER_OPTIONS
    )
