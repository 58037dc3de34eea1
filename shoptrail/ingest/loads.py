"""Per-table tracking of ingested topic offsets, which makes overlapping loads idempotent."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, shiftright

from shoptrail.operators.joins import lookup_small_table
from shoptrail.schemas import TableSpec
from shoptrail.session import checkpoint_to_shared_folder
from shoptrail.sinks.tables import BatchId, Table

# Each row is a bitmap of 64 consecutive offsets, so loads can have gaps and run in any order.
_COLUMNS = {
    "load": "string",
    "topic_partition": "bigint",
    "_block": "bigint",
    "_offsets": "bigint",
}
_BLOCK_KEY = ["topic_partition", "_block"]


class LoadLog:
    """Tracks the topic offsets loaded into ``table`` in a sibling ``<name>_loads`` table.

    A load's offsets are recorded before its rows are written, but only count once the table has
    committed that load's batch ID. Both therefore take effect atomically, even if the job crashes.
    """

    def __init__(self, table: Table):
        self._table = table
        root = table.path.rpartition("/")[0]
        self._positions = Table(
            table.spark, root, TableSpec(f"{table.spec.name}_loads", _COLUMNS)
        )

    def unseen(self, messages: DataFrame) -> DataFrame:
        """Return the messages that haven't been loaded into the table yet."""
        if not self._positions.exists():
            return messages
        keyed_messages = _with_offset_block(messages)
        min_block, max_block = keyed_messages.agg(
            F.min("_block"), F.max("_block")
        ).first()
        committed_offsets = checkpoint_to_shared_folder(
            self._positions.read()
            .where(
                col("load").isin(self._table.writers())
                & col("_block").between(min_block, max_block)
            )
            .groupBy(*_BLOCK_KEY)
            .agg(bit_or("_offsets").alias("_offsets"))
        )
        is_new = coalesce(_offset_bitmask().bitwiseAND(col("_offsets")), lit(0)) == 0
        return (
            lookup_small_table(keyed_messages, committed_offsets, _BLOCK_KEY)
            .where(is_new)
            .select(*messages.columns)
        )

    def begin(self, messages: DataFrame) -> BatchId:
        """Record the messages' offsets and return the batch ID to write their rows with."""
        batch_id = BatchId(f"load-{uuid.uuid4().hex}")
        bitmaps = (
            _with_offset_block(messages)
            .groupBy(*_BLOCK_KEY)
            .agg(bit_or(_offset_bitmask()).alias("_offsets"))
        )
        self._positions.append(bitmaps.withColumn("load", lit(batch_id.writer)))
        return batch_id

    def forget(self) -> None:
        """Clear all recorded offsets. Use after rebuilding the table without those messages."""
        if self._positions.exists():
            self._positions.rewrite(lambda df: df.limit(0))


def _with_offset_block(messages: DataFrame) -> DataFrame:
    return messages.withColumn("_block", shiftright("topic_offset", 6))


def _offset_bitmask() -> Column:
    return expr("shiftleft(1L, int(topic_offset & 63))")
