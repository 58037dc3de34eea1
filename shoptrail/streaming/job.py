"""A streaming DataFrame paired with its ``foreachBatch`` handler."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from shoptrail.session import cached
from shoptrail.sinks.tables import BatchId

log = logging.getLogger(__name__)

ROWS_PER_FILE = 100_000

_TOTAL = "_total"

BatchHandler = Callable[[DataFrame, BatchId], None]


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that calls ``handle`` with each non-empty micro-batch and its ``BatchId``.

    After a crash, Spark replays the last batch with the same ID, and tables that already committed
    it skip the write. A handler that derives rows from a table must therefore write those rows
    before it updates that table.

    If ``aggregates`` is set, the stream is a stateful aggregation and each batch contains the
    updated rows. Batches are cached unless ``reads_once`` is set on a stateless job.

    If the ``totals`` aggregation is set, the handler receives the running totals updated by the
    batch as a third argument. Spark's state store looks up only those keys, so the cost scales with
    batch size rather than history size.
    """

    stream: DataFrame
    handle: Callable[..., None]
    aggregates: bool = False
    reads_once: bool = False
    totals: DataFrame | None = None

    def then(self, next_handler: BatchHandler) -> StreamJob:
        """Return a copy of this job that runs ``next_handler`` after the existing handler."""

        def process_batch(
            batch_df: DataFrame, batch_id: BatchId, *totals: DataFrame
        ) -> None:
            self.handle(batch_df, batch_id, *totals)
            next_handler(batch_df, batch_id)

        return replace(self, handle=process_batch, reads_once=False)

    def start(self, checkpoint: str, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        stream = self.stream
        has_totals = self.totals is not None
        if has_totals:
            totals = self.totals.select(struct("*").alias(_TOTAL))
            stream = stream.unionByName(totals, allowMissingColumns=True)
        return (
            stream.writeStream.outputMode(
                "update" if self.aggregates or has_totals else "append"
            )
            .foreachBatch(self._deliver)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, checkpoint: str) -> None:
        """Process the backlog since the checkpoint, blocking until it is written."""
        self.start(checkpoint).awaitTermination()

    def _deliver(self, batch_df: DataFrame, epoch_id: int) -> None:
        # The query ID is tied to the checkpoint, so it changes exactly when batch numbering resets.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_id = BatchId(f"stream-{query_id}", epoch_id)
        start_time = time.monotonic()
        with self._prepared(batch_df) as df:
            if df is not None and self.totals is None:
                self.handle(df, batch_id)
            elif df is not None:
                totals = df.where(isnotnull(_TOTAL)).select(f"{_TOTAL}.*")
                self.handle(df.where(isnull(_TOTAL)).drop(_TOTAL), batch_id, totals)
        log.info(
            "Stream %s: batch %d took %.1f s",
            query_id,
            epoch_id,
            time.monotonic() - start_time,
        )

    @contextmanager
    def _prepared(self, batch_df: DataFrame) -> Iterator[DataFrame | None]:
        """Yield the batch, cached and coalesced as needed, or ``None`` if it is empty."""
        if self.aggregates:
            # Spark 4.1 fails to cache a batch that still reports an aggregate's output ordering.
            # This coalesce clears the ordering without changing the partitions.
            updates = batch_df.coalesce(batch_df.rdd.getNumPartitions())
            # Spark commits state only if the whole batch is read, so read it even if tables skip it.
            with cached(updates) as row_count:
                yield (
                    updates.coalesce(math.ceil(row_count / ROWS_PER_FILE))
                    if row_count
                    else None
                )
        elif self.reads_once and self.totals is None:
            yield None if batch_df.isEmpty() else batch_df
        else:
            with cached(batch_df) as row_count:
                yield batch_df if row_count else None
