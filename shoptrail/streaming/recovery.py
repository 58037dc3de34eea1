"""Crash recovery drill that demonstrates exactly-once processing on real storage."""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shoptrail.functions.events import purchase_price
from shoptrail.functions.numbers import coalesce_zero
from shoptrail.operators.joins import lookup
from shoptrail.sinks.tables import BatchId
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.processor import Processor
from shoptrail.warehouse import Warehouse


class SimulatedCrash(RuntimeError):
    """Injected worst-case failure: a batch is written to the tables but not yet checkpointed."""


def run_until_crash(job: StreamJob, checkpoint: str, batch: int) -> None:
    """Run a job and crash it after ``batch`` is written but before Spark commits the checkpoint."""
    crashed_batches = []

    def process_batch(
        batch_df: DataFrame, batch_id: BatchId, *totals: DataFrame
    ) -> None:
        job.handle(batch_df, batch_id, *totals)
        if batch_id.batch >= batch:
            crashed_batches.append(batch_id)
            raise SimulatedCrash(
                f"Stopping after batch {batch_id.batch}, as the drill asks."
            )

    try:
        replace(job, handle=process_batch).catch_up(checkpoint)
    except StreamingQueryException:
        if not crashed_batches:
            raise


def recovery_drill(
    messages: DataFrame, target: Warehouse, crash_after: int = 1
) -> DataFrame:
    """Run the processor, crash it after batch ``crash_after`` (zero-based), and restart it twice.

    The first restart replays the uncommitted batch and processes the backlog; the second finds no
    new data. Returns the stored event count, spend and cart count for each user.
    """
    checkpoint = target.checkpoint("recovery_drill")
    run_until_crash(Processor(target).job(messages), checkpoint, crash_after)
    for _restart in range(2):
        processor = Processor(target)
        processor.job(messages).catch_up(checkpoint)

    user_totals = (
        processor.facts.read()
        .groupBy("user_id")
        .agg(
            count("*").alias("stored_events"),
            coalesce_zero(F.sum(purchase_price())).alias("stored_spend"),
        )
    )
    return lookup(user_totals, processor.cart_counts.read(), ["user_id"]).fillna(
        0, "cart_count"
    )
