"""Load shedding: scoring only the first carts of every block of messages."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import ceil, col, count_if, lit, row_number, when

from shoptrail.analytics.counters import cart_counts
from shoptrail.functions.events import CART
from shoptrail.ingest.messages import (
    ARRIVAL_ORDER,
    may_contain_event_types,
    parse_events,
)
from shoptrail.operators.ranking import number_rows
from shoptrail.schemas import CART_COUNTS, TableSpec
from shoptrail.session import cached, run_concurrently
from shoptrail.sinks.tables import BatchId
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.scoring import CounterScorer
from shoptrail.warehouse import Warehouse

CART_ADMISSIONS = TableSpec(
    "cart_admissions",
    {
        "message_id": "bigint",
        "batch_no": "bigint",
        "user_id": "bigint",
        "user_session": "string",
        "admitted": "boolean",
        "probability": "double",
        "prediction": "int",
    },
)
# Single-row state table: total messages processed and the cart count of the latest block.
SHEDDING_PROGRESS = TableSpec(
    "shedding_progress", {"messages": "bigint", "carts": "bigint"}
)


def capped_scoring(
    messages: DataFrame,
    scorer: CounterScorer,
    target: Warehouse,
    max_carts: int = 100,
    block_size: int = 5_000,
) -> StreamJob:
    """Count and score at most ``max_carts`` carts per block of ``block_size`` messages.

    Blocks are assigned by arrival order, so the same carts are admitted regardless of micro-batch
    boundaries. Shed carts are stored without a score so that they can be backfilled later.
    """
    admissions, counts, progress = (
        target.table(spec).create()
        for spec in (CART_ADMISSIONS, CART_COUNTS, SHEDDING_PROGRESS)
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        prior_messages, open_block_carts = progress.read().first() or (0, 0)
        total_messages = prior_messages + batch_df.count()
        open_block, last_block = (
            math.ceil(count / block_size) for count in (prior_messages, total_messages)
        )
        rank_offset = when(col("batch_no") == open_block, open_block_carts).otherwise(0)
        block_window = Window.partitionBy("batch_no").orderBy("arrival_no")
        carts = (
            parse_events(number_rows(batch_df, ARRIVAL_ORDER, "arrival_no"), CART)
            .withColumn(
                "batch_no", ceil((col("arrival_no") + prior_messages) / block_size)
            )
            .withColumn(
                "admitted", row_number().over(block_window) + rank_offset <= max_carts
            )
        )
        with cached(carts):
            admitted = carts.where("admitted")
            shed = carts.where(~col("admitted"))
            admission_results = scorer.score(admitted).unionByName(
                shed, allowMissingColumns=True
            )
            run_concurrently(
                target.spark,
                [
                    partial(admissions.append, admission_results, batch_id),
                    partial(counts.merge, cart_counts(admitted), batch_id),
                ],
            )
            prior_carts = open_block_carts if last_block == open_block else 0
            last_block_carts = count_if(col("batch_no") == last_block) + prior_carts
            new_progress = carts.agg(
                lit(total_messages).alias("messages"), last_block_carts.alias("carts")
            )
            progress.replace(new_progress, batch_id)

    # Non-cart messages only count towards block size, so skip sorting and parsing their payloads.
    payload = when(may_contain_event_types(CART), col("payload")).alias("payload")
    return StreamJob(messages.select(*ARRIVAL_ORDER, payload), process_batch)
