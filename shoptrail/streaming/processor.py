"""The main streaming job, which fans each micro-batch out to all sinks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from shoptrail.analytics.counters import cart_counts
from shoptrail.analytics.sales import PUBLISHED_MINUTES, minute_sales
from shoptrail.functions.events import CART, PURCHASE, is_event_type
from shoptrail.ingest.messages import parse_events
from shoptrail.schemas import (
    CART_COUNTS,
    MINUTE_TOTALS,
    PREDICTIONS,
    RAW_EVENTS,
    SCORE_LOG,
)
from shoptrail.session import run_concurrently
from shoptrail.sinks.database import Database
from shoptrail.sinks.keyvalue import KeyValueStore
from shoptrail.sinks.tables import BatchId
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.scoring import CounterScorer, ScoreTables
from shoptrail.warehouse import Warehouse

TARGETS = (RAW_EVENTS, MINUTE_TOTALS, CART_COUNTS, PREDICTIONS, SCORE_LOG)


class Processor:
    """Maintains facts, minute totals, cart counts, predictions and the score log in ``target``.

    Without a ``scorer``, scoring is skipped so that a new shop can collect training data. Facts and
    minute totals are also written to the optional ``database``, and counts and scores to the
    optional ``store``. A sink that was unavailable catches up when the batch is replayed.
    """

    def __init__(
        self,
        target: Warehouse,
        scorer: CounterScorer | None = None,
        database: Database | None = None,
        store: KeyValueStore | None = None,
    ):
        self._spark = target.spark
        self._scorer = scorer
        self._database = database
        self._store = store
        self.facts = target.table(RAW_EVENTS).create()
        self.minute_totals = target.table(MINUTE_TOTALS).create()
        self.cart_counts = target.table(CART_COUNTS).create()
        self.score_tables = ScoreTables(target, store)

    def job(self, messages: DataFrame) -> StreamJob:
        purchases = parse_events(messages, PURCHASE, fields=["event_time", "price"])
        return StreamJob(
            parse_events(messages), self.handle, totals=minute_sales(purchases)
        )

    def handle(
        self, events: DataFrame, batch_id: BatchId, minute_totals: DataFrame
    ) -> None:
        """Write a batch of events and the updated per-minute running totals to all sinks."""
        tasks = [
            partial(self.facts.append, events, batch_id),
            partial(
                self.minute_totals.upsert, minute_totals.hint("rebalance"), batch_id
            ),
            partial(self.cart_counts.merge, cart_counts(events), batch_id),
        ]
        if self._scorer:
            tasks.append(partial(self._score_carts, events, batch_id))
        if self._database:
            tasks.append(
                partial(self._copy_to_database, events, batch_id, minute_totals)
            )
        if self._store:
            tasks.append(
                partial(self._store.add_to_cart_counts, cart_counts(events), batch_id)
            )
        run_concurrently(self._spark, tasks)

    def _score_carts(self, events: DataFrame, batch_id: BatchId) -> None:
        self.score_tables.record(
            self._scorer.score(events.where(is_event_type(CART))), batch_id
        )

    def _copy_to_database(
        self, events: DataFrame, batch_id: BatchId, minute_totals: DataFrame
    ) -> None:
        self._database.write(RAW_EVENTS, events, batch_id)
        self._database.write(
            PUBLISHED_MINUTES, minute_totals.toDF(*PUBLISHED_MINUTES.columns), batch_id
        )
