"""Online scoring of streamed cart events."""

from __future__ import annotations

import weakref
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.functions.events import CART
from shoptrail.functions.numbers import coalesce_zero
from shoptrail.ingest.messages import parse_events
from shoptrail.model.bundle import PurchaseModel
from shoptrail.model.features import (
    SCORED_FIELDS,
    with_serving_features,
    build_counter_keys,
    with_stored_counts,
    with_time_features,
)
from shoptrail.model.predictions import (
    MAX_LOG_ENTRIES,
    append_to_log,
    get_latest_predictions,
    predicts_purchase,
)
from shoptrail.model.scoring import Scorer
from shoptrail.schemas import (
    CART_SCORES,
    CATEGORY_COUNTERS,
    PREDICTIONS,
    SCORE_LOG,
    SESSION_COUNTERS,
)
from shoptrail.session import cached, run_concurrently, shuffle_partitions
from shoptrail.sinks.keyvalue import KeyValueStore
from shoptrail.sinks.tables import BatchId, Table
from shoptrail.streaming.features import online_features
from shoptrail.streaming.job import StreamJob
from shoptrail.warehouse import Warehouse

# Adds ``user_activity_count`` and ``category_popularity`` to a batch of carts.
CountLookup = Callable[[DataFrame], DataFrame]


def _to_score_rows(scored_carts: DataFrame) -> DataFrame:
    """Project to the score schema, reusing message ID and arrival time for deterministic replay."""
    renamed = scored_carts.withColumnsRenamed(
        {"message_id": "score_id", "arrived_at": "scored_at"}
    )
    return renamed.select(*CART_SCORES.columns)


def message_scores(scores: Table) -> DataFrame:
    """Return the stored scores keyed by ``message_id``, with a ``prediction`` column added."""
    df = scores.read().drop("scored_at").withColumnRenamed("score_id", "message_id")
    return df.withColumn("prediction", predicts_purchase(col("probability")))


class _TableCounts:
    """Looks up counts in the latest snapshot of a warehouse's counter tables for each batch.

    If the session counters are unchanged between two batches, they are partitioned and sorted by
    session, then cached until their files change. Whether cached or scanned, the counters are not
    shuffled; only the batch's join keys are.
    """

    def __init__(self, folder: Warehouse):
        self._sessions = folder.table(SESSION_COUNTERS)
        self._categories = folder.table(CATEGORY_COUNTERS)
        self._files: set[str] | None = None
        self._cached: DataFrame | None = None
        self._release: Callable[[], object] = lambda: None

    def __call__(self, carts: DataFrame) -> DataFrame:
        return with_stored_counts(
            carts, self._sessions_of(carts), self._categories.read()
        )

    def _sessions_of(self, carts: DataFrame) -> DataFrame:
        counters = self._sessions.read()
        join_keys = list(SESSION_COUNTERS.keys)
        if (files := set(counters.inputFiles())) != self._files:
            self._release()
            self._files, self._cached = files, None
            return self._sessions.read_keys(carts)
        if self._cached is None:
            partitioned = counters.repartition(
                shuffle_partitions(counters.sparkSession), *join_keys
            )
            self._cached = partitioned.sortWithinPartitions(*join_keys).persist()
            self._release = weakref.finalize(self, self._cached.unpersist)
            self._release.atexit = False
        return self._cached.join(
            carts.select(*join_keys).distinct(), join_keys, "left_semi"
        )


def counts_from_tables(folder: Warehouse) -> CountLookup:
    """Return a lookup that joins the counter tables, with one scan per batch and no shuffle."""
    return _TableCounts(folder)


def counts_from_store(store: KeyValueStore) -> CountLookup:
    """Return a key-value lookup whose per-batch cost is independent of the number of counters."""
    counts = {
        name: coalesce_zero(store.counter(key))
        for name, key in build_counter_keys().items()
    }
    return lambda carts: carts.withColumns(counts)


@dataclass(frozen=True)
class CounterScorer:
    """Scores carts using a model loaded once and counters looked up for every batch."""

    scorer: Scorer
    with_counts: CountLookup

    @classmethod
    def load(
        cls, model: Warehouse, count_lookup: CountLookup | None = None
    ) -> CounterScorer:
        """Load the model, failing fast if missing. Counters default to the model's warehouse."""
        return cls(
            Scorer(PurchaseModel.load(model)), count_lookup or counts_from_tables(model)
        )

    def score(self, carts: DataFrame) -> DataFrame:
        return self.scorer.score(with_serving_features(self.with_counts(carts)))


class ScoreTables:
    """Sinks for all scores, the latest prediction per session, and the capped monitoring log.

    Predictions and the log are also written to ``store``, if provided.
    """

    def __init__(self, target: Warehouse, store: KeyValueStore | None = None):
        self._store = store
        self.scores = target.table(CART_SCORES).create()
        self.predictions = target.table(PREDICTIONS).create()
        self.log = target.table(SCORE_LOG).create()

    def record(self, scored_carts: DataFrame, batch_id: BatchId) -> None:
        scores = _to_score_rows(scored_carts)
        with cached(scores) as row_count:
            if not row_count:
                return
            run_concurrently(
                self.scores.spark,
                [
                    partial(self.scores.append, scores, batch_id),
                    partial(
                        self.predictions.upsert,
                        get_latest_predictions(scores),
                        batch_id,
                    ),
                    partial(append_to_log, self.log, scores, batch_id),
                ],
            )
            if self._store:
                self._store.put_predictions(get_latest_predictions(scores))
                self._store.put_score_log(self.log.read(), MAX_LOG_ENTRIES)


def cart_scoring(
    messages: DataFrame, scorer: CounterScorer, tables: ScoreTables
) -> StreamJob:
    """Score every cart using the stored counters."""

    def process_batch(carts: DataFrame, batch_id: BatchId) -> None:
        tables.record(scorer.score(carts), batch_id)

    return StreamJob(parse_events(messages, CART, fields=SCORED_FIELDS), process_batch)


def full_feature_scoring(
    messages: DataFrame,
    history: DataFrame,
    scorer: Scorer,
    scores: Table,
    state: Warehouse,
) -> StreamJob:
    """Score every cart with all the features that the model was trained on.

    Running counts are seeded from ``history``. All fitted parameters come from the model bundle.
    """

    def write_scores(carts: DataFrame, batch_id: BatchId) -> None:
        scores.append(
            _to_score_rows(scorer.score_as_trained(with_time_features(carts))), batch_id
        )

    return online_features(messages, history, state, write_scores)
