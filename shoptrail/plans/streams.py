"""Queries that run a stream until all available messages are processed, and return its output table.

``batch_files`` sets the maximum number of topic files per micro-batch. If it is omitted, all
available files are processed in a single batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.analytics import rollup
from shoptrail.analytics.counters import POPULARITY_COUNTERS
from shoptrail.analytics.customers import (
    LIVE_CUSTOMER_FEATURES,
    LIVE_CUSTOMER_AGGREGATES,
)
from shoptrail.schemas import (
    CART_COUNTS,
    CART_SCORES,
    CATEGORY_COUNTERS,
    MINUTE_TOTALS,
    PREDICTIONS,
    RAW_EVENTS,
    SCORE_LOG,
    SESSION_COUNTERS,
    TOPIC_MESSAGES,
    TableSpec,
)
from shoptrail.sinks.database import Database
from shoptrail.sinks.keyvalue import KeyValueStore
from shoptrail.sinks.tables import Table
from shoptrail.streaming import aggregates, events, features, live, outcomes, scoring
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.processor import TARGETS, Processor
from shoptrail.streaming.shedding import CART_ADMISSIONS, capped_scoring
from shoptrail.warehouse import Warehouse


class _StreamRunConfig:
    """Source warehouse, target warehouse and micro-batch size for a streaming run."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        batch_files: int | None,
    ):
        self.source = Warehouse(spark, data_dir)
        self.target = Warehouse(spark, out_dir)
        self._batch_files = batch_files

    def stream(self, spec: TableSpec = TOPIC_MESSAGES) -> DataFrame:
        return self.source.stream(spec, self._batch_files)

    def new(self, spec: TableSpec) -> Table:
        """Return an output table that is initially empty."""
        return self.target.table(spec).create()

    def continued(self, spec: TableSpec) -> Table:
        """Return an output table initialized from the same table in the source warehouse."""
        return self.target.working_copy(spec, self.source)

    def catch_up(
        self,
        build_job: Callable[..., StreamJob],
        *tables: Table,
        reads: TableSpec = TOPIC_MESSAGES,
    ) -> DataFrame:
        """Build a job for ``tables``, process all available input and return the first table."""
        build_job(self.stream(reads), *tables).catch_up(
            self.target.checkpoint(tables[0].spec.name)
        )
        return tables[0].read()


def stream_processor_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
    checkpoint: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update facts, minute totals, cart counts, predictions and the score log from the topic.

    Runs until stopped if a trigger ``interval`` is given, and otherwise until all available
    messages are processed. Returns each target table's row count and the sum of its main metric.
    """
    run = _StreamRunConfig(spark, data_dir, out_dir, batch_files)
    scorer = scoring.CounterScorer.load(run.source)
    for spec in TARGETS:
        run.continued(spec)
    job = Processor(run.target, scorer).job(run.stream())
    job.start(
        checkpoint or run.target.checkpoint("processor"), interval
    ).awaitTermination()
    return run.target.control_totals(
        "target",
        facts=(RAW_EVENTS, "price"),
        minute_totals=(MINUTE_TOTALS, "total_sales"),
        cart_counts=(CART_COUNTS, "cart_count"),
        predictions=(PREDICTIONS, "probability"),
        score_log=(SCORE_LOG, "probability"),
    )


def live_topic_to_database_job(
    spark: SparkSession,
    data_dir: str,
    messages: DataFrame | None = None,
    database: Database | None = None,
    store: KeyValueStore | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Drain the topic with the processor on a processing-time trigger, and report expired offsets.

    ``messages`` is the broker stream, and every change is replicated to ``database`` and ``store``.
    If they are omitted, the stored topic is read and only the tables in ``out_dir`` are written.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, out_dir)
    if messages is None:
        messages = source.stream(TOPIC_MESSAGES, tolerate_expired=True)
    processor = Processor(target, scoring.CounterScorer.load(source), database, store)
    progress_table = target.table(live.TOPIC_PROGRESS).create()
    job = live.live_processor(messages, processor, progress_table)
    query = job.start(target.checkpoint("processor"), interval="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return live.offset_report(progress_table)


def stream_fact_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Append one typed row per message to a new fact table."""
    run = _StreamRunConfig(spark, data_dir, out_dir, batch_files)
    return run.catch_up(events.fact_append, run.new(RAW_EVENTS))


def stream_event_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Deduplicate messages resent by producers, keeping the first for each event ID."""
    run = _StreamRunConfig(spark, data_dir, out_dir, batch_files)
    return run.catch_up(events.event_dedup, run.new(events.UNIQUE_EVENTS)).select(
        "message_id", "event_id", "event_time", "event_type", "user_session", "price"
    )


def stream_late_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """List messages over five minutes late within their partition, to tune the watermark delay."""
    run = _StreamRunConfig(spark, data_dir, out_dir, batch_files)
    late_events = run.new(events.LATE_EVENTS)
    watermarks = run.new(events.PARTITION_WATERMARKS)
    return run.catch_up(events.late_events, late_events, watermarks)


def stream_minute_sales_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Update the stored minute totals with every streamed purchase, regardless of lateness."""
    run = _StreamRunConfig(spark, data_dir, out_dir, batch_files)
    return run.catch_up(aggregates.minute_sales, run.continued(MINUTE_TOTALS))


def stream_watermarked_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Aggregate sales per minute with bounded state; may drop purchases over five minutes late."""
    run = _StreamRunConfig(spark, data_dir, out_dir, batch_files)
    return run.catch_up(
        aggregates.watermarked_sales, run.new(aggregates.TIMELY_MINUTE_SALES)
    )


def stream_cart_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Increment the stored per-user cart count for every streamed cart event."""
    run = _StreamRunConfig(spark, data_dir, out_dir, batch_files)
    return run.catch_up(aggregates.cart_counts, run.continued(CART_COUNTS))


def stream_scoring_counters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Increment the session and category counters used in scoring for every streamed event.

    Returns the union of both tables, with columns ``table_name``, ``counter_key`` and ``events``.
    """
    run = _StreamRunConfig(spark, data_dir, out_dir, batch_files)
    tables = run.continued(SESSION_COUNTERS), run.continued(CATEGORY_COUNTERS)
    run.catch_up(aggregates.scoring_counters, *tables)
    sessions, categories = (
        table.read().select(lit(table.spec.name), "*") for table in tables
    )
    return sessions.union(categories).toDF("table_name", "counter_key", "events")


def stream_category_day_counters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Maintain the lookup table of event counts per category code and day."""
    run = _StreamRunConfig(spark, data_dir, out_dir, batch_files)
    return run.catch_up(aggregates.popularity_counters, run.new(POPULARITY_COUNTERS))


def stream_category_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Maintain live dashboard metrics per category: events, purchases, conversion and revenue."""
    run = _StreamRunConfig(spark, data_dir, out_dir, batch_files)
    return run.catch_up(aggregates.category_totals, run.new(aggregates.CATEGORY_TOTALS))


def stream_dashboard_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Update the daily rollup from the topic, so that live panels never scan the fact table.

    If ``out_dir`` has no rollup yet, it is first built from the fact table.
    """
    run = _StreamRunConfig(spark, data_dir, out_dir, batch_files)
    table = rollup.get_or_create_daily_rollup(run.target, run.source)
    return rollup.reaggregate_rollup(run.catch_up(aggregates.daily_rollup, table))


def stream_price_volatility(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Maintain the smoothed hourly price panel, updating it for late-arriving purchases."""
    run = _StreamRunConfig(spark, data_dir, out_dir, batch_files)
    panel = run.catch_up(
        aggregates.price_volatility, run.new(aggregates.LIVE_PRICE_PANEL)
    )
    return panel.select("hour_start", "avg_trend", "peak_trend")


def stream_customer_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Maintain activity and spend features per user and session."""
    run = _StreamRunConfig(spark, data_dir, out_dir, batch_files)
    tables = run.new(LIVE_CUSTOMER_FEATURES), run.new(LIVE_CUSTOMER_AGGREGATES)
    return run.catch_up(aggregates.customer_features, *tables)


def stream_latest_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Maintain the latest score per session, handling scores that arrive out of order."""
    run = _StreamRunConfig(spark, data_dir, out_dir, batch_files)
    table = run.new(aggregates.SESSION_SCORES)
    return run.catch_up(aggregates.latest_predictions, table, reads=CART_SCORES)


def stream_cart_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Label streamed carts as their sessions convert, giving fresh training and evaluation data."""
    run = _StreamRunConfig(spark, data_dir, out_dir, batch_files)
    carts = run.new(outcomes.CART_OUTCOMES)
    purchases = run.new(outcomes.SESSION_PURCHASES)
    return run.catch_up(outcomes.cart_outcomes, carts, purchases).drop("event_time")


def stream_online_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Store each streamed cart's session activity and category popularity as of its arrival."""
    run = _StreamRunConfig(spark, data_dir, out_dir, batch_files)
    table = run.new(features.ONLINE_FEATURES)
    job = features.online_features(
        run.stream(), run.source.events(), run.target, table.append
    )
    job.catch_up(run.target.checkpoint(table.spec.name))
    return table.read()


def stream_cart_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Score every streamed cart with the saved model and the stored counters."""
    run = _StreamRunConfig(spark, data_dir, out_dir, batch_files)
    scorer = scoring.CounterScorer.load(run.source)
    tables = scoring.ScoreTables(run.target)
    job = scoring.cart_scoring(run.stream(), scorer, tables)
    job.catch_up(run.target.checkpoint("cart_scoring"))
    return scoring.message_scores(tables.scores)


def stream_capped_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Shed load by scoring 100 carts per 5,000 messages; return every cart, admitted or not."""
    run = _StreamRunConfig(spark, data_dir, out_dir, batch_files)
    job = capped_scoring(
        run.stream(), scoring.CounterScorer.load(run.source), run.target
    )
    job.catch_up(run.target.checkpoint("capped_scoring"))
    return run.target.read(CART_ADMISSIONS)
