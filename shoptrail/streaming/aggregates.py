"""Streaming aggregations that share their logic with the batch jobs.

Most keep their totals in Spark's state store and upsert the rows changed by each micro-batch. Jobs
that build on an existing table are stateless: they merge each batch's partial aggregates into it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, window

from shoptrail.analytics import counters, customers, panels, sales
from shoptrail.analytics.rollup import add_to_rollup, as_measures
from shoptrail.functions.events import CART, PURCHASE, is_event_type, purchase_price
from shoptrail.ingest.lateness import ALLOWED_LATENESS_SECONDS
from shoptrail.ingest.messages import parse_events
from shoptrail.model import predictions
from shoptrail.schemas import PREDICTIONS, TableSpec
from shoptrail.sinks.tables import BatchId, Table
from shoptrail.streaming.job import StreamJob

TIMELY_MINUTE_SALES = TableSpec(
    "timely_minute_sales",
    {"minute_start": "timestamp", "purchases": "bigint", "total_sales": "double"},
    keys=("minute_start",),
)
CATEGORY_TOTALS = TableSpec(
    "category_totals",
    {
        "category": "string",
        "events": "bigint",
        "purchases": "bigint",
        "conversion_pct": "double",
        "total_sales": "double",
    },
    keys=("category",),
)
LIVE_PRICE_PANEL = TableSpec(
    "live_price_panel",
    {
        "hour_start": "timestamp",
        **dict.fromkeys(
            ["avg_price", "max_price", "avg_trend", "peak_trend"], "double"
        ),
    },
    keys=("hour_start",),
)
SESSION_SCORES = TableSpec(
    "session_scores", {**PREDICTIONS.columns, "scores": "bigint"}, keys=PREDICTIONS.keys
)

_SALES_FIELDS = ("event_time", "event_type", "price")


def _build_upsert_job(aggregated_df: DataFrame, table: Table) -> StreamJob:
    return StreamJob(aggregated_df, table.upsert, aggregates=True)


def minute_sales(messages: DataFrame, totals: Table) -> StreamJob:
    """Upsert per-minute totals of all streamed purchases, regardless of lateness."""
    purchases = parse_events(messages, PURCHASE, fields=_SALES_FIELDS)
    return _build_upsert_job(sales.minute_sales(purchases), totals)


def watermarked_sales(
    messages: DataFrame, totals: Table, seconds: int = ALLOWED_LATENESS_SECONDS
) -> StreamJob:
    """Aggregate sales per minute, evicting state with a watermark delay of ``seconds``.

    All events advance the watermark, so windows close even when there are no purchases. Events
    are not filtered by type first, because Spark would push that filter below the watermark.
    """
    sales_df = (
        parse_events(messages, fields=_SALES_FIELDS)
        .where(col("event_time").isNotNull())
        .withWatermark("event_time", f"{seconds} seconds")
        .groupBy(window("event_time", "1 minute"))
        .agg(
            count_if(is_event_type(PURCHASE)).alias("purchases"),
            F.sum(purchase_price()).alias("total_sales"),
        )
        .where(col("purchases") > 0)
    )
    return _build_upsert_job(
        sales_df.withColumn("minute_start", col("window.start")), totals
    )


def cart_counts(messages: DataFrame, counts: Table) -> StreamJob:
    """Merge each batch's per-user cart counts into ``counts``, which is the job's only state."""

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        counts.merge(counters.cart_counts(batch_df), batch_id)

    cart_events = parse_events(messages, CART, fields=["user_id"])
    return StreamJob(
        cart_events.select("event_type", "user_id"), process_batch, reads_once=True
    )


def scoring_counters(messages: DataFrame, *tables: Table) -> StreamJob:
    """Add each batch's event counts to tables keyed by a single field, such as the session."""
    fields = [key for table in tables for key in table.spec.keys]
    events = parse_events(messages, fields=fields).select(*fields)
    return StreamJob(events, partial(counters.add_events, tables))


def daily_rollup(messages: DataFrame, rollup: Table) -> StreamJob:
    """Add each batch's measures to the daily rollup, assigning late events to their event date."""
    events = parse_events(messages, fields=[*_SALES_FIELDS, "category_code", "brand"])
    return StreamJob(events, partial(add_to_rollup, rollup), reads_once=True)


def popularity_counters(messages: DataFrame, table: Table) -> StreamJob:
    """Count events per category code and day."""
    events = parse_events(messages, fields=["event_time", "category_code"])
    return _build_upsert_job(counters.popularity_counters(events), table)


def category_totals(messages: DataFrame, table: Table) -> StreamJob:
    """Aggregate events, purchases, conversion rate and revenue per top-level category."""
    events = parse_events(messages, fields=["event_type", "category_code", "price"])
    totals = panels.conversion_by(
        as_measures(events), col("category_level1").alias("category")
    )
    return _build_upsert_job(totals.withColumnRenamed("revenue", "total_sales"), table)


def customer_features(
    messages: DataFrame, features: Table, tallies: Table
) -> StreamJob:
    """Upsert activity and spend features per user and session.

    The exact underlying aggregates are stored in ``tallies``. State never expires.
    """

    def process_batch(updates: DataFrame, batch_id: BatchId) -> None:
        tallies.upsert(updates, batch_id)
        features.upsert(customers.with_features(updates), batch_id)
        customers.report_overflow(updates, tallies)

    events = parse_events(
        messages, fields=[*_SALES_FIELDS, *customers.CUSTOMER_KEY_COLUMNS]
    )
    return StreamJob(
        customers.aggregate_customer_events(events), process_batch, aggregates=True
    )


def latest_predictions(scores: DataFrame, table: Table) -> StreamJob:
    """Upsert the latest score per session; a late-arriving older score doesn't overwrite it."""
    return _build_upsert_job(predictions.get_latest_predictions(scores), table)


def price_volatility(messages: DataFrame, panel: Table) -> StreamJob:
    """Upsert smoothed hourly prices. Updating an hour also recomputes the trends of later hours."""

    def process_batch(updates: DataFrame, batch_id: BatchId) -> None:
        existing = panel.read()
        prices = [
            coalesce(updates[name], existing[name])
            for name in ("avg_price", "max_price")
        ]
        merged = existing.join(updates, "hour_start", "full").select(
            "hour_start", *prices
        )
        recomputed = panels.with_price_trends(merged.toDF(*updates.columns))
        panel.upsert(recomputed.subtract(existing), batch_id)

    purchases = as_measures(parse_events(messages, PURCHASE, fields=_SALES_FIELDS))
    return StreamJob(panels.hourly_prices(purchases), process_batch, aggregates=True)
