"""Queries on exports, topic messages and the fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, lit, uuid

from shoptrail.functions.events import (
    CART,
    CATEGORY_LEVELS,
    PURCHASE,
    in_categories,
    is_event_type,
)
from shoptrail.functions.parsing import TIME_FORMAT
from shoptrail.ingest import exports, facts, lateness, messages, validation
from shoptrail.ingest.loads import LoadLog
from shoptrail.ingest.replay import ReplayConfig, assign_windows, shifted_time
from shoptrail.operators.sorting import sort_and_rank
from shoptrail.period import Period
from shoptrail.plans import defaults
from shoptrail.schemas import EXPORT_LINES, RAW_EVENTS, TOPIC_MESSAGES
from shoptrail.session import checkpoint_to_shared_folder, new_temp_path
from shoptrail.sinks.topic import publish_to_folder
from shoptrail.warehouse import Warehouse


def export_window_shift(
    spark: SparkSession,
    data_dir: str,
    replay: ReplayConfig = ReplayConfig(defaults.REPLAY_DATE),
) -> DataFrame:
    """Return each export line's replay windows and the shifted timestamp it would be sent with.

    Malformed lines still count towards row numbering but have a null timestamp.
    """
    lines_df = Warehouse(spark, data_dir).read(EXPORT_LINES)
    parsed_df = exports.parse_lines(lines_df).select(
        "line_id", "file_name", "line_no", "event_time"
    )
    return assign_windows(exports.number_data_lines(parsed_df), replay).select(
        "line_id",
        "window_no",
        "file_name",
        col("line_no").alias("row_no"),
        date_format(shifted_time(), TIME_FORMAT).alias("shifted_time"),
    )


def export_chunk_sample(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Sample exactly 10% of each chunk of 10,000 export lines, to cover each file evenly."""
    numbered_df = exports.number_data_lines(
        Warehouse(spark, data_dir).read(EXPORT_LINES)
    )
    sample_df = exports.sample_chunks(numbered_df, seed=seed)
    return sample_df.select("line_id", "file_name", "chunk_no", "line_text")


def events_to_messages(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Publish every stored event to a topic folder with a new ID, and return the messages."""
    events_df = Warehouse(spark, data_dir).events().withColumn("event_id", uuid())
    output_path = publish_to_folder(
        messages.encode(events_df), topic or new_temp_path(spark, "topic")
    )
    return (
        spark.read.text(output_path)
        .toDF("payload")
        .select(messages.extract_event_id(), "payload")
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's nine fields as strings, so unparseable values can be inspected."""
    decoded_df = messages.decode(Warehouse(spark, data_dir).read(TOPIC_MESSAGES))
    return decoded_df.select("message_id", *messages.WIRE_FIELDS)


def message_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store valid messages as typed rows, quarantine invalid ones, and return each one's status.

    ``status`` is ``ok``, or the first error found: ``bad_json``, ``bad_time`` or ``bad_number``.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, out_dir)
    accepted = target.table(validation.ACCEPTED_MESSAGES)
    quarantine = target.table(validation.QUARANTINED_MESSAGES)
    validation.route_messages(source.read(TOPIC_MESSAGES), accepted, quarantine)
    valid_df = accepted.read().select("message_id", lit("ok").alias("status"))
    return valid_df.union(quarantine.read().select("message_id", "reason"))


def lateness_limit_sweep(
    spark: SparkSession,
    data_dir: str,
    limits: Sequence[int] = lateness.CANDIDATE_LATENESS_SECONDS,
) -> DataFrame:
    """Report how many events and how much revenue each lateness limit would put at risk."""
    messages_df = (
        Warehouse(spark, data_dir).read(TOPIC_MESSAGES).drop(*messages.ARRIVAL_ORDER)
    )
    events_df = messages.parse_events(
        messages_df, fields=["event_time", "event_type", "price"]
    )
    return lateness.sweep_lateness_limits(
        checkpoint_to_shared_folder(events_df), limits
    )


def message_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently backfill the fact table from retained messages, and reconcile daily counts."""
    source = Warehouse(spark, data_dir)
    before_df = source.events()
    retained_df = source.read(TOPIC_MESSAGES)
    missing_df = LoadLog(source.table(RAW_EVENTS)).unseen(retained_df)
    table = Warehouse(spark, out_dir).working_copy(RAW_EVENTS, source)
    facts.backfill(table, retained_df)
    added_df = messages.parse_events(missing_df, fields=["event_time"])
    return facts.reconcile_daily_counts(
        table.read(), rows_before=before_df, rows_added=added_df
    )


def fact_table_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the fact table by date, dropping duplicate and empty rows, and reconcile counts."""
    table = Warehouse(spark, out_dir).working_copy(
        RAW_EVENTS, Warehouse(spark, data_dir)
    )
    before_df = table.read()
    facts.compact(table)
    return facts.reconcile_daily_counts(table.read(), rows_before=before_df)


def time_range_extract(
    spark: SparkSession,
    data_dir: str,
    period: Period = defaults.PERIOD,
    categories: Sequence[str] | None = defaults.CATEGORIES,
) -> DataFrame:
    """List the dashboard's source events, filtered by time range and category."""
    return Warehouse(spark, data_dir).events(period).where(in_categories(categories))


def cart_purchase_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cart and purchase events, sorted and ranked by session and event time."""
    sort_keys = ["user_session", "event_time"]
    detail_cols = [
        "event_type",
        "price",
        "event_weekday",
        *CATEGORY_LEVELS,
        "category_code",
    ]
    events_df = Warehouse(spark, data_dir).events().where(is_event_type(CART, PURCHASE))
    return sort_and_rank(
        events_df.select(*sort_keys, *detail_cols), sort_keys, "sort_rank"
    )
