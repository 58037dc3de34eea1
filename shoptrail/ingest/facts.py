"""Fact table maintenance: backfills, database sync, compaction and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from shoptrail.functions.events import event_date, purchase_price
from shoptrail.ingest.loads import LoadLog
from shoptrail.ingest.messages import parse_events
from shoptrail.period import Days
from shoptrail.session import checkpoint_to_shared_folder
from shoptrail.sinks.database import DatabaseTable
from shoptrail.sinks.tables import Table


def backfill(fact_table: Table, messages: DataFrame) -> None:
    """Append messages that haven't been loaded yet, each under its own event date."""
    load_log = LoadLog(fact_table)
    new_messages = load_log.unseen(messages)
    fact_table.append(parse_events(new_messages), load_log.begin(new_messages))


def sync_facts(source: Table | DatabaseTable, target: Table) -> None:
    """Copy rows missing in ``target`` from the append-only ``source``, preserving duplicates.

    The source has no primary key, and new rows can be late, have a null timestamp or duplicate
    existing rows. Daily row counts are therefore computed at the source, and only days whose
    counts differ are read and compared.
    """
    target_counts = _count_rows_by_day(target.create())
    source_counts = (
        source.rows_per_day()
        if isinstance(source, DatabaseTable)
        else _count_rows_by_day(source)
    )
    changed_days = [
        day for day, count in source_counts.items() if count != target_counts.get(day)
    ]
    if changed_days:
        source_rows = (
            source.read(changed_days)
            if isinstance(source, DatabaseTable)
            else _read_days(source, changed_days)
        )
        # Checkpoint so that retried tasks see the same rows even if the source grows.
        target.append(
            checkpoint_to_shared_folder(source_rows).exceptAll(
                _read_days(target, changed_days)
            )
        )


def _count_rows_by_day(fact_table: Table) -> dict[date | None, int]:
    return dict(fact_table.read().groupBy(event_date()).count().collect())


def _read_days(fact_table: Table, days: Sequence[date | None]) -> DataFrame:
    """Read the rows for the given days. ``None`` selects rows with a null ``event_time``."""
    date_ranges = []
    for day in sorted(filter(None, days)):
        start = (
            date_ranges.pop()[0] if date_ranges and date_ranges[-1][1] == day else day
        )
        date_ranges.append((start, day + timedelta(1)))
    # Unlike a list of dates, timestamp ranges allow data skipping based on file statistics.
    predicates = [
        f"event_time >= '{start}' AND event_time < '{end}'"
        for start, end in date_ranges
    ]
    return fact_table.read().where(
        " OR ".join(predicates + ["event_time IS NULL"] * (None in days))
    )


def without_repeats(events: DataFrame) -> DataFrame:
    """Drop exact duplicates and the all-null rows produced by unparseable messages."""
    has_value = greatest(*[col(name).isNotNull() for name in events.columns])
    return events.where(has_value).distinct()


def compact(fact_table: Table, date_range: Days | None = None) -> None:
    """Deduplicate the table, or a date range of it, and rewrite it as a few sorted files.

    Duplicates share a date, so days can be compacted independently while the stream keeps appending.
    """
    fact_table.rewrite(without_repeats, date_range)


def reconcile_daily_counts(
    events_after: DataFrame, **baselines: DataFrame
) -> DataFrame:
    """Compare row counts per event date to verify a load or rewrite.

    Each DataFrame in ``baselines`` adds a count column named after its keyword. ``events_after``,
    the table's contents after the operation, adds ``rows_after`` and ``revenue_after``.
    """
    datasets = {**baselines, "rows_after": events_after}
    revenue = purchase_price().alias("paid")
    combined = events_after.select(
        event_date(), lit("rows_after").alias("side"), revenue
    )
    for name, events in baselines.items():
        labeled = events.select(event_date(), lit(name).alias("side"))
        combined = combined.unionByName(labeled, allowMissingColumns=True)
    return combined.groupBy("event_date").agg(
        *[count_if(col("side") == name).alias(name) for name in datasets],
        F.sum("paid").alias("revenue_after"),
    )
