"""Handlers for the CLI subcommands."""

from __future__ import annotations

import inspect
from argparse import Namespace
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import rollup
from shoptrail.analytics.counters import add_events
from shoptrail.analytics.dashboard import copy_to_database, refresh_dashboard
from shoptrail.ingest import chain, exports, facts
from shoptrail.ingest.replay import (
    DEFAULT_WINDOWS,
    ReplayConfig,
    RowWindow,
    replay_exports,
)
from shoptrail.model.selection import best_settings
from shoptrail.model.training import BoostingParams, train_and_evaluate
from shoptrail.period import Days, Period
from shoptrail.plans import catalog
from shoptrail.schemas import CATEGORY_COUNTERS, RAW_EVENTS, SCORE_LOG, SESSION_COUNTERS
from shoptrail.sinks.database import Database
from shoptrail.sinks.keyvalue import KeyValueStore
from shoptrail.sinks.topic import publish_to_folder, publish_to_kafka
from shoptrail.sources.streams import json_lines_stream, kafka_stream, parquet_stream
from shoptrail.streaming.live import TOPIC_PROGRESS, live_processor
from shoptrail.streaming.processor import Processor
from shoptrail.streaming.recovery import recovery_drill
from shoptrail.streaming.scoring import (
    CounterScorer,
    counts_from_store,
    counts_from_tables,
)
from shoptrail.warehouse import Warehouse

DEFAULT_LOOKBACK = timedelta(days=183)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query and show or save the result."""
    query_fn = catalog()[options.name]
    query_kwargs = {
        "out_dir": options.out,
        "period": options.period and Period(*options.period),
        "days": options.days and Days(*options.days),
        "categories": options.category,
        "as_of": options.as_of,
        "cutoff": options.cutoff,
        "batch_files": options.batch_size,
        "database": _database(spark, options),
        "store": _store(options),
    }
    query_kwargs = {
        name: value for name, value in query_kwargs.items() if value is not None
    }
    unknown_args = query_kwargs.keys() - inspect.signature(query_fn).parameters.keys()
    if unknown_args:
        raise SystemExit(f"{options.name} takes no {', '.join(sorted(unknown_args))}.")
    _deliver(query_fn(spark, options.tables, **query_kwargs), options)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL against the warehouse tables and show or save the result."""
    _deliver(Warehouse(spark, options.tables).sql(options.statement), options)


def load_exports(spark: SparkSession, options: Namespace) -> None:
    """Load CSV exports into a typed table and quarantine malformed lines."""
    exports.load_exports(options.files, Warehouse(spark, options.tables))


def load_database(spark: SparkSession, options: Namespace) -> None:
    """Sync the fact table from a database table by appending the missing rows."""
    source = _database(spark, options).table(
        replace(RAW_EVENTS, name=options.source_table)
    )
    facts.sync_facts(source, Warehouse(spark, options.tables).table(RAW_EVENTS))


def replay(spark: SparkSession, options: Namespace) -> None:
    """Publish a sample of CSV exports to the topic, shifted to recent dates."""
    if options.kafka:
        publish = partial(publish_to_kafka, servers=options.kafka, topic=options.topic)
    else:
        publish = partial(publish_to_folder, folder=options.topic_folder)
    replay_exports(
        options.files,
        _replay_config_from_options(options),
        publish,
        Warehouse(spark, options.tables),
    )


def exports_to_revenue(spark: SparkSession, options: Namespace) -> None:
    """Replay CSV exports, stream them into the fact table, and show a monthly report."""
    target = Warehouse(spark, options.tables)
    chain.exports_to_revenue(
        options.files,
        _replay_config_from_options(options),
        _period_from_options(options),
        target,
    ).show()


def process(spark: SparkSession, options: Namespace) -> None:
    """Consume the topic to update facts, per-minute totals, cart counts and scores."""
    target = Warehouse(spark, options.tables)
    scorer = _scorer(target, options)
    counter_tables = [
        target.table(spec).create() for spec in (SESSION_COUNTERS, CATEGORY_COUNTERS)
    ]
    processor = Processor(target, scorer, _database(spark, options), _store(options))
    progress_table = target.table(TOPIC_PROGRESS).create()
    job = live_processor(
        _read_message_stream(spark, options), processor, progress_table
    )
    if options.counters:
        url = options.lookup_url or options.redis_url
        job = job.then(
            partial(add_events, counter_tables, store=url and KeyValueStore.at(url))
        )
    if options.rollup:
        job = job.then(
            partial(
                rollup.add_to_rollup,
                rollup.get_or_create_daily_rollup(target, source=target),
            )
        )
    checkpoint = options.checkpoint or target.checkpoint("processor")
    job.start(checkpoint, None if options.once else options.interval).awaitTermination()


def drill(spark: SparkSession, options: Namespace) -> None:
    """Crash and restart the streaming job on an empty warehouse, and show what it stored."""
    target = Warehouse(spark, options.tables)
    _deliver(
        recovery_drill(
            _read_message_stream(spark, options), target, options.crash_after
        ),
        options,
    )


def train(spark: SparkSession, options: Namespace) -> None:
    """Train, evaluate and save the purchase model."""
    params = (
        best_settings(Warehouse(spark, options.tuned))
        if options.tuned
        else BoostingParams()
    )
    params = replace(params, rounds=options.rounds or params.rounds)
    events = Warehouse(spark, options.tables).events(
        options.period and Period(*options.period)
    )
    train_and_evaluate(events, Warehouse(spark, options.model), params)


def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Publish every dashboard panel as a table, by default for the last six months."""
    source = Warehouse(spark, options.tables)
    target = Warehouse(spark, options.out)
    score_log = source.table(SCORE_LOG).read_or_empty()
    panels = refresh_dashboard(
        source, score_log, target, _period_from_options(options), options.category
    )
    if database := _database(spark, options):
        copy_to_database(panels, database)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate and compact the fact table, or a date range of it, and refresh its rollup."""
    warehouse = Warehouse(spark, options.tables)
    date_range = options.days and Days(*options.days)
    fact_table = warehouse.table(RAW_EVENTS)
    rollup_table = warehouse.table(rollup.DAILY_ROLLUP)
    facts.compact(fact_table, date_range)
    if rollup_table.exists():
        rollup.refresh_daily_rollup(fact_table, rollup_table, date_range)


def repack(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files in a stopped stream's tables without changing their rows."""
    tables = {
        table.spec.name: table for table in Warehouse(spark, options.tables).tables()
    }
    if unknown_names := set(options.names) - tables.keys():
        raise SystemExit(f"There is no table {min(unknown_names)} in {options.tables}.")
    streaming_table_names = [
        name
        for name, table in tables.items()
        if table.writers() and not table.spec.dated_by
    ]
    for name in options.names or streaming_table_names:
        tables[name].rewrite(lambda df: df.hint("rebalance"))


def unused(spark: SparkSession, options: Namespace) -> None:
    """List orphaned files and directories that no table references. Nothing is deleted."""
    for table in Warehouse(spark, options.tables).tables():
        for path in table.unused_paths():
            print(path)


def _deliver(result: DataFrame, options: Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=60)


def _period_from_options(options: Namespace) -> Period:
    now = datetime.now(timezone.utc)
    return Period(*(options.period or (now - DEFAULT_LOOKBACK, now)))


def _replay_config_from_options(options: Namespace) -> ReplayConfig:
    windows = [RowWindow(*window) for window in options.window or DEFAULT_WINDOWS]
    run_date = options.run_date or datetime.now(timezone.utc).date()
    return ReplayConfig(run_date, windows, options.fraction, options.unit_rows)


def _read_message_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.kafka:
        return kafka_stream(spark, options.kafka, options.topic, options.batch_size)
    if options.topic_folder:
        return json_lines_stream(spark, options.topic_folder, options.batch_size)
    return parquet_stream(
        spark,
        options.topic_table,
        batch_files=options.batch_size,
        tolerate_expired=True,
    )


def _scorer(target: Warehouse, options: Namespace) -> CounterScorer | None:
    if not options.model:
        return None
    url = options.lookup_url
    counts_lookup = (
        counts_from_store(KeyValueStore.at(url)) if url else counts_from_tables(target)
    )
    return CounterScorer.load(Warehouse(target.spark, options.model), counts_lookup)


def _database(spark: SparkSession, options: Namespace) -> Database | None:
    url = options.jdbc_url
    return Database(spark, url, dict(options.jdbc_option)) if url else None


def _store(options: Namespace) -> KeyValueStore | None:
    return KeyValueStore.at(options.redis_url) if options.redis_url else None
