"""Streaming output is consistent across micro-batch boundaries and crash recovery."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, isnotnull

from shoptrail.plans import catalog, streams
from shoptrail.plans.sql import resolve_dependencies, has_sql, load_sql
from shoptrail.schemas import (
    CART_COUNTS,
    CATEGORY_COUNTERS,
    RAW_EVENTS,
    SESSION_COUNTERS,
    TOPIC_MESSAGES,
)
from shoptrail.sinks.tables import Table, TableNotFound
from shoptrail.sources.streams import parquet_stream
from shoptrail.streaming import aggregates, outcomes
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.processor import Processor
from shoptrail.streaming.recovery import recovery_drill, run_until_crash
from shoptrail.streaming.scoring import CounterScorer, counts_from_tables
from shoptrail.streaming.shedding import CART_ADMISSIONS, capped_scoring
from shoptrail.warehouse import Warehouse
from tests.support import (
    Topic,
    assert_matches_sql,
    assert_same_rows,
    at,
    data_dir,
    make_df,
    payload,
    get_physical_plan,
    sql_rows,
)

STREAMS = {
    name: query
    for name, query in catalog().items()
    if query.__module__ == streams.__name__ and has_sql(name)
}


@pytest.fixture
def topic(tmp_path):
    return Topic(tmp_path / "input")


@pytest.fixture
def file_by_file(spark, topic):
    return parquet_stream(spark, str(topic.path), batch_files=1)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_crash_after_each_write_in_batch(
    spark, batched_dir, monkeypatch, side_by_side, name
):
    original_publish = Table._publish
    crashed_paths = []

    def publish_then_crash(table, version):
        original_publish(table, version)
        if 1 in version.deliveries.values() and table.path not in crashed_paths:
            crashed_paths.append(table.path)
            raise OSError("power cut")

    def check_recovery(name):
        out_dir = Warehouse(spark).root
        while True:
            try:
                result = STREAMS[name](spark, batched_dir, out_dir, batch_files=1)
                break
            except StreamingQueryException as error:
                assert "power cut" in str(error)
        assert any(path.startswith(out_dir) for path in crashed_paths)
        checkpoints = Path(out_dir.removeprefix("file:"), "checkpoints")
        assert len(list(checkpoints.glob("*/commits/[0-9]"))) == 3
        assert_matches_sql(result, batched_dir, load_sql(name))

    monkeypatch.setattr(Table, "_publish", publish_then_crash)
    side_by_side(check_recovery)


@pytest.mark.parametrize(
    "name, tables",
    [
        (
            "stream_processor_job",
            {"session_counters", "category_counters", "stored_score_log"},
        ),
        ("stream_online_features", set()),
        ("stream_customer_features", set()),
    ],
)
def test_batch_reads_only_lookup_tables_and_capped_log(
    spark, batched_dir, monkeypatch, name, tables
):
    original_deliver = StreamJob._deliver
    original_read = Table._rows
    tables_read = set()

    def spy_deliver(job, batch, batch_id):
        with monkeypatch.context() as patch:
            patch.setattr(
                Table,
                "_rows",
                lambda table, *args: tables_read.add(table.spec.name)
                or original_read(table, *args),
            )
            original_deliver(job, batch, batch_id)

    monkeypatch.setattr(StreamJob, "_deliver", spy_deliver)
    STREAMS[name](spark, batched_dir, batch_files=2)
    assert tables_read == tables


def test_counters_are_cached_and_refreshed_on_change(spark, warehouse, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sessions = warehouse.table(SESSION_COUNTERS)
    warehouse.table(CATEGORY_COUNTERS).create()
    with_counts = counts_from_tables(warehouse)
    carts = make_df(
        spark, "user_session string, category_code string", [("s", None), (None, None)]
    )
    for total in (5, 10):
        sessions.merge(make_df(spark, SESSION_COUNTERS, [("s", 5), ("other", 1)]))
        for is_cached in (False, True):
            enriched_df = with_counts(carts)
            assert_same_rows(enriched_df, [("s", None, total, 0), (None, None, 0, 0)])
            assert ("InMemoryTableScan" in get_physical_plan(enriched_df)) == is_cached


def test_dedup_state_stores_only_ids_and_counts(spark, awkward_dir, warehouse):
    streams.stream_event_dedup(spark, awkward_dir, warehouse.root)
    state = spark.read.format("statestore").load(warehouse.checkpoint("unique_events"))
    assert state.select("key.*", "value.*").columns == ["event_id", "count"]


def test_recovery_drill_counts_each_message_exactly_once(
    topic, file_by_file, warehouse
):
    for price in (1, 2, 4):
        topic.send(
            payload("cart", user_id=7),
            payload("purchase", user_id=7, price=price),
            None,
        )
    users = recovery_drill(file_by_file, warehouse)
    assert_same_rows(users, [(7, 6, 7.0, 3), (None, 3, 0.0, 0)])


def test_purchase_rewrites_only_carts_with_changed_outcomes(
    spark, topic, file_by_file, warehouse
):
    def send_events(event_type, *seconds):
        topic.send(
            *[
                payload(event_type, at(second), user_session="robot")
                for second in seconds
            ]
        )

    send_events("cart", 0, 100, 200)
    for second in (50, 150, 120, 500, 600):
        send_events("purchase", second)
    carts = warehouse.table(outcomes.CART_OUTCOMES).create()
    purchases = warehouse.table(outcomes.SESSION_PURCHASES).create()
    outcomes.cart_outcomes(file_by_file, carts, purchases).catch_up(
        warehouse.checkpoint("job")
    )

    assert_same_rows(carts.read().select("seconds_to_purchase"), [(50,), (20,), (300,)])
    rows_per_write = (
        spark.read.parquet(carts.path).groupBy("part").count().orderBy("part")
    )
    assert [row["count"] for row in rows_per_write.collect()] == [3, 3, 1, 1, 1]


def test_restart_replays_only_uncommitted_batch(topic, file_by_file, warehouse):
    job = Processor(warehouse).job(file_by_file)
    batch_ids = []

    def spy_handle(df, batch_id, minutes):
        batch_ids.append(batch_id.batch)
        job.handle(df, batch_id, minutes)

    for _ in range(3):
        topic.send(payload("cart", user_id=1))
    spy_job = replace(job, handle=spy_handle)
    checkpoint = warehouse.checkpoint("job")
    run_until_crash(spy_job, checkpoint, batch=1)
    assert_same_rows(warehouse.read(CART_COUNTS), [(1, 2)])
    spy_job.catch_up(checkpoint)
    spy_job.catch_up(checkpoint)
    assert batch_ids == [0, 1, 1, 2]
    assert_same_rows(warehouse.read(CART_COUNTS), [(1, 3)])


def test_new_checkpoint_is_not_treated_as_replay(topic, file_by_file, warehouse):
    topic.send(payload("cart", user_id=1))
    job = aggregates.cart_counts(file_by_file, warehouse.table(CART_COUNTS).create())
    job.catch_up(warehouse.checkpoint("first"))
    job.catch_up(warehouse.checkpoint("second"))
    assert_same_rows(warehouse.read(CART_COUNTS), [(1, 2)])


def test_empty_batch_writes_nothing(topic, file_by_file, warehouse, tmp_path):
    job = Processor(warehouse).job(file_by_file)
    files_before = set(Path(warehouse.root).rglob("*"))
    topic.send()
    job.catch_up(str(tmp_path / "checkpoint"))
    assert (tmp_path / "checkpoint" / "commits" / "0").exists()
    assert set(Path(warehouse.root).rglob("*")) == files_before
    assert warehouse.read(RAW_EVENTS).isEmpty()


def test_scoring_fails_fast_without_model(spark, topic):
    with pytest.raises(TableNotFound, match="model"):
        streams.stream_cart_scoring(spark, str(topic.path.parent))


def test_missing_topic_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="topic_messages"):
        streams.stream_fact_append(spark, str(tmp_path))


def test_watermark_advances_on_all_events_and_evicts_old_windows(
    topic, file_by_file, warehouse
):
    def make_purchase(seconds, price):
        return payload("purchase", at(seconds), price=price)

    topic.send(
        make_purchase(5, 1),
        make_purchase(7000, None),
        payload("purchase", None, price=64),
    )
    topic.send(payload("view", at(10_000)))
    topic.send(make_purchase(9_700, 2))
    topic.send(make_purchase(10, 4), make_purchase(7010, 8), make_purchase(9_710, 16))
    totals = warehouse.table(aggregates.TIMELY_MINUTE_SALES)
    job = aggregates.watermarked_sales(file_by_file, totals)
    checkpoint = warehouse.checkpoint("job")
    run_until_crash(job, checkpoint, batch=2)
    query = job.start(checkpoint)
    query.awaitTermination()
    assert_same_rows(
        totals.read(), [(at(0), 1, 1.0), (at(6960), 1, None), (at(9660), 2, 18.0)]
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_backlog_purchases_are_not_dropped_as_late(spark, awkward_dir):
    expected_sql = resolve_dependencies("""
-- uses: message_events
SELECT date_trunc('minute', event_time) AS minute_start, count(*) AS purchases,
    sum(price) AS total_sales
FROM message_events WHERE event_type = 'purchase' AND event_time IS NOT NULL GROUP BY ALL
""")
    assert_matches_sql(
        streams.stream_watermarked_sales(spark, awkward_dir), awkward_dir, expected_sql
    )


def test_load_shedding_admits_first_carts_per_block_across_batches(
    spark, batched_dir, warehouse
):
    source = Warehouse(spark, batched_dir)
    checkpoint = warehouse.checkpoint("job")
    messages = source.stream(TOPIC_MESSAGES, batch_files=1)
    job = capped_scoring(messages, CounterScorer.load(source), warehouse, 9, 50)
    run_until_crash(job, checkpoint, batch=1)
    job.catch_up(checkpoint)

    expected_sql = resolve_dependencies("""
-- uses: served_scores
SELECT message_id, batch_no,
    row_number() OVER (PARTITION BY batch_no ORDER BY arrived_at, message_id) <= 9 AS admitted,
    CASE WHEN admitted THEN probability END
FROM served_scores JOIN (
    SELECT message_id, (row_number() OVER (ORDER BY arrived_at, message_id) + 49) // 50 AS batch_no
    FROM topic_messages
) USING (message_id)
""")
    carts = warehouse.read(CART_ADMISSIONS)
    decisions = carts.select("message_id", "batch_no", "admitted", "probability")
    assert_same_rows(decisions, sql_rows(batched_dir, expected_sql))
    assert not carts.where(~col("admitted")).isEmpty()
    admitted_counts = carts.where("admitted").groupBy("user_id").count()
    assert_same_rows(warehouse.read(CART_COUNTS), admitted_counts)


def test_capped_scoring_defaults_to_100_carts_per_5000_messages(spark):
    expected_sql = resolve_dependencies("""
-- uses: message_events
SELECT message_id, 1, row_number() OVER (ORDER BY arrived_at, message_id) <= 100
FROM message_events WHERE event_type = 'cart'
""")
    carts = streams.stream_capped_scoring(spark, data_dir("sf0.01"))
    actual_df = carts.select("message_id", "batch_no", isnotnull("probability"))
    assert_same_rows(actual_df, sql_rows(data_dir("sf0.01"), expected_sql))
    assert carts.where("admitted").count() == 100 < carts.count()
