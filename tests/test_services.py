"""Tests for the database and key-value sinks that need no external services.

The database is the in-memory Derby bundled with Spark, visible only to this process. The key-value
store uses a fake client that appends each write command to a file.
"""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from shoptrail import schemas
from shoptrail.analytics.counters import add_events
from shoptrail.analytics.sales import PUBLISHED_MINUTES
from shoptrail.ingest.facts import sync_facts
from shoptrail.plans.sql import load_sql
from shoptrail.plans.streams import live_topic_to_database_job
from shoptrail.plans.tables import (
    analytics_database_publish,
    cart_count_by_user,
    serving_counters,
)
from shoptrail.sinks.database import Database
from shoptrail.sinks.keyvalue import SCORE_LOG_KEY, KeyValueStore
from shoptrail.sinks.tables import BatchId
from shoptrail.sources.streams import parquet_stream
from shoptrail.streaming.live import TOPIC_PROGRESS, live_processor, offset_report
from shoptrail.streaming.processor import Processor
from shoptrail.streaming.scoring import counts_from_store, counts_from_tables
from tests.support import (
    Topic,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_event,
    make_df,
    payload,
)


@pytest.fixture
def client_type(tmp_path):
    command_log = tmp_path / "commands.jsonl"
    command_log.touch()

    class FakePipeline:
        def __init__(self, client):
            self.client, self.answers = client, []

        def __getattr__(self, name):
            command = getattr(self.client, name)
            return lambda *args, **kwargs: self.answers.append(command(*args, **kwargs))

        def execute(self):
            return self.answers

    class FakeClient:
        def __enter__(self):
            return self

        def __exit__(self, *exc_info):
            return None

        def pipeline(self, transaction):
            return FakePipeline(self)

        def set(self, key, value):
            with command_log.open("a") as file:
                file.write(json.dumps([key, value]) + "\n")

        def get(self, key):
            return [None, *self.history(key)][-1]

        def delete(self, key):
            self.set(key, None)

        def mset(self, values):
            for key, value in values.items():
                self.set(key, value)

        def mget(self, keys):
            assert len(set(keys)) == len(keys) > 0
            return [value and str(value) for value in map(self.get, keys)]

        def hset(self, key, mapping):
            self.set(key, mapping)

        def hmget(self, key, fields):
            return list(map((self.get(key) or {}).get, fields))

        def xadd(self, key, fields, id, maxlen, approximate):
            self.set(key, [id, fields])

        def xrevrange(self, key, count):
            return self.history(key)[::-1][:count]

        def history(self, key):
            commands = map(json.loads, command_log.read_text().splitlines())
            return [value for name, value in commands if name == key]

    return FakeClient


def test_database_writes_are_idempotent_and_drop_staging_tables(spark, database_url):
    database = Database(spark, database_url)
    spec = schemas.CART_COUNTS
    database.write(
        spec, make_df(spark, spec, [(1, 1), (2, 1), (None, 1)]), BatchId("job", 0)
    )
    database.write(
        spec, make_df(spark, spec, [(2, 5), (None, 6), (3, 7)]), BatchId("job", 1)
    )
    database.write(spec, make_df(spark, spec, [(2, 99)]), BatchId("job", 1))
    failing_df = spark.range(1).select("id", raise_error("disk on fire").cast("bigint"))
    with pytest.raises(Exception, match="disk on fire"):
        database.write(spec, failing_df.toDF(*spec.columns), BatchId("job", 2))

    assert_same_rows(database.read(spec), [(1, 1), (2, 5), (3, 7), (None, 6)])
    table_names = (
        spark.read.jdbc(database_url, "SYS.SYSTABLES").select("TABLENAME").collect()
    )
    assert not [name for (name,) in table_names if name.startswith("STAGING")]


def test_task_retry_during_staging_does_not_duplicate_rows(
    spark, database_url, monkeypatch
):
    database = Database(spark, database_url)
    spec = schemas.CART_COUNTS
    retried_tables = []
    original_load = database._load

    def load_with_simulated_retry(table, rows, **options):
        original_load(table, rows, **options)
        if not retried_tables and not rows.isEmpty():
            retried_tables.append(table)
            original_load(table, rows)

    monkeypatch.setattr(database, "_load", load_with_simulated_retry)
    database.write(spec, make_df(spark, spec, [(1, 1), (2, 5)]), BatchId("job"))
    assert retried_tables
    assert_same_rows(database.read(spec), [(1, 1), (2, 5)])


def test_replaced_table_round_trips_with_one_read_partition_per_day(
    spark, database_url
):
    database = Database(spark, database_url)
    spec = schemas.RAW_EVENTS
    times = [None, datetime(1970, 1, 1), at(0), at(0), at(43_199), at(43_200)]
    events = make_df(spark, spec, [make_event("view", time) for time in times])
    for df in (events, events.limit(0), events):
        database.replace(spec, df)
        assert_same_rows(database.read(spec), df)
    assert database.read(spec).rdd.getNumPartitions() == 4


def test_publish_uses_analytics_schema_and_rejects_duplicate_keys(
    spark, awkward_dir, database_url
):
    database = Database(spark, database_url)
    sql = load_sql("analytics_database_publish")
    for _ in range(2):
        published = analytics_database_publish(spark, awkward_dir, database)
    duplicates = make_df(spark, PUBLISHED_MINUTES, [(at(0), 1.0), (at(0), 2.0)])
    with pytest.raises(Exception, match="duplicate key"):
        database.write(PUBLISHED_MINUTES, duplicates)

    assert_matches_sql(published, awkward_dir, sql)
    tables = spark.read.jdbc(database_url, "SYS.SYSTABLES").where("TABLETYPE = 'T'")
    table_schemas = tables.join(
        spark.read.jdbc(database_url, "SYS.SYSSCHEMAS"), "SCHEMAID"
    )
    assert_same_rows(table_schemas.select("SCHEMANAME"), [("ANALYTICS",)] * 3)


def test_sync_reads_only_changed_days_and_preserves_duplicates(
    spark, warehouse, database_url, monkeypatch
):
    spec, requested_days = schemas.RAW_EVENTS, []
    source = Database(spark, database_url).table(spec)
    target = warehouse.table(spec)
    original_read = source.read
    monkeypatch.setattr(
        source,
        "read",
        lambda days: requested_days.append(set(days)) or original_read(days),
    )
    existing = make_event("view")
    late = make_event("cart", at(-(10**6)), brand="ä")
    null_event = make_event(None, None)
    for batch in (
        [existing, null_event, make_event("view", at(86_400))],
        [existing, existing, late, null_event],
        [],
    ):
        source.append(make_df(spark, spec, batch))
        sync_facts(source, target)
        assert_same_rows(target.read(), original_read())
    assert requested_days[1:] == [{None, at(0).date(), at(-(10**6)).date()}]


def test_store_counter_updates_are_idempotent_per_batch(spark, client_type):
    store = KeyValueStore(client_type)
    cart = make_event("cart", code="a", user_session="s")
    client_type().set("user_activity:s", 10)
    for batch in (0, 0, 1):
        add_events(
            [],
            make_df(spark, schemas.RAW_EVENTS, [cart] * 2),
            BatchId("job", batch),
            store,
        )
        counts = make_df(spark, schemas.CART_COUNTS, [(None, 3)])
        store.add_to_cart_counts(counts, BatchId("job", batch))
    assert client_type().mget(["user_activity:s", "category_stats:a"]) == ["14", "4"]
    assert client_type().hmget("user:None", ["cart_count"]) == [6]


def test_republishing_counters_deletes_stale_keys(spark, warehouse, client_type):
    for session in ("old", "new"):
        events = make_df(
            spark, schemas.RAW_EVENTS, [make_event("view", user_session=session)]
        )
        warehouse.publish(schemas.RAW_EVENTS, events)
        serving_counters(
            spark, warehouse.root, warehouse.root, KeyValueStore(client_type)
        )
    assert client_type().mget(["user_activity:old", "user_activity:new"]) == [None, "1"]


def test_rebuilt_counters_are_published_under_expected_keys(
    spark, warehouse, client_type
):
    cart = make_event("cart", code="", user_id=7, user_session="s")
    warehouse.publish(
        schemas.RAW_EVENTS, make_df(spark, schemas.RAW_EVENTS, [cart] * 3)
    )
    for query in (serving_counters, cart_count_by_user):
        query(spark, warehouse.root, store=KeyValueStore(client_type))
    client = client_type()
    assert client.history("user_activity:s") == client.history("category_stats:") == [3]
    assert client.history("user:7") == [{"cart_count": "3"}]


def test_store_counters_match_table_counters(spark, warehouse, client_type):
    keys = [("s", "a.b"), ("s", ""), ("", "a.b"), (None, None)]
    events = [
        make_event("cart", code=code, user_session=session) for session, code in keys
    ]
    warehouse.publish(schemas.RAW_EVENTS, make_df(spark, schemas.RAW_EVENTS, events))
    store = KeyValueStore(client_type)
    serving_counters(spark, warehouse.root, store=store)
    tables = map(warehouse.table, [schemas.SESSION_COUNTERS, schemas.CATEGORY_COUNTERS])
    add_events(tables, warehouse.events(), BatchId("test"))

    carts = make_df(
        spark, "user_session string, category_code string", [*keys, ("S", "new")]
    )
    expected = [
        ("s", "a.b", 2, 2),
        ("s", "", 2, 1),
        ("", "a.b", 1, 2),
        (None, None, 0, 0),
    ]
    for with_counts in (counts_from_store(store), counts_from_tables(warehouse)):
        assert_same_rows(
            with_counts(carts.coalesce(1)), [*expected, ("S", "new", 0, 0)]
        )


def test_live_job_keeps_database_and_store_in_sync(
    spark, tmp_path, awkward_dir, warehouse, database_url, client_type
):
    topic = Topic(tmp_path / "input")
    database = Database(spark, database_url)
    for table in [
        *Path(awkward_dir).glob("model_*"),
        *Path(awkward_dir).glob("*_counters.*"),
    ]:
        (topic.path.parent / table.name).symlink_to(table)

    for price in (1.0, 2.0):
        cart = payload("cart", user_id=7, user_session="s")
        topic.send(cart, payload("purchase", price=price), None)
        report = live_topic_to_database_job(
            spark,
            str(topic.path.parent),
            database=database,
            store=KeyValueStore(client_type),
            out_dir=warehouse.root,
        )

    assert_same_rows(report, [(0, 1, 6, 6, 0)])
    assert_same_rows(database.read(schemas.RAW_EVENTS), warehouse.events())
    assert_same_rows(database.read(PUBLISHED_MINUTES), [(at(0), 3.0)])
    client = client_type()
    prediction = warehouse.read(schemas.PREDICTIONS).first()
    assert [fields["cart_count"] for fields in client.history("user:7")] == [1, 2]
    assert client.history("prediction:s")[-1] == {
        "probability": str(prediction.probability),
        "prediction": str(prediction.prediction),
        "timestamp": "2024-08-01T12:00:04.000000",
    }
    assert [entry_id for entry_id, _ in client.history(SCORE_LOG_KEY)] == ["1-1", "2-1"]


def test_messages_that_expire_unread_are_skipped_and_counted(
    spark, tmp_path, warehouse
):
    topic = Topic(tmp_path / "input")
    files = [topic.send(*[payload("view")] * count) for count in (1, 2, 3)]

    class LaggingProcessor(Processor):
        def handle(self, *args):
            super().handle(*args)
            files[1].unlink(missing_ok=True)

    stream = parquet_stream(
        spark, str(topic.path), batch_files=1, tolerate_expired=True
    )
    progress = warehouse.table(TOPIC_PROGRESS).create()
    job = live_processor(stream, LaggingProcessor(warehouse), progress)
    job.catch_up(warehouse.checkpoint("job"))
    assert_same_rows(offset_report(progress), [(0, 1, 6, 4, 2)])
