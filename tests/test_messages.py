"""Tests for the message wire format, validation and loading. Malformed payloads are synthetic."""

import json
import re
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from shoptrail.ingest import validation
from shoptrail.ingest.facts import backfill, compact
from shoptrail.ingest.messages import WIRE_FIELDS, decode, encode, parse_events
from shoptrail.period import Days
from shoptrail.plans import ingestion
from shoptrail.schemas import EVENT_COLUMNS, RAW_EVENTS, TOPIC_MESSAGES
from shoptrail.sinks.topic import publish_to_folder
from shoptrail.sources.streams import (
    from_kafka_records,
    json_lines_stream,
    kafka_options,
)
from shoptrail.streaming.events import UNIQUE_EVENTS, event_dedup
from shoptrail.warehouse import Warehouse
from tests.support import (
    NOON,
    UUID,
    assert_same_rows,
    at,
    make_event,
    make_df,
    messages,
    payload,
    collect_rows,
)


def transform_payloads(spark, transform, column: str, payloads) -> list:
    df = transform(make_df(spark, TOPIC_MESSAGES, messages(list(payloads))))
    return [value for (value,) in collect_rows(df.orderBy("message_id").select(column))]


def test_decode_returns_field_values_as_strings(spark):
    cases = {
        "1.50": "1.5",
        "50.0": "50.0",
        "50": "50",
        "12345678.50": "12345678.5",
        "400000000.00": "400000000.0",
        "-0.00025": "-0.00025",
        "123456789012345678901234567890": "123456789012345678901234567890",
        "1234567890123456.780": "1234567890123456.78",
        "0.10000000000000000001": "0.10000000000000000001",
        "1.50e+7": "1.50e+7",
        '"1.5E7"': "1.5E7",
        '"\\": 12345678.50"': '": 12345678.50',
        "[0.5]": "[0.5]",
        '" a\\u00e4\\n"': " aä\n",
        '""': "",
        "true": "true",
        '{"a": [1, 2]}': '{"a":[1,2]}',
        "null": None,
    }
    payloads = [
        f'{{"Price": 9, "price": {value}, "x": {{"price": 8}}}}' for value in cases
    ]
    assert transform_payloads(spark, decode, "price", payloads) == list(cases.values())


def test_decode_preserves_numeric_precision_in_every_field(spark):
    numbers = ["12345678.5", "0.0005", "1234567890123456.78", "15000000.0"]
    payloads = [
        "{"
        + "".join(f'"{name}": {number}0, ' for name in WIRE_FIELDS)
        + '"x": "1.5E7"}'
        for number in numbers
    ]
    payloads += [
        '{"brand": [0.5, "a"], "price": 0.0005, "user_id": 7}',
        '{"price": 00.0005}',
    ]
    decoded = decode(make_df(spark, TOPIC_MESSAGES, messages(payloads))).orderBy(
        "message_id"
    )
    assert collect_rows(decoded.select(*WIRE_FIELDS)) == [
        *[(number,) * 9 for number in numbers],
        (*[None] * 5, '[0.5,"a"]', "0.0005", "7", None),
        (None,) * 9,
    ]
    valid = payload("view", price=15000000.0, brand="1.5E7")
    assert transform_payloads(spark, validation.with_reason, "reason", [valid]) == [
        None
    ]


def test_decode_requires_exactly_one_json_object(spark):
    valid = '{"brand": "a"}'
    malformed = [
        None,
        "",
        "null",
        "17",
        f"[{valid}]",
        valid[:-1],
        valid[:-1] + ', "price": 1',
    ]
    malformed += [
        f"{valid} x",
        valid * 2,
        f"{valid},{valid}",
        f"{valid}]",
        "{'brand': 'a'}",
    ]
    assert transform_payloads(spark, decode, "brand", [f" {valid}\n", *malformed]) == [
        "a"
    ] + [None] * len(malformed)
    assert transform_payloads(spark, decode, "is_object", ["{}", *malformed]) == [
        True
    ] + [False] * len(malformed)


def test_parses_only_valid_timestamps_in_wire_format(spark):
    invalid = [
        "2024-08-01",
        "2024-8-1 12:00:00",
        "2024-08-01 12:00:00.5",
        "2024-08-01 24:00:00",
    ]
    invalid += [
        "2023-02-29 12:00:00",
        "2024-08-01 12:00:60",
        f"{NOON}\n",
        "0000-01-01 00:00:00",
    ]
    payloads = [payload("view", time) for time in [NOON, *invalid]]
    assert transform_payloads(spark, parse_events, "event_time", payloads) == [NOON] + [
        None
    ] * len(invalid)


def test_ids_support_full_64_bit_range(spark):
    ids = [2**63 - 1, str(-(2**63)), "+7", 2**63, 7.0, "7 ", "٧"]
    payloads = [payload("view", user_id=value) for value in ids]
    assert (
        transform_payloads(spark, parse_events, "user_id", payloads)
        == [2**63 - 1, -(2**63), 7] + [None] * 4
    )


def test_event_type_prefilter_keeps_all_matching_events(spark, awkward_dir):
    topic = Warehouse(spark, awkward_dir).read(TOPIC_MESSAGES)
    expected = parse_events(topic).where("event_type in ('cart', 'purchase')")
    assert_same_rows(parse_events(topic, "cart", "purchase"), expected)


def test_published_events_round_trip(spark, awkward_dir, tmp_path):
    first_run = ingestion.events_to_messages(spark, awkward_dir, str(tmp_path))
    published = ingestion.events_to_messages(spark, awkward_dir, str(tmp_path))
    assert published.join(first_run, "event_id").isEmpty()
    events = Warehouse(spark, awkward_dir).events()
    parsed = parse_events(published.select("payload")).select(*events.columns)
    assert Counter(collect_rows(parsed)) == Counter(collect_rows(events))

    payloads_by_id = {
        event_id: json.loads(text) for event_id, text in published.collect()
    }
    assert len(payloads_by_id) == events.count()
    for event_id, fields in payloads_by_id.items():
        assert re.fullmatch(UUID, event_id) and fields["event_id"] == event_id
        assert tuple(fields) == WIRE_FIELDS
    assert {path.suffix for path in tmp_path.glob("*/part-*")} == {".lz4"}


def test_encodes_price_without_scientific_notation(spark):
    prices = [
        "0.0",
        "-0.00025",
        "0.001",
        "49.99",
        "9999999.5",
        "10000000.0",
        "123456789012.25",
    ]
    rows = [{"price": float(price), "brand": '"price":1.0E7'} for price in prices]
    encoded = encode(
        make_df(spark, RAW_EVENTS, rows).withColumn("event_id", lit("id"))
    ).collect()
    events = [json.loads(row.payload, parse_float=str) for row in encoded]
    assert [event["price"] for event in events] == prices
    assert {event["brand"] for event in events} == {'"price":1.0E7'}


def test_encodes_nan_price_as_null(spark):
    events = make_df(spark, RAW_EVENTS, [{"price": float("nan")}]).withColumn(
        "event_id", lit("id")
    )
    fields = json.loads(encode(events).first().payload)
    assert fields == {"event_id": "id"} | dict.fromkeys(EVENT_COLUMNS)


def test_routing_is_idempotent_and_preserves_message_metadata(spark, warehouse):
    invalid = ["{", payload("view", None, price=""), payload("view", user_id="")]
    payloads = [payload("odd type", price="5"), *invalid]
    topic = make_df(spark, TOPIC_MESSAGES, messages(payloads))
    accepted = warehouse.table(validation.ACCEPTED_MESSAGES)
    quarantine = warehouse.table(validation.QUARANTINED_MESSAGES)
    for _ in range(2):
        validation.route_messages(topic, accepted, quarantine)
    assert_same_rows(
        accepted.read().select("message_id", "event_time", "price"), [(1, NOON, 5.0)]
    )
    reasons = ["bad_json", "bad_time", "bad_number"]
    expected = [
        (*message, reason) for message, reason in zip(messages(payloads)[1:], reasons)
    ]
    assert_same_rows(quarantine.read(), expected)


def test_backfill_is_idempotent_and_partitions_late_events_by_event_date(
    spark, warehouse
):
    facts = warehouse.table(RAW_EVENTS)
    payloads = [
        payload("view"),
        payload("view"),
        payload("view", at(-5 * 86_400)),
        None,
    ]
    backfill(facts, make_df(spark, TOPIC_MESSAGES, messages(payloads)))
    backfill(facts, make_df(spark, TOPIC_MESSAGES, messages(payloads)[::-1]))
    assert facts.read().count() == 4
    assert list(Path(facts.path).glob("*/event_date=2024-07-27"))
    backfill(facts, make_df(spark, TOPIC_MESSAGES, messages(payloads, first=5)))
    assert facts.read().count() == 8


def test_routing_recovers_from_partial_write_with_new_messages(
    spark, warehouse, monkeypatch
):
    topic = make_df(
        spark, TOPIC_MESSAGES, messages([payload("view"), "{"] * 70, partitions=2)
    )
    specs = validation.ACCEPTED_MESSAGES, validation.QUARANTINED_MESSAGES
    accepted, quarantine = map(warehouse.table, specs)
    monkeypatch.setattr(quarantine, "append", None)
    with pytest.raises(TypeError):
        validation.route_messages(
            topic.where("message_id % 3 = 0"), accepted, quarantine
        )
    validation.route_messages(topic, *map(warehouse.table, specs))
    stored = [
        row
        for spec in specs
        for row in collect_rows(warehouse.read(spec).select("message_id"))
    ]
    assert_same_rows(stored, topic.select("message_id"))


def test_identical_json_lines_are_read_as_distinct_ordered_messages(
    spark, tmp_path, warehouse
):
    lines = [payload("view")] * 3 + [
        payload("view", event_id="a", price=i) for i in range(9)
    ]
    publish_to_folder(
        make_df(spark, "payload string", zip(lines)).coalesce(1), f"{tmp_path}/topic"
    )
    unique = warehouse.table(UNIQUE_EVENTS)
    topic = json_lines_stream(spark, f"{tmp_path}/topic")
    event_dedup(topic, unique).catch_up(warehouse.checkpoint("job"))
    assert unique.read().select("message_id").distinct().count() == 4
    assert collect_rows(unique.read().orderBy("message_id").select("price")) == [
        (None,)
    ] * 3 + [(0.0,)]


def test_compaction_supports_date_ranges_and_is_idempotent(spark, warehouse):
    facts = warehouse.table(RAW_EVENTS)
    batch = make_df(
        spark,
        RAW_EVENTS,
        [make_event("view"), make_event("view", at(86_400)), make_event(None, None)],
    )
    facts.append(batch)
    facts.append(batch)
    compact(facts, Days(date(2024, 8, 1), date(2024, 8, 1)))
    assert facts.read().count() == 5
    for _ in range(2):
        compact(facts)
        assert_same_rows(facts.read(), batch.where("event_time is not null"))


def test_kafka_source_converts_records_and_tolerates_expired_offsets(spark):
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    records = [("ä".encode(), 3, 2**33, NOON), (None, 4, 2**33, NOON)]
    topic = from_kafka_records(make_df(spark, schema, records))
    assert dict(topic.dtypes) == TOPIC_MESSAGES.columns
    assert_same_rows(
        topic, [(2**53 + 3, 3, 2**33, NOON, "ä"), (2**53 + 4, 4, 2**33, NOON, None)]
    )
    options = kafka_options("broker.invalid:9092", messages_per_batch=5000)
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "earliest",
        "false",
    )
    assert options["maxOffsetsPerTrigger"] == "5000"
