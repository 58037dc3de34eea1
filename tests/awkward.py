"""A small synthetic test dataset in which nearly every row is an edge case."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from shoptrail import schemas
from shoptrail.model.encoding import NUMERIC_FEATURES
from shoptrail.sources.exports import EXPORT_FIELDS
from tests.support import Topic, arrow_table, at, make_event

EVENT_TYPES = (
    ["view"] * 3 + ["cart"] * 5 + ["purchase"] * 2 + ["CART", "cart ", "", None]
)
SESSIONS = ["robot"] * 20 + [
    None,
    None,
    "",
    "ROBOT",
    *[f"s{number}" for number in range(40)],
]
USERS = [7, 7, 7, 8, 9, 2**40, None]
BRANDS = ["", "a", "A", " a", "ä", "ゾ", "😀", "ｚ", 'x, "y" \\', "b" * 4000, None]
CODES = [
    *["electronics.sound"] * 4,
    *[
        "electronics",
        "Electronics.sound",
        "electronics..x",
        ".sound",
        "",
        "küche.herd.gas",
    ],
    *["😀.a", "ｚ.b", "a.b.c.d.e", "garden. ", "free.gift", None, None],
]
PRICES = [
    -3.25,
    0.0,
    0.0005,
    49.99,
    50.0,
    150.0,
    150.5,
    500.0,
    1000.0,
    1000.5,
    12345678.5,
    None,
]
PROBABILITIES = [
    0.0,
    0.05,
    0.1,
    0.15,
    0.3,
    0.35,
    0.39999,
    0.4,
    0.55,
    0.7,
    0.8999999999999999,
    1.0,
]
TIMES = [
    *[datetime(2024, 7, 1) + timedelta(seconds=offset) for offset in (-1, 0)],
    *[datetime(2025, 1, 1) + timedelta(seconds=offset) for offset in (0, 1)],
    *[at(seconds) for seconds in (0, 0, 1, 59, 60, 300, 301, 3600, 43199, 43200)],
    *[at(86_400 * days + 3600 * days) for days in range(2, 120, 13)],
    datetime(1970, 1, 1),
    None,
]
EVENT_IDS = [None, "", *"abcABC", *map(str, range(200))]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "17",
    "[{}]",
    "{}",
    '{"event_type": "cart"',
    '{"price": 1} x',
]
UNPARSEABLE_VALUES = {
    "event_time": ["", "2024-08-01", "2024-02-30 10:00:00", "2024-08-01T12:00:00"],
    "product_id": ["", "sku-1", " 7", "1.0", str(2**63)],
    "price": ["", "12,50", "NaN", "1e3", "1.5E7", "5d"],
    "user_id": ["guest", "7\t"],
}
ONE_HOT_FEATURES = [
    "category_level1_electronics",
    "category_level1_küche",
    "category_level2_sound",
]


def write_edge_case_tables(folder: Path) -> str:
    for spec, table in _tables():
        pq.write_table(table, folder / f"{spec.name}.parquet")
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    """Write a dataset in which all tables except the model tables are empty."""
    for spec, table in _tables():
        output_table = table if spec.name.startswith("model_") else table.slice(0, 0)
        pq.write_table(output_table, folder / f"{spec.name}.parquet")
    return str(folder)


def write_batched_tables(folder: Path) -> str:
    """Write the edge-case dataset with events, messages and scores split into three files each.

    The message files are in arrival order, but the rows within each file are reversed.
    """
    sort_keys = {
        "raw_events": ["brand"],
        "topic_messages": ["arrived_at", "message_id"],
        "cart_scores": ["price"],
    }
    for spec, table in _tables():
        if spec.name not in sort_keys:
            pq.write_table(table, folder / f"{spec.name}.parquet")
            continue
        sorted_table = table.sort_by(
            [(name, "ascending") for name in sort_keys[spec.name]]
        )
        topic = Topic(folder, spec)
        rows_per_file = len(table) // 3 + 1
        for start in range(0, len(table), rows_per_file):
            topic.add(sorted_table.slice(start, rows_per_file)[::-1])
    return str(folder)


def _tables() -> Iterator[tuple[schemas.TableSpec, pa.Table]]:
    rng = Random(1)
    events = [_event(rng) for _ in range(400)]
    sessions = sorted({name for name in SESSIONS if name is not None})
    score_values = (TIMES[:-1], SESSIONS, PRICES, PROBABILITIES)
    future_time = datetime(2030, 1, 1)
    tables = [
        (schemas.RAW_EVENTS, events + events[:40] + [make_event(None, None)] * 3),
        (schemas.TOPIC_MESSAGES, _make_messages(rng)),
        (schemas.EXPORT_LINES, _make_export_lines(rng)),
        (
            schemas.CART_SCORES,
            [(i, *map(rng.choice, score_values)) for i in range(150)],
        ),
        (
            schemas.SESSION_COUNTERS,
            [(name, len(name)) for name in [*sessions[::2], "gone"]],
        ),
        (
            schemas.CATEGORY_COUNTERS,
            [("electronics.sound", 9), ("", 2), ("retired", 1)],
        ),
        (
            schemas.MINUTE_TOTALS,
            [(at(0), 5.0), (at(60), None), (at(-600), 1.0), (at(-660), None)],
        ),
        (schemas.CART_COUNTS, [(7, 100), (11, 3)]),
        (
            schemas.PREDICTIONS,
            [(name, 0.9, 1, future_time) for name in ("s1", "", "gone")],
        ),
        (schemas.SCORE_LOG, [(3 * i, i // 2, i / 1e4, 0, None) for i in range(9_950)]),
    ]
    for spec, rows in [*tables, *_make_model_tables(rng)]:
        rng.shuffle(rows)
        yield spec, arrow_table(spec.ddl, rows)


def random_tree(rng: Random, feature_names: list[str], num_leaves: int) -> list[dict]:
    """Build a decision tree by splitting random leaves until it has ``num_leaves`` leaves."""
    empty_node = dict.fromkeys(schemas.TREE_NODE)
    nodes, leaf_ids = [None], [0]
    while len(leaf_ids) < num_leaves:
        children = [len(nodes), len(nodes) + 1]
        rng.shuffle(children)
        split = rng.choice(feature_names), rng.choice(
            [-0.513, 0.0, 0.5, 1.013, 5.0, 12.0]
        )
        values = [*split, rng.random() < 0.5, *children, None]
        nodes[leaf_ids.pop(rng.randrange(len(leaf_ids)))] = dict(
            zip(empty_node, values)
        )
        nodes += [None, None]
        leaf_ids += children
    return [
        node or {**empty_node, "leaf_value": rng.uniform(-0.25, 0.25)} for node in nodes
    ]


def _event(rng: Random) -> dict:
    category_code = rng.choice(CODES)
    return make_event(
        rng.choice(EVENT_TYPES),
        rng.choice(TIMES),
        category_code,
        product_id=rng.choice([1, 2, 2**62, None]),
        brand=rng.choice(BRANDS),
        price=rng.choice([0.0, None] if category_code == "free.gift" else PRICES),
        user_id=rng.choice(USERS),
        user_session=rng.choice(SESSIONS),
    )


def _random_text_fields(rng: Random, time_suffix: str = "") -> dict:
    """Return a random event's fields as strings, occasionally injecting unparseable values."""
    row = _event(rng)
    fields = {
        name: None if row[name] is None else str(row[name])
        for name in schemas.EVENT_COLUMNS
    }
    fields["event_time"] = fields["event_time"] and fields["event_time"] + time_suffix
    malformed = {
        name: rng.choice(values)
        for name, values in UNPARSEABLE_VALUES.items()
        if rng.random() < 0.1
    }
    return fields | malformed


def _make_messages(rng: Random) -> list[tuple]:
    payloads = list(MALFORMED_PAYLOADS)
    for _ in range(300):
        fields = {**_random_text_fields(rng), "event_id": rng.choice(EVENT_IDS)}
        fields.pop(rng.choice([*fields, *range(20)]), None)
        extra_fields = {"client": {"price": 1}, "Price": 2}
        payload = json.dumps(extra_fields | fields, ensure_ascii=rng.random() < 0.5)
        if rng.random() < 0.7:
            for number in [*PRICES, *USERS]:
                payload = payload.replace(f'e": "{number}"', f'e": {number}').replace(
                    f'r_id": "{number}"', f'r_id": {number}'
                )
        payloads.append(
            payload.replace('"cart"', '"c\\u0061rt"') if rng.random() < 0.1 else payload
        )
    payloads += payloads[:30]
    rng.shuffle(payloads)
    # Message IDs decrease over time but increase within each second, and offsets have large gaps.
    return [
        (
            10_000 - 10 * (i // 3) + i % 3,
            rng.choice([0, 0, 5]),
            1000 * i,
            at(i // 3),
            payload,
        )
        for i, payload in enumerate(payloads)
    ]


def _make_export_lines(rng: Random) -> list[tuple]:
    lines = []
    files = [("october 1%.csv", 203, 1), ("növember=[2].csv", 55, 700), ("x", 0, 1)]
    for file_name, row_count, step in files:
        lines.append((file_name, 0, ",".join(EXPORT_FIELDS)))
        for row_number in range(1, row_count + 1):
            fields = _random_text_fields(rng, " UTC")
            values = [fields.get(field) for field in EXPORT_FIELDS] + ["extra"]
            buffer = io.StringIO()
            field_count = rng.choice([0, 3, 10, *[9] * 20])
            csv.writer(buffer, lineterminator="").writerow(values[:field_count])
            lines.append((file_name, row_number * step, buffer.getvalue()))
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _make_model_tables(rng: Random) -> list[tuple]:
    names = [
        *NUMERIC_FEATURES,
        *ONE_HOT_FEATURES,
        "category_level2_",
        "category_level1_retired",
    ]
    scalers = {
        "price": (100.0, 300.0),
        "user_activity_count": (3.0, 0.0),
        "category_popularity": (2.0, None),
    }
    features = [
        (name, 2 * i, *scalers.get(name, (None, None))) for i, name in enumerate(names)
    ]
    trees = [(3 * i, random_tree(rng, names, rng.randint(1, 31))) for i in range(70)]
    return [(schemas.MODEL_FEATURES, features), (schemas.MODEL_TREES, trees)]
