"""The topic's wire format, one JSON object per event. Shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    date_format,
    dayofweek,
    explode_outer,
    format_string,
    from_json,
    get,
    lit,
    nanvl,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    to_json,
    when,
)

from shoptrail.functions.events import category_levels, is_event_type
from shoptrail.functions.parsing import TIME_FORMAT, parse_typed_fields
from shoptrail.schemas import EVENT_COLUMNS, ddl

WIRE_FIELDS = ("event_id", *EVENT_COLUMNS)
NUMBER_FIELDS = ("product_id", "price", "user_id")

ARRIVAL_ORDER = ("arrived_at", "message_id")

# Spark formats doubles in this range without scientific notation.
_PLAIN_NOTATION_RANGE = (0.001, 9_999_999)

# Numbers that may not round-trip through a double: very large, very small, long or with an exponent.
_LOSSY_NUMBER_PATTERN = r":\s*+-?(?:\d{8,}+\.|0\.000|[\d.]{17}|[\d.]++[eE])"

# Captures the text before the next float, then the float without trailing zeros or with its exponent.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)'
    r"(?:(-?\d++\.\d+?)0*+(?![\deE])|([-+.\deE]++))"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode(events: DataFrame) -> DataFrame:
    """Serialize events into a JSON ``payload`` column. Requires an ``event_id`` column.

    Null fields are included, and prices are never written in scientific notation.
    """
    field_exprs = {name: col(name) for name in WIRE_FIELDS}
    field_exprs["event_time"] = date_format("event_time", TIME_FORMAT)
    field_exprs["price"] = nanvl("price", lit(None))
    event = struct(*[expr.alias(name) for name, expr in field_exprs.items()])
    serialized = events.withColumn(
        "payload", to_json(event, {"ignoreNullFields": "false"})
    )

    price, key = col("price"), lit('"price":')
    reformatted = replace(
        "payload", concat(key, price), concat(key, _format_plain_decimal(price))
    )
    has_exponent = ~F.abs(price).between(*_PLAIN_NOTATION_RANGE)
    return serialized.withColumn(
        "payload", coalesce(when(has_exponent, reformatted), "payload")
    )


def extract_event_id() -> Column:
    """Extract the event UUID without parsing the JSON. Relies on ``encode`` writing it first."""
    return regexp_extract("payload", r'\A\{"event_id":"([^"]*)', 1).alias("event_id")


def decode(messages: DataFrame, fields: Sequence[str] = WIRE_FIELDS) -> DataFrame:
    """Add the wire fields as strings, and ``is_object``: whether the payload is one JSON object.

    Spark's JSON parser reads non-integer numbers as doubles. The few payloads where this could
    alter a value are reparsed with those numbers quoted, which preserves the original digits.
    """
    quoted_payload = regexp_replace("payload", _NEXT_FLOAT_PATTERN, '$1"$2$3"')
    lossless_event = when(
        col("payload").rlike(_LOSSY_NUMBER_PATTERN),
        get(_values(quoted_payload, fields), 0),
    )
    parsed = messages.withColumns(
        {"_values": _values(col("payload"), fields), "_exact": lossless_event}
    )
    event_array = when(array_size("_values") == 2, F.slice("_values", 1, 1))
    # The generator blocks predicate pushdown, so downstream filters don't reparse the payload.
    exploded = parsed.select(
        *messages.columns, "_exact", explode_outer(event_array).alias("_event")
    )
    is_object = col("_event").isNotNull().alias("is_object")
    return exploded.select(
        *messages.columns, is_object, *map(_raw_field_value, dict.fromkeys(fields))
    )


def _raw_field_value(field: str) -> Column:
    """Prefer the field's reparsed value, except for objects and arrays, which quoting can alter."""
    is_scalar = f"left(_event.{field}, 1) NOT IN ('{{', '[')"
    sql_expr = f"IF(_exact IS NOT NULL AND {is_scalar}, _exact.{field}, _event.{field})"
    return F.expr(sql_expr).alias(field)


def _values(payload: Column, fields: Sequence[str]) -> Column:
    """Parse ``[<payload>,null]``, which has two elements only if the payload is one JSON value.

    Without the wrapper, Spark's parser would stop after the first value and ignore trailing content.
    """
    schema = f"array<struct<{ddl(dict.fromkeys(fields, 'string'))}>>"
    return from_json(
        concat(lit("["), payload, lit(",null]")), schema, _STRICT_JSON_OPTIONS
    )


def _format_plain_decimal(number: Column) -> Column:
    # 340 decimal places are enough to format any double.
    return regexp_replace(format_string("%.340f", number), r"(?<=\d)0+\z", "")


def to_events(decoded: DataFrame) -> DataFrame:
    """Cast the decoded wire fields to their types and add the derived fact columns."""
    fields = decoded.columns
    typed_cols = {
        name: expr for name, expr in parse_typed_fields().items() if name in fields
    }
    derived_cols = category_levels() if "category_code" in fields else {}
    if "event_time" in fields:
        derived_cols["event_weekday"] = dayofweek("event_time")
    return decoded.withColumns(typed_cols).withColumns(derived_cols)


def may_contain_event_types(*event_types: str) -> Column:
    """Build a cheap prefilter with no false negatives, matching a type name or a Unicode escape."""
    predicate = col("payload").contains("\\u00")
    for event_type in event_types:
        predicate |= col("payload").contains(f'"{event_type}"')
    return predicate


def parse_events(
    messages: DataFrame, *event_types: str, fields: Sequence[str] = WIRE_FIELDS
) -> DataFrame:
    """Replace each payload with ``event_id`` and the fact columns. Invalid values become null.

    Parsing dominates streaming cost, so request only what is needed. ``event_types`` restricts the
    result to those types and filters out most other messages before parsing. ``fields`` restricts
    which fields are parsed.
    """
    if event_types:
        candidates = messages.where(may_contain_event_types(*event_types))
        return parse_events(candidates, fields=[*fields, "event_type"]).where(
            is_event_type(*event_types)
        )
    return to_events(decode(messages, fields)).drop("payload", "is_object")
