"""Strict parsers for timestamps and numbers in exports and messages. Invalid input becomes null.

A plain cast is too lenient: it accepts ``2025-01-03`` as midnight, `` 7`` as an ID and ``NaN`` as
a price. Values are therefore validated against the documented format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, substring, when

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_timestamp(text: Column, suffix: str = "") -> Column:
    """Parse a valid timestamp in ``TIME_FORMAT`` followed by exactly ``suffix``."""
    timestamp_text = substring(text, 1, len(TIME_FORMAT))
    return when(
        _is_full_match(text, _TIME_PATTERN + suffix),
        timestamp_text.try_cast("timestamp"),
    )


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer."""
    return when(_is_full_match(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and decimal point as a double."""
    return when(_is_full_match(text, _DECIMAL_PATTERN), text.try_cast("double"))


def parse_typed_fields(time_suffix: str = "") -> dict[str, Column]:
    """Return ``withColumns`` expressions that parse the four non-string event fields."""
    return {
        "event_time": parse_timestamp(col("event_time"), time_suffix),
        "product_id": parse_integer(col("product_id")),
        "price": parse_decimal(col("price")),
        "user_id": parse_integer(col("user_id")),
    }
