"""Time ranges. Naive datetimes are treated as UTC, regardless of the system time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def to_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a UTC timestamp literal."""
    return lit(to_utc(timestamp))


class Days(NamedTuple):
    """An inclusive range of calendar dates."""

    first: date
    last: date


@dataclass(frozen=True)
class Period:
    """An inclusive time range from ``start`` to ``end``."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if to_utc(self.end) < to_utc(self.start):
            raise ValueError(
                f"The period ends ({self.end}) before it starts ({self.start})."
            )

    @property
    def days(self) -> Days:
        """The UTC dates that the period overlaps."""
        return Days(to_utc(self.start).date(), to_utc(self.end).date())

    def holds(self, column: str) -> Column:
        """Return a condition that ``column`` is within the period. Nulls never match."""
        return col(column).between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        )
