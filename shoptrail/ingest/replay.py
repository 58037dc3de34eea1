"""Replay of historical exports as recent traffic.

Two months of exports populate six months of a dashboard: three row ranges of each file are shifted
to three different recent periods, always by whole weeks to preserve day-of-week patterns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    inline,
    lit,
    make_dt_interval,
    struct,
)

from shoptrail.functions.draws import name_based_uuid, uniform_draw
from shoptrail.ingest.exports import parse_lines
from shoptrail.ingest.messages import encode
from shoptrail.schemas import TableSpec
from shoptrail.sources.exports import ExportReader, steady_splits
from shoptrail.warehouse import Warehouse

REPLAYED_MESSAGES = TableSpec(
    "replayed_messages",
    {
        "file_name": "string",
        "line_no": "bigint",
        "window_no": "int",
        "event_time": "timestamp",
        "event_id": "string",
        "payload": "string",
    },
)


class RowWindow(NamedTuple):
    """A range of ``length`` units after the first ``skip``, replayed ``offset_days`` from the run date."""

    skip: int
    length: int
    offset_days: int


# The second and third windows overlap by one unit.
DEFAULT_WINDOWS = (RowWindow(0, 1, -112), RowWindow(1, 2, -56), RowWindow(2, 3, 0))


@dataclass(frozen=True)
class ReplayConfig:
    """Sampling and time-shift settings for a replay.

    A unit is ``unit_rows`` lines; by default it is sized per file so that the windows cover the
    whole file. ``exports_end`` is the source date that is shifted to the week of ``run_date``.
    """

    run_date: date
    windows: Sequence[RowWindow] = DEFAULT_WINDOWS
    fraction: float = 0.1
    unit_rows: int | None = None
    exports_end: date = date(2019, 11, 30)
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1:
            raise ValueError(
                f"The fraction must be above 0 and at most 1, not {self.fraction}."
            )
        if not self.windows:
            raise ValueError("A replay needs at least one window.")

    def shift_days(self, window: RowWindow) -> int:
        whole_weeks = (self.run_date - self.exports_end).days // 7
        return 7 * whole_weeks + window.offset_days


def assign_windows(numbered_lines: DataFrame, config: ReplayConfig) -> DataFrame:
    """Return one row per line and matching window, adding ``window_no`` and ``shift_days``."""
    num_units = max(window.skip + window.length for window in config.windows)
    unit_size = (
        lit(config.unit_rows)
        if config.unit_rows
        else ceil(col("file_lines") / num_units)
    )
    unit_no = ceil(col("line_no") / unit_size)
    window_structs = [
        struct(
            lit(window_no).alias("window_no"),
            lit(config.shift_days(window)).alias("shift_days"),
            unit_no.between(window.skip + 1, window.skip + window.length).alias(
                "_holds"
            ),
        )
        for window_no, window in enumerate(config.windows, start=1)
    ]
    return (
        numbered_lines.select("*", inline(array(*window_structs)))
        .where("_holds")
        .drop("_holds")
    )


def shifted_time() -> Column:
    """Return ``event_time`` shifted by the window's ``shift_days``."""
    return col("event_time") + make_dt_interval("shift_days")


def replay_messages(numbered_lines: DataFrame, config: ReplayConfig) -> DataFrame:
    """Build replay messages from a sample of the numbered lines.

    Lines are sampled before parsing. Sampling and event IDs are determined by the line, window and
    run date, so a rerun produces identical messages that consumers can deduplicate.
    """
    key_cols = [
        "file_name",
        "line_no",
        "window_no",
        lit(config.run_date).alias("run_date"),
    ]
    windowed_lines = assign_windows(numbered_lines, config)
    sampled_lines = windowed_lines.where(
        uniform_draw(config.seed, *key_cols) < config.fraction
    )
    events = (
        parse_lines(sampled_lines)
        .where(col("event_time").isNotNull())
        .withColumns(
            {"event_time": shifted_time(), "event_id": name_based_uuid(*key_cols)}
        )
    )
    return encode(events)


def replay_exports(
    paths: Sequence[str],
    config: ReplayConfig,
    publish: Callable[[DataFrame], object],
    warehouse: Warehouse,
) -> DataFrame:
    """Replay CSV exports through ``publish`` and return the messages as saved in ``warehouse``."""
    with steady_splits(warehouse.spark):
        messages = replay_messages(
            ExportReader(warehouse.spark, paths).numbered_lines(), config
        )
        saved_messages = warehouse.publish(REPLAYED_MESSAGES, messages)
    publish(saved_messages)
    return saved_messages
