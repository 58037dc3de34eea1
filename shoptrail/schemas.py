"""Schemas of the tables shared across jobs. No job infers a schema from files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout.

    ``keys`` are the columns that identify a row, compared with null-safe equality. A new row
    replaces the stored row with the same key, unless ``merged_by`` maps each non-key column to the
    aggregate that merges the two: ``sum``, ``min`` or ``max``. With ``has_primary_key``, the keys
    are non-nullable and are declared as the primary key in a database.

    ``dated_by`` is the column whose calendar date determines a row's partition. ``sorted_by`` sets
    the sort order within a partition's files, so that Parquet statistics allow data skipping.
    """

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()
    merged_by: Mapping[str, str] = field(default_factory=dict)
    dated_by: str | None = None
    sorted_by: tuple[str, ...] = ()
    has_primary_key: bool = False

    @property
    def ddl(self) -> str:
        return ddl(self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns from ``df`` in order, cast to their declared types."""
        cast_exprs = [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        ]
        return df.selectExpr(*cast_exprs)


def ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


# Source event fields, common to the shop's exports and topic messages.
EVENT_COLUMNS = {
    "event_time": "timestamp",
    "event_type": "string",
    "product_id": "bigint",
    "category_code": "string",
    "brand": "string",
    "price": "double",
    "user_id": "bigint",
    "user_session": "string",
}

RAW_EVENTS = TableSpec(
    "raw_events",
    {
        **EVENT_COLUMNS,
        "category_level1": "string",
        "category_level2": "string",
        "event_weekday": "int",
    },
    dated_by="event_time",
    sorted_by=("event_type", "event_time"),
)

TOPIC_MESSAGES = TableSpec(
    "topic_messages",
    {
        "message_id": "bigint",
        "topic_partition": "bigint",
        "topic_offset": "bigint",
        "arrived_at": "timestamp",
        "payload": "string",
    },
)

EXPORT_LINES = TableSpec(
    "export_lines",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
)

CART_SCORES = TableSpec(
    "cart_scores",
    {
        "score_id": "bigint",
        "scored_at": "timestamp",
        "user_session": "string",
        "price": "double",
        "probability": "double",
    },
)

SESSION_COUNTERS = TableSpec(
    "session_counters",
    {"user_session": "string", "activity_count": "bigint"},
    keys=("user_session",),
    merged_by={"activity_count": "sum"},
)

CATEGORY_COUNTERS = TableSpec(
    "category_counters",
    {"category_code": "string", "event_count": "bigint"},
    keys=("category_code",),
    merged_by={"event_count": "sum"},
)

MINUTE_TOTALS = TableSpec(
    "stored_minute_totals",
    {"minute_start": "timestamp", "total_sales": "double"},
    keys=("minute_start",),
)

CART_COUNTS = TableSpec(
    "stored_cart_counts",
    {"user_id": "bigint", "cart_count": "bigint"},
    keys=("user_id",),
    merged_by={"cart_count": "sum"},
)

PREDICTIONS = TableSpec(
    "stored_predictions",
    {
        "user_session": "string",
        "probability": "double",
        "prediction": "int",
        "scored_at": "timestamp",
    },
    keys=("user_session",),
)

SCORE_LOG = TableSpec(
    "stored_score_log",
    {
        "entry_id": "bigint",
        "ts": "bigint",
        "probability": "double",
        "prediction": "int",
        "price": "double",
    },
)

MODEL_FEATURES = TableSpec(
    "model_features",
    {
        "feature_name": "string",
        "feature_no": "bigint",
        "scale_mean": "double",
        "scale_std": "double",
    },
)

TREE_NODE = {
    "feature_name": "string",
    "threshold": "double",
    "missing_left": "boolean",
    "left_node": "int",
    "right_node": "int",
    "leaf_value": "double",
}

MODEL_TREES = TableSpec(
    "model_trees", {"tree_id": "bigint", "nodes": f"array<struct<{ddl(TREE_NODE)}>>"}
)
