"""Shared test helpers for building small inputs and comparing rows."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.model.features import CART_KEY
from shoptrail.plans.sql import load_sql
from shoptrail.schemas import RAW_EVENTS, TOPIC_MESSAGES, TableSpec

NOON = datetime(2024, 8, 1, 12)
UUID = "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "array<int>": "INTEGER[]",
    "array<double>": "DOUBLE[]",
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``, which falls on a Thursday."""
    return NOON + timedelta(seconds=seconds)


def arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str | TableSpec, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(getattr(schema, "ddl", schema), rows))


def make_event(
    kind: str | None, time: datetime | None = NOON, code: str | None = None, **overrides
) -> dict:
    """Build a fact row with derived columns computed from its time and category code."""
    levels = [*code.split("."), None] if code is not None else [None, None]
    return {
        **dict.fromkeys(RAW_EVENTS.columns),
        "event_type": kind,
        "event_time": time,
        "category_code": code,
        "category_level1": levels[0],
        "category_level2": levels[1],
        "event_weekday": time and time.isoweekday() % 7 + 1,
        **overrides,
    }


def payload(kind: str | None, time: datetime | None = NOON, **extra_fields) -> str:
    return json.dumps(
        {"event_type": kind, "event_time": time and str(time), **extra_fields}
    )


def messages(
    payloads: Sequence[str | None], first: int = 1, partitions: int = 1
) -> list[tuple]:
    """Build topic rows one second apart, assigned to partitions round-robin."""
    numbered = enumerate(payloads, start=first)
    return [(i, i % partitions, i // partitions, at(i), text) for i, text in numbered]


class Topic:
    """A fake topic backed by a directory, with one Parquet file per batch sent."""

    def __init__(self, folder: Path, spec: TableSpec = TOPIC_MESSAGES):
        self.path = folder / f"{spec.name}.parquet"
        self.path.mkdir(parents=True)
        self.files = 0
        self.sent = 0

    def send(self, *payloads: str | None) -> Path:
        return self.add(
            arrow_table(TOPIC_MESSAGES.ddl, messages(payloads, self.sent + 1))
        )

    def add(self, table: pa.Table) -> Path:
        self.files += 1
        self.sent += len(table)
        path = self.path / f"{self.files:04d}.parquet"
        pq.write_table(table, path)
        # The streaming file source reads files in order of modification time.
        os.utime(path, (self.files, self.files))
        return path


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps regardless of the system time zone."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in df.toArrow().columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def sql_relation(folder: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB, with the folder's Parquet tables as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        table = connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        )
        columns = [
            f"{name}::TIMESTAMP AS {name}" if "TIMESTAMP" in str(dtype) else name
            for name, dtype in zip(table.columns, table.types)
        ]
        table.select(", ".join(columns)).create_view(path.stem)
    return connection.sql(sql)


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return sql_relation(folder, sql).fetchall()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result."""
    expected = sql_relation(folder, sql)
    columns = [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert columns == list(zip(expected.columns, map(str, expected.types)))
    assert_same_rows(df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""
    left, right = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for actual_row, expected_row in zip(left, right):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_has_all_carts(scores: DataFrame, folder: str, where: str = "true") -> None:
    carts = sql_rows(
        folder, f"SELECT * FROM ({load_sql('cart_purchase_label')}) WHERE {where}"
    )
    assert_same_rows(scores.select(*CART_KEY, "label"), carts)


def pairwise_auc(rows: Sequence[Row]) -> float:
    """Compute ROC AUC from its definition, comparing every positive-negative pair of scores."""
    positives, negatives = (
        [row.probability for row in rows if row.label == label] for label in (1, 0)
    )
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first so that floating-point error rarely affects the order."""
    exact = [repr(None if isinstance(value, float | list) else value) for value in row]
    return exact, [
        (1, round(value, 6)) if isinstance(value, float) else (0, 0) for value in row
    ]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(one, tuple | list) and isinstance(other, tuple | list):
        return len(one) == len(other) and all(map(_is_close, one, other))
    return one == other
