"""Parquet tables with atomic, idempotent writes.

Spark's ``overwrite`` deletes the old files before the new ones exist, and its ``append`` duplicates
a replayed micro-batch. To avoid both, each write goes to a new directory and is committed by
publishing a small version file that lists the table's directories::

    <root>/<name>/_versions/0000000002.json
    <root>/<name>/part=0000000001-<random>/[event_date=2025-01-03/]*.parquet
    <root>/<name>/part=0000000002-<random>/...

A plain ``<root>/<name>.parquet`` is read as version 0 of its table and is never modified.
"""

from __future__ import annotations

import json
import time
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, pmod, row_number, to_date

from shoptrail.files import HadoopFileSystem, ManagedDirectory
from shoptrail.operators.joins import semi_join, anti_join
from shoptrail.period import Days
from shoptrail.schemas import TableSpec, ddl

READER_GRACE_SECONDS = 6 * 3600

# Appends are heavily skewed toward one date, so salt each date across up to this many tasks.
APPEND_LANES = 8


class BatchId(NamedTuple):
    """Identifies a writer's batch. A table applies each at most once; numbers must increase."""

    writer: str
    batch: int = 0


class TableNotFound(FileNotFoundError):
    """The table does not exist."""


class WriteConflict(RuntimeError):
    """Another job wrote to the table concurrently. This is a safety check, not a lock."""


@dataclass(frozen=True)
class _Version:
    number: int = 0
    origin: str | None = None
    folders: Sequence[str] = ()
    deliveries: Mapping[str, int] = field(default_factory=dict)
    spec: Mapping[str, object] | None = None

    @property
    def parts(self) -> set[str]:
        """The ``part=`` directories referenced by this version, one per write."""
        return {folder.partition("/")[0] for folder in self.folders}

    def has(self, batch_id: BatchId | None) -> bool:
        return (
            batch_id is not None
            and self.deliveries.get(batch_id.writer, -1) >= batch_id.batch
        )

    def on(self, days: Days | None) -> _Version:
        """Return this version pruned to the date partitions within ``days``."""
        if days is None:
            return self
        first, last = (f"event_date={day.isoformat()}" for day in days)
        folders = [
            name for name in self.folders if first <= name.partition("/")[2] <= last
        ]
        return replace(self, folders=folders)

    def after(
        self, added: list[str], batch_id: BatchId | None, replaced: _Version
    ) -> _Version:
        """Return the next version, with the ``added`` folders in place of the ``replaced`` data."""
        removed = set(replaced.folders)
        return _Version(
            self.number + 1,
            None if replaced.origin else self.origin,
            [folder for folder in self.folders if folder not in removed] + added,
            {**self.deliveries, **dict([batch_id] if batch_id else [])},
        )


class Table:
    """A versioned table under ``root`` that supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self.plain_path = f"{self.path}.parquet"
        self._files = HadoopFileSystem(spark, root)
        self._seen = _Version()
        self._written: list[ManagedDirectory] = []
        self._superseded: deque[tuple[float, ManagedDirectory]] = deque()

    @classmethod
    def find(cls, spark: SparkSession, root: str, name: str) -> Table | None:
        """Load a table by name using its stored spec or schema, or return None if it is missing."""
        version = cls(spark, root, TableSpec(name, {}))._current()
        if version.spec:
            return cls(spark, root, TableSpec(**version.spec))
        if version.origin:
            columns = dict(spark.read.parquet(version.origin).dtypes)
            dtypes = {
                column: dtype.removesuffix("_ntz") for column, dtype in columns.items()
            }
            return cls(spark, root, TableSpec(name, dtypes))
        return None

    def exists(self) -> bool:
        return self._current() != _Version()

    def writers(self) -> list[str]:
        """Return the writers that have committed a batch to the table."""
        return list(self._current().deliveries)

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the current snapshot; later writes don't affect the returned DataFrame."""
        version = self._existing()
        return self._merged(self._rows(version, days), version)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist."""
        return self.read() if self.exists() else self._rows(_Version())

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose key is in ``keys_df``, shuffling only the matching rows."""
        version = self._existing()
        return self._merged(
            semi_join(self._rows(version), keys_df, self.spec.keys), version
        )

    def unused_paths(self) -> list[str]:
        """List old version files (oldest first) and superseded, orphaned or incomplete directories.

        Nothing is deleted, since only the operator knows when no reader or writer needs them.
        """
        version = self._current()
        old_paths = [
            self._version_path(n) for n in self._version_numbers() if n < version.number
        ]
        parts = {
            name for name in self._files.names(self.path) if name.startswith("part=")
        }
        return old_paths + [
            f"{self.path}/{name}" for name in sorted(parts - version.parts)
        ]

    def create(self) -> Table:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            self._publish(_Version(1))
        return self

    def create_from(self, source: Table) -> Table:
        """Create the table as a copy of ``source`` if it doesn't exist.

        A plain Parquet source is referenced instead of copied, since data files are immutable.
        """
        if not self.exists():
            version = source._existing()
            if version.folders:
                self.replace(source.read())
            else:
                self._publish(_Version(1, version.origin))
        return self

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append rows to a table without keys."""
        if self.spec.keys:
            raise ValueError(f"{self.spec.name} has keys: upsert its rows.")
        self._write(df, batch_id)

    def upsert(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Insert or replace rows by key. ``df`` must have at most one row per key."""
        if self.spec.merged_by:
            raise ValueError(
                f"{self.spec.name} combines the rows of a key: merge them."
            )
        self._write_changes(df, batch_id)

    def merge(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Insert rows, or aggregate them with existing rows according to ``spec.merged_by``.

        ``df`` must have at most one row per key.
        """
        if not self.spec.merged_by:
            raise ValueError(
                f"{self.spec.name} doesn't declare how its rows are merged."
            )
        self._write_changes(df, batch_id)

    def replace(
        self, df: DataFrame, batch_id: BatchId | None = None, days: Days | None = None
    ) -> None:
        """Overwrite the table, or only the date partitions within ``days``, with ``df``."""
        self._replace(self._current(), df, batch_id, days)

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], days: Days | None = None
    ) -> None:
        """Rewrite the stored rows with ``transform`` applied, compacting earlier writes."""
        version = self._existing()
        existing_df = self._merged(self._rows(version, days), version)
        self._replace(version, transform(existing_df), None, days)

    def _write_changes(self, df: DataFrame, batch_id: BatchId | None) -> None:
        """Write the rows as a merge-on-read delta, without reading the table.

        Write cost is independent of table size. ``rewrite`` compacts deltas to speed up reads.
        """
        if not self.spec.keys:
            raise ValueError(f"{self.spec.name} has no keys: append its rows.")
        self._write(df, batch_id)

    def _replace(
        self,
        version: _Version,
        df: DataFrame,
        batch_id: BatchId | None,
        days: Days | None,
    ) -> None:
        if days is not None and version.origin:
            raise ValueError(
                f"{self.spec.name} isn't laid out by day yet: rewrite it whole first."
            )
        self._write(self._only(df, days), batch_id, replaced=version.on(days))

    def _only(self, df: DataFrame, days: Days | None) -> DataFrame:
        if days is None:
            return df
        if not self.spec.dated_by:
            raise ValueError(f"{self.spec.name} isn't a table of days.")
        return df.where(to_date(self.spec.dated_by).between(*days))

    def _current(self) -> _Version:
        """Return the latest version, listing files only if the cached one is missing or stale."""
        cached_path, next_path = (
            self._version_path(self._seen.number + step) for step in (0, 1)
        )
        if (
            self._seen.number
            and not self._files.exists(next_path)
            and self._files.exists(cached_path)
        ):
            return self._seen
        if numbers := self._version_numbers():
            text = self._files.read_text(self._version_path(max(numbers)))
            self._seen = _Version(**json.loads(text))
        elif self._files.exists(self.plain_path):
            self._seen = _Version(origin=self._files.absolute(self.plain_path))
        return self._seen

    def _version_numbers(self) -> list[int]:
        names = self._files.names(f"{self.path}/_versions")
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _version_path(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _existing(self) -> _Version:
        version = self._current()
        if version == _Version():
            raise TableNotFound(
                f"There is no table at {self.path} or {self.plain_path}."
            )
        return version

    def _rows(self, version: _Version, days: Days | None = None) -> DataFrame:
        """Read the stored rows, excluding those superseded by an upsert."""
        columns = list(self.spec.columns)
        keys = () if self.spec.merged_by else self.spec.keys
        delta_dirs = list(version.on(days).folders)
        if version.origin:
            base_df = self.spark.read.schema(self.spec.ddl).parquet(version.origin)
            base_df = self._only(base_df, days)
        elif delta_dirs:
            base_dirs, delta_dirs = (
                (delta_dirs[:1], delta_dirs[1:]) if keys else (delta_dirs, [])
            )
            base_df = self._scan(base_dirs).select(*columns)
        else:
            nulls = [
                f"CAST(NULL AS {dtype}) AS {col}"
                for col, dtype in self.spec.columns.items()
            ]
            base_df = self.spark.range(0).limit(0).selectExpr(*nulls)
        if not delta_dirs:
            return base_df
        delta_df = self._scan(delta_dirs)
        if keys:
            base_df = anti_join(base_df, delta_df, keys)
        if keys and len(delta_dirs) > 1:
            recency_rank = row_number().over(
                Window.partitionBy(*keys).orderBy(desc("part"))
            )
            delta_df = delta_df.withColumn("_age", recency_rank).where(
                F.col("_age") == 1
            )
        return base_df.unionByName(delta_df.select(*columns))

    def _merged(self, df: DataFrame, version: _Version) -> DataFrame:
        """Aggregate rows by key using ``spec.merged_by`` if ``version`` spans multiple writes."""
        if not self.spec.merged_by or len(version.parts) + bool(version.origin) <= 1:
            return df
        aggs = [
            expr(f"{func}({name}) AS {name}")
            for name, func in self.spec.merged_by.items()
        ]
        return df.groupBy(*self.spec.keys).agg(*aggs).select(*self.spec.columns)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(ddl({**self.spec.columns, "part": "string"}))
        paths = [f"{self.path}/{folder}" for folder in folders]
        return reader.option("basePath", self.path).parquet(*paths)

    def _write(
        self, df: DataFrame, batch_id: BatchId | None, replaced: _Version | None = None
    ) -> None:
        version = self._current()
        if version.has(batch_id):
            return
        if replaced and replaced.number != version.number:
            raise WriteConflict(f"Another job wrote {self.path} since it was read.")
        part = self._files.reserve(self.path, f"part={version.number + 1:010d}-")
        n_salts = APPEND_LANES if replaced is None else 1
        try:
            version = version.after(
                self._save(df, part, n_salts), batch_id, replaced or _Version()
            )
        except Exception:
            part.discard()
            raise
        try:
            self._publish(version)
        except WriteConflict:
            part.discard()
            raise
        self._written.append(part)
        self._retire(version)

    def _save(self, df: DataFrame, part: ManagedDirectory, n_salts: int) -> list[str]:
        """Conform ``df`` to the table schema, write it and return the output directories."""
        df = self.spec.conform(df)
        if not self.spec.dated_by:
            df.write.parquet(part.path)
            return [part.name]
        # Rebalancing coalesces a small date into one file and splits a skewed one across tasks.
        (
            df.withColumn("event_date", to_date(self.spec.dated_by))
            .withColumn("_lane", pmod(F.hash(self.spec.dated_by), n_salts))
            .hint("rebalance", "event_date", "_lane")
            .drop("_lane")
            .sortWithinPartitions("event_date", *self.spec.sorted_by)
            .write.partitionBy("event_date")
            .parquet(part.path)
        )
        names = self._files.names(part.path)
        return [
            f"{part.name}/{name}" for name in names if name.startswith("event_date=")
        ]

    def _publish(self, version: _Version) -> None:
        path = self._version_path(version.number)
        version = replace(version, spec=asdict(self.spec))
        try:
            self._files.publish_text(path, json.dumps(asdict(version)))
        except FileExistsError as error:
            raise WriteConflict(f"Another job published {path} first.") from error
        self._seen = version

    def _retire(self, version: _Version) -> None:
        """Delete superseded parts written by this instance after the reader grace period."""
        active, now = version.parts, time.monotonic()
        self._superseded.extend(
            (now, part) for part in self._written if part.name not in active
        )
        self._written = [part for part in self._written if part.name in active]
        while self._superseded and now - self._superseded[0][0] >= READER_GRACE_SECONDS:
            self._superseded.popleft()[1].discard()
