"""Directory-based table warehouse that every job reads from and writes to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shoptrail.files import HadoopFileSystem
from shoptrail.period import Period
from shoptrail.schemas import RAW_EVENTS, TableSpec
from shoptrail.session import configure, new_temp_path
from shoptrail.sinks.tables import Table
from shoptrail.sources.streams import parquet_stream


class Warehouse:
    """Tables stored under ``root``, which defaults to a new temp directory on shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = configure(spark)
        self.root = (
            new_temp_path(spark, "tables") if root is None else str(root).rstrip("/")
        )

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.root, spec)

    def tables(self) -> list[Table]:
        """List all tables in the warehouse."""
        entries = HadoopFileSystem(self.spark, self.root).names(self.root)
        names = sorted({entry.removesuffix(".parquet") for entry in entries})
        return [
            table
            for name in names
            if (table := Table.find(self.spark, self.root, name))
        ]

    def sql(self, statement: str) -> DataFrame:
        """Register each table as a temporary view of the same name and run a SQL statement."""
        for table in self.tables():
            table.read().createOrReplaceTempView(f"`{table.spec.name}`")
        return self.spark.sql(statement)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def events(self, period: Period | None = None) -> DataFrame:
        """Read the fact table, optionally filtered to ``period`` with date partition pruning."""
        if period is None:
            return self.read(RAW_EVENTS)
        return (
            self.table(RAW_EVENTS).read(period.days).where(period.holds("event_time"))
        )

    def stream(
        self,
        spec: TableSpec,
        batch_files: int | None = None,
        tolerate_expired: bool = False,
    ) -> DataFrame:
        """Stream a plain Parquet table: existing files first, then new files as they arrive.

        By default the existing files form a single batch, because their rows may be out of order.
        """
        path = self.table(spec).plain_path
        return parquet_stream(self.spark, path, spec, batch_files, tolerate_expired)

    def publish(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(spec)
        table.replace(df)
        return table.read()

    def working_copy(self, spec: TableSpec, source: Warehouse) -> Table:
        """Return this warehouse's copy of a table, seeding it from ``source`` on first use."""
        return self.table(spec).create_from(source.table(spec))

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job that writes to this warehouse."""
        return f"{self.root}/checkpoints/{job_name}"

    def control_totals(
        self, label_column: str, **tables: tuple[TableSpec, str]
    ) -> DataFrame:
        """Return each named table's stored ``row_count`` and the ``total`` of the given column."""
        summaries = [
            self.read(spec).agg(
                lit(name).alias(label_column),
                count("*").alias("row_count"),
                F.sum(column).cast("double").alias("total"),
            )
            for name, (spec, column) in tables.items()
        ]
        return reduce(DataFrame.unionByName, summaries)
