"""Relational database tables over JDBC, with exactly-once writes and parallel reads.

Executors load a staging table in parallel. A single transaction then inserts its rows into the
target and records the batch in a commit log, so a failed write is rolled back and a replayed batch
is skipped. Timestamps are stored in UTC without a time zone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from datetime import date, timedelta
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptrail.schemas import TableSpec
from shoptrail.sinks.tables import BatchId

COMMIT_LOG = TableSpec("shoptrail_deliveries", {"writer": "string", "batch": "bigint"})
ROWS_PER_REQUEST = 2_000
MAX_LOAD_ATTEMPTS = 3


class Database:
    """Client for a standard SQL database. ``options`` are Spark JDBC options, such as ``user``."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        max_connections: int = 16,
    ):
        self._spark = spark
        self._url = url
        self._options = dict(options or {})
        self._max_connections = max_connections

    def table(self, spec: TableSpec) -> DatabaseTable:
        return DatabaseTable(self, spec)

    def exists(self, spec: TableSpec) -> bool:
        with self._connect() as conn:
            return conn.describes("getColumns", spec.name, None)

    def write(
        self, spec: TableSpec, df: DataFrame, batch_id: BatchId | None = None
    ) -> None:
        """Upsert ``df`` if the table has keys, otherwise append it. Create the table if missing."""
        with self._connect() as conn:
            if batch_id:
                self._create(
                    conn, COMMIT_LOG, createTableColumnTypes="writer VARCHAR(400)"
                )
                log_entry = f"{spec.name}/{batch_id.writer}", batch_id.batch
                log_query = f'SELECT COUNT(*) FROM {COMMIT_LOG.name} WHERE "writer" = ? AND "batch" >= ?'
                if conn.count(log_query, *log_entry):
                    return
            with self._inserting(conn, spec, df) as staging_table:
                if spec.keys:
                    conn.update(
                        f"DELETE FROM {spec.name} WHERE {_key_exists_predicate(staging_table, spec)}"
                    )
                if batch_id:
                    conn.update(
                        f'DELETE FROM {COMMIT_LOG.name} WHERE "writer" = ?',
                        log_entry[0],
                    )
                    conn.update(
                        f"INSERT INTO {COMMIT_LOG.name} VALUES (?, ?)", *log_entry
                    )

    def replace(self, spec: TableSpec, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, so that readers never see a partial write."""
        with self._connect() as conn, self._inserting(conn, spec, df):
            conn.update(f"DELETE FROM {spec.name}")

    def read(
        self, spec: TableSpec, days: Iterable[date | None] | None = None
    ) -> DataFrame:
        """Read a table with its declared schema, in parallel by day if it has a ``dated_by`` column.

        Equal-width ranges between the min and max timestamps would be skewed by one row from 1970.
        If ``days`` is given, only those are read; ``None`` in it selects rows with a null timestamp.
        """
        predicates = None
        if spec.dated_by:
            days = self.rows_per_day(spec) if days is None else days
            predicates = [_date_predicate(spec.dated_by, day) for day in days] or [
                "1 = 0"
            ]
        options = {"fetchsize": str(ROWS_PER_REQUEST), "preferTimestampNTZ": "true"}
        df = self._spark.read.jdbc(
            self._url,
            spec.name,
            predicates=predicates,
            properties={**options, **self._options},
        )
        return spec.conform(df).coalesce(self._max_connections)

    def rows_per_day(self, spec: TableSpec) -> dict[date | None, int]:
        """Return the row count per day, pushing the aggregation down to the database."""
        date_expr = f'CAST("{spec.dated_by}" AS DATE)'
        query = f"(SELECT {date_expr} AS on_day, COUNT(*) AS held FROM {spec.name} GROUP BY {date_expr}) days"
        return dict(
            self._spark.read.jdbc(self._url, query, properties=self._options).collect()
        )

    def _create(self, conn: _Connection, spec: TableSpec, **options: str) -> None:
        """Create the database schema, the table and its primary key if they don't exist."""
        schema = spec.name.rpartition(".")[0]
        if schema and not conn.has_schema(schema):
            conn.update(f"CREATE SCHEMA {schema}")
        conn.commit()
        # Primary key columns must be NOT NULL, which Spark declares for non-nullable expressions.
        primary_key = spec.keys if spec.has_primary_key else ()
        placeholders = [
            lit(0 if name in primary_key else None).alias(name) for name in spec.columns
        ]
        self._load(
            spec.name,
            _to_database_rows(spec, self._spark.range(0).select(placeholders)),
            **options,
        )
        if primary_key and not conn.describes("getPrimaryKeys", spec.name):
            conn.update(
                f"ALTER TABLE {spec.name} ADD PRIMARY KEY ({_quote_columns(spec.keys)})"
            )
        conn.commit()

    @contextmanager
    def _inserting(
        self, conn: _Connection, spec: TableSpec, df: DataFrame
    ) -> Iterator[str]:
        """Stage ``df``, then insert it on exit, in the same transaction as the ``with`` block."""
        df = _to_database_rows(spec, df)
        staging_table = f"staging_{uuid.uuid4().hex}"
        self._create(conn, spec)
        self._create(conn, TableSpec(staging_table, spec.columns))
        try:
            self._load_exactly(conn, staging_table, df)
            yield staging_table
            columns = _quote_columns(spec.columns)
            conn.update(
                f"INSERT INTO {spec.name} ({columns}) SELECT {columns} FROM {staging_table}"
            )
            conn.commit()
        finally:
            conn.rollback()
            conn.update(f"DROP TABLE {staging_table}")
            conn.commit()

    def _load_exactly(
        self, conn: _Connection, staging_table: str, df: DataFrame
    ) -> None:
        """Load the staging table, clearing it and retrying on a row count mismatch.

        A task that commits and then loses its executor is rerun, which inserts duplicates.
        """
        expected_count = df.count()
        for _attempt in range(MAX_LOAD_ATTEMPTS):
            self._load(staging_table, df)
            if conn.count(f"SELECT COUNT(*) FROM {staging_table}") == expected_count:
                return
            conn.update(f"DELETE FROM {staging_table}")
            conn.commit()
        raise RuntimeError(
            f"{staging_table} never held exactly the {expected_count} rows that were sent."
        )

    def _load(self, table: str, df: DataFrame, **options: str) -> None:
        writer = (
            df.write.format("jdbc").mode("append").options(**self._options, **options)
        )
        writer.save(
            url=self._url,
            dbtable=table,
            batchsize=ROWS_PER_REQUEST,
            numPartitions=self._max_connections,
        )

    @contextmanager
    def _connect(self) -> Iterator[_Connection]:
        """Open a dedicated JDBC connection with auto-commit disabled."""
        jvm = self._spark._jvm
        java = jvm.java
        properties = jvm.java.util.Properties()
        if "driver" in self._options:
            # A JDBC driver from --jars is visible to DriverManager only after Spark registers it.
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self._options["driver"])
        for name, value in self._options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield _Connection(connection)
            finally:
                connection.rollback()


class DatabaseTable:
    """Adapter that gives a database table the ``Table`` methods used by jobs."""

    def __init__(self, database: Database, spec: TableSpec):
        self.spec = spec
        self.exists = partial(database.exists, spec)
        self.read = partial(database.read, spec)
        self.rows_per_day = partial(database.rows_per_day, spec)
        self.append = self.upsert = partial(database.write, spec)
        self.replace = partial(database.replace, spec)


def _quote_columns(columns: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)


def _date_predicate(column: str, day: date | None) -> str:
    if day is None:
        return f'"{column}" IS NULL'
    start, end = (
        f"CAST('{bound} 00:00:00' AS TIMESTAMP)" for bound in (day, day + timedelta(1))
    )
    return f'"{column}" >= {start} AND "{column}" < {end}'


def _to_database_rows(spec: TableSpec, df: DataFrame) -> DataFrame:
    timestamp_columns = [
        name for name, dtype in spec.columns.items() if dtype == "timestamp"
    ]
    ntz_casts = {name: col(name).cast("timestamp_ntz") for name in timestamp_columns}
    return spec.conform(df).withColumns(ntz_casts)


def _key_exists_predicate(staging_table: str, spec: TableSpec) -> str:
    key_pairs = [(f's."{key}"', f'{spec.name}."{key}"') for key in spec.keys]
    # Use plain equality for primary keys, because null-safe equality can't use the index.
    template = (
        "{0} = {1}"
        if spec.has_primary_key
        else "({0} = {1} OR ({0} IS NULL AND {1} IS NULL))"
    )
    join_condition = " AND ".join(template.format(*pair) for pair in key_pairs)
    return f"EXISTS (SELECT 1 FROM {staging_table} s WHERE {join_condition})"


class _Connection:
    def __init__(self, connection: JavaObject):
        self._connection = connection
        self.commit = connection.commit
        self.rollback = connection.rollback

    def update(self, sql: str, *params: object) -> None:
        with closing(self._prepare(sql, params)) as statement:
            statement.executeUpdate()

    def count(self, sql: str, *params: object) -> int:
        with closing(self._prepare(sql, params)) as statement:
            result = statement.executeQuery()
            result.next()
            return result.getLong(1)

    def has_schema(self, schema: str) -> bool:
        with closing(
            self._connection.getMetaData().getSchemas(None, self._folded(schema))
        ) as rows:
            return rows.next()

    def describes(self, method_name: str, table: str, *args: object) -> bool:
        """Return whether the given JDBC ``DatabaseMetaData`` method finds any rows for the table."""
        schema, _, name = self._folded(table).rpartition(".")
        get_metadata = getattr(self._connection.getMetaData(), method_name)
        with closing(
            get_metadata(None, schema or self._connection.getSchema(), name, *args)
        ) as rows:
            return rows.next()

    def _folded(self, identifier: str) -> str:
        stores_uppercase = self._connection.getMetaData().storesUpperCaseIdentifiers()
        return identifier.upper() if stores_uppercase else identifier

    def _prepare(self, sql: str, params: tuple) -> JavaObject:
        statement = self._connection.prepareStatement(sql)
        for index, value in enumerate(params, start=1):
            statement.setObject(index, value)
        return statement
