"""Redis-compatible key-value sink for counters, predictions and the score log.

Executors write directly to the store, with each key handled by one task. Task retries are
idempotent: a task either writes absolute totals, or atomically stores each incremented value
together with the ID of the last batch applied to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    date_format,
    lit,
    map_from_arrays,
)

from shoptrail.sinks.tables import BatchId

COMMANDS_PER_REQUEST = 1_000

SCORE_LOG_KEY = "stream:ml_metrics"

# Placeholder that downstream consumers expect for a null ID or value.
NULL_TEXT = "None"

# Callback that queues the command for one row on a Redis pipeline.
Command = Callable[[Any, tuple], object]


def _text(value: Column) -> Column:
    return coalesce(value.cast("string"), lit(NULL_TEXT))


def _fields(**values: Column) -> Column:
    return map_from_arrays(lit(list(values)), array(*map(_text, values.values())))


class KeyValueStore:
    """Key-value store client. Each task calls ``connect`` to get a redis-py compatible client."""

    def __init__(self, connect: Callable[[], Any]):
        self._connect = connect

    @classmethod
    def at(cls, url: str) -> KeyValueStore:
        """Create a store from a ``redis://`` URL. Requires the ``redis`` package on every node."""
        try:
            import redis
        except ImportError as error:
            raise ImportError(
                "Install the redis package to write to a key-value store."
            ) from error
        return cls(lambda: redis.Redis.from_url(url, decode_responses=True))

    def counter(self, key: Column) -> Column:
        """Look up each row's counter (null if missing), fetching each key once per Arrow batch."""
        connect = self._connect

        @arrow_udf("bigint")
        def fetch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with connect() as client:
                for batch in batches:
                    encoded_keys = batch.dictionary_encode()
                    unique_keys = encoded_keys.dictionary.to_pylist()
                    values = pa.array(
                        client.mget(unique_keys) if unique_keys else [], pa.string()
                    )
                    yield values.cast(pa.int64()).take(encoded_keys.indices)

        return fetch(key)

    def put_counters(self, counters: DataFrame) -> None:
        """Set each ``counter_key`` to its ``events`` count."""
        self._send(
            counters.select("counter_key", "events"), lambda pipe, row: pipe.set(*row)
        )

    def delete_counters(self, counters: DataFrame) -> None:
        """Delete each ``counter_key``."""
        self._send(counters.select("counter_key"), lambda pipe, row: pipe.delete(*row))

    def add_to_counters(self, counters: DataFrame, batch_id: BatchId) -> None:
        """Idempotently increment each ``counter_key`` by its ``events`` count.

        ``batch:<key>`` records the last applied batch.
        """
        batch_tag = f"{batch_id.writer}/{batch_id.batch}"

        def increment(pipe: Any, row: tuple) -> None:
            key, events, (count, last_batch_tag) = row
            if last_batch_tag != batch_tag:
                pipe.mset({key: int(count or 0) + events, f"batch:{key}": batch_tag})

        df = counters.select("counter_key", "events")
        self._send(
            df, increment, ask=lambda pipe, row: pipe.mget([row[0], f"batch:{row[0]}"])
        )

    def add_to_cart_counts(self, counts: DataFrame, batch_id: BatchId) -> None:
        """Idempotently increment ``cart_count`` in each ``user:<id>`` hash.

        The hash's ``batch`` field records the last applied batch.
        """
        batch_tag = f"{batch_id.writer}/{batch_id.batch}"

        def increment(pipe: Any, row: tuple) -> None:
            key, carts, (count, last_batch_tag) = row
            if last_batch_tag != batch_tag:
                pipe.hset(
                    key,
                    mapping={"cart_count": int(count or 0) + carts, "batch": batch_tag},
                )

        df = counts.select(concat(lit("user:"), _text(col("user_id"))), "cart_count")
        self._send(
            df,
            increment,
            ask=lambda pipe, row: pipe.hmget(row[0], ["cart_count", "batch"]),
        )

    def put_cart_counts(self, counts: DataFrame) -> None:
        """Set the ``cart_count`` field of each ``user:<id>`` hash."""
        self._put_hashes(
            counts, "user:", "user_id", _fields(cart_count=col("cart_count"))
        )

    def put_predictions(self, predictions: DataFrame) -> None:
        """Write each prediction to its ``prediction:<session>`` hash."""
        fields = _fields(
            probability=col("probability"),
            prediction=col("prediction"),
            timestamp=date_format("scored_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
        )
        self._put_hashes(predictions, "prediction:", "user_session", fields)

    def put_score_log(self, entries: DataFrame, max_length: int) -> None:
        """Append new entries in order to the score log stream, capped at ``max_length`` entries."""
        connect, key = self._connect, SCORE_LOG_KEY
        values = {
            name: col(name) for name in ("ts", "probability", "prediction", "price")
        }
        with connect() as client:
            latest = client.xrevrange(key, count=1)
        last_id = int(latest[0][0].partition("-")[0]) if latest else -1
        new_df = (
            entries.where(col("entry_id") > last_id)
            .orderBy("entry_id")
            .limit(max_length)
        )

        def append_entry(pipe: Any, entry: tuple) -> None:
            entry_id, fields = entry
            pipe.xadd(
                key, fields, id=f"{entry_id}-1", maxlen=max_length, approximate=False
            )

        self._send(new_df.select("entry_id", _fields(**values)), append_entry)

    def _put_hashes(
        self, df: DataFrame, prefix: str, key_column: str, fields: Column
    ) -> None:
        hashes = df.select(concat(lit(prefix), _text(col(key_column))), fields)
        self._send(hashes, lambda pipe, row: pipe.hset(row[0], mapping=row[1]))

    def _send(
        self, df: DataFrame, command: Command, ask: Command | None = None
    ) -> None:
        """Run ``command`` for each row in pipelined chunks.

        If given, the ``ask`` lookup runs first and its response is appended to the row.
        """
        connect = self._connect
        chunk_size = COMMANDS_PER_REQUEST

        def execute_pipeline(client: Any, command: Command, chunk: list[tuple]) -> list:
            pipe = client.pipeline(transaction=False)
            for row in chunk:
                command(pipe, row)
            return pipe.execute()

        def send_partition(partition: Iterator[tuple]) -> None:
            with connect() as client:
                while chunk := list(islice(partition, chunk_size)):
                    if ask:
                        responses = execute_pipeline(client, ask, chunk)
                        chunk = [
                            (*row, response) for row, response in zip(chunk, responses)
                        ]
                    execute_pipeline(client, command, chunk)

        df.foreachPartition(send_partition)
