"""Helpers for running Arrow kernels inside Spark tasks on size-bounded batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct

SLICE_BYTES = 2**20


def slices(rows: pa.Array) -> Iterator[pa.Array]:
    """Split ``rows`` into slices of at most ``SLICE_BYTES``; an oversized row is its own slice."""
    if len(rows) > 1 and rows.nbytes > SLICE_BYTES:
        yield from slices(rows[: len(rows) // 2])
        yield from slices(rows[len(rows) // 2 :])
    elif len(rows):
        yield rows


def apply_arrow_kernel(
    kernel: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``kernel`` as an Arrow UDF that maps one array per input column to a result array."""

    @arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slices(batch):
                yield kernel(*rows.flatten())

    return apply_kernel(struct(*columns))


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object and its code using cloudpickle. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
