"""Running aggregates over a key's preceding rows, without sorting a whole key in one task.

A window per key would send a whole file or topic partition to a single task. Instead, each key's
rows are split into buckets of at most 2 ** BUCKET_BITS rows. A carry row with the aggregate of all
earlier buckets is prepended to each bucket, which can then be its own window partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright

BUCKET_BITS = 14
BUCKET_COLUMN = "_stretch"

# An aggregate function that can merge its own partial results: ``F.sum``, ``F.min`` or ``F.max``.
Aggregate = Callable[[str], Column]


def preceding_rows_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    """Return a window over the rows before the current one. Use only for groups of bounded size."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_order_bucket(df: DataFrame, order_col: str) -> DataFrame:
    return df.withColumn(BUCKET_COLUMN, shiftright(order_col, BUCKET_BITS))


def build_carry_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    agg_func: Aggregate,
) -> DataFrame:
    """Build one row per bucket that sorts first and holds the aggregate of all earlier buckets."""
    return (
        df.groupBy(*keys, BUCKET_COLUMN)
        .agg(
            (F.min(order_col) - 1).alias(order_col),
            agg_func(value_col).alias(value_col),
        )
        .withColumn(
            value_col,
            agg_func(value_col).over(preceding_rows_window(keys, BUCKET_COLUMN)),
        )
    )


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    agg_func: Aggregate,
) -> DataFrame:
    """Replace ``value_col`` with its aggregate over the key's preceding rows, or null if none.

    ``order_col`` must be an integer column that is unique within each key. ``df`` is read twice.
    """
    bucketed_df = with_order_bucket(df, order_col)
    carry_df = build_carry_rows(bucketed_df, keys, order_col, value_col, agg_func)
    return (
        bucketed_df.withColumn("_is_step", lit(True))
        .unionByName(carry_df, allowMissingColumns=True)
        .withColumn(
            value_col,
            agg_func(value_col).over(
                preceding_rows_window([*keys, BUCKET_COLUMN], order_col)
            ),
        )
        .where("_is_step")
        .drop(BUCKET_COLUMN, "_is_step")
    )
