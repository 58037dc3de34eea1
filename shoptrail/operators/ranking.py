"""Global top-N and row numbering without an unpartitioned window over the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from shoptrail.session import checkpoint_to_shared_folder

# Maximum rows sent to the final top-N merge task, even with a million scan tasks.
MAX_MERGED_ROWS = 10_000_000
MAX_TASKS = 1_000_000

# The low bits of ``monotonically_increasing_id``: the zero-based row index within a partition.
ROW_INDEX_MASK = 2**33 - 1


def top(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``.

    Each task sends its local top rows to a single merge task. For large ``n`` the merge has two
    levels, so the scan keeps its parallelism and the final merge stays within ``MAX_MERGED_ROWS``.
    """
    if n * MAX_TASKS > MAX_MERGED_ROWS:
        row_index = monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK)
        indexed_df = df.sortWithinPartitions(*order_by).withColumn("_place", row_index)
        local_top_df = indexed_df.where(col("_place") < n).drop("_place")
        df = local_top_df.hint("rebalance").coalesce(max(1, MAX_MERGED_ROWS // n))
    return df.orderBy(*order_by).limit(n)


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows, numbered from 1 in ``output_col``."""
    return top(df, order_by, n).withColumn(
        output_col, F.row_number().over(Window.orderBy(*order_by))
    )


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort globally, adding the partition ID ``_range`` and an ``_id`` that increases within it.

    Checkpoint the result, since recomputing it would sample different range boundaries. The source
    partition ID is the last sort key, so large groups of equal rows can also be split.
    """
    return (
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_id"),
        )
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number all rows from 1 in ``output_col``, breaking ties arbitrarily.

    Rows are range-partitioned, numbered per partition, and offset by the earlier partitions' sizes.
    """
    sorted_df = checkpoint_to_shared_folder(range_partition_and_sort(df, order_by))
    # Collects one row per shuffle partition, regardless of data size.
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.min("_id")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, row_count, first_id in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    row_number = expr(f"_id + array({', '.join(map(str, offsets))})[_range]")
    return sorted_df.select(*df.columns, row_number.alias(output_col))
