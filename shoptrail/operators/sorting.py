"""Distributed global sort that adds a rank to every row."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    count,
    expr,
    max_by,
    min_by,
    struct,
    to_json,
)

from shoptrail.operators.ranking import range_partition_and_sort
from shoptrail.session import checkpoint_to_shared_folder

# Keys are compared as JSON, which by default would truncate timestamps to milliseconds.
_MICROSECOND_TIMESTAMP_OPTIONS = dict.fromkeys(
    ["timestampFormat", "timestampNTZFormat"], "yyyyMMddHHmmss.SSSSSS"
)


def sort_and_rank(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Sort by ``keys`` with nulls last, and add SQL's ``RANK()``: equal keys share a rank.

    Uses one shuffle. Rows are ranked within their range partition and offset by the sizes of the
    earlier partitions. Only a partition's first key can continue from an earlier partition, in
    which case it keeps its earlier rank.
    """
    key_json = to_json(struct(*keys), _MICROSECOND_TIMESTAMP_OPTIONS)
    sorted_df = range_partition_and_sort(
        df, [asc_nulls_last(column) for column in keys]
    )
    ranked_df = checkpoint_to_shared_folder(
        sorted_df.withColumn("_rank", _rank_in_partition(key_json))
    )
    # Collects one row per shuffle partition, regardless of data size.
    boundary_keys = [
        to_json(agg_func(struct(*keys), "_id"), _MICROSECOND_TIMESTAMP_OPTIONS)
        for agg_func in (min_by, max_by)
    ]
    partition_stats = sorted(
        ranked_df.groupBy("_range")
        .agg(count("*"), F.max("_rank"), *boundary_keys)
        .collect()
    )

    offsets, first_ranks = (
        [0] * (partition_stats[-1][0] + 1 if partition_stats else 1) for _ in range(2)
    )
    rows_seen, prev_key, prev_rank = 0, None, 0
    for partition_id, row_count, last_rank, first_key, last_key in partition_stats:
        offsets[partition_id] = rows_seen
        first_ranks[partition_id] = (
            prev_rank if first_key == prev_key else rows_seen + 1
        )
        prev_key = last_key
        prev_rank = (
            first_ranks[partition_id] if last_rank == 1 else rows_seen + last_rank
        )
        rows_seen += row_count
    offset_sql, first_rank_sql = (
        f"array({', '.join(map(str, values))})[_range]"
        for values in (offsets, first_ranks)
    )
    global_rank = expr(f"IF(_rank = 1, {first_rank_sql}, _rank + {offset_sql})")
    return ranked_df.select(*df.columns, global_rank.alias(output_col))


def _rank_in_partition(key: Column) -> Column:
    """Rank rows within an already sorted partition, avoiding the extra shuffle of a window."""

    @arrow_udf("bigint")
    def rank(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rows_seen, last_key, last_rank = 0, "", 0
        for keys in batches:
            prev_keys = pa.concat_arrays([pa.array([last_key], keys.type), keys[:-1]])
            is_new_key = pc.not_equal(keys, prev_keys).to_numpy(zero_copy_only=False)
            row_numbers = rows_seen + 1 + np.arange(len(keys))
            ranks = np.maximum.accumulate(np.where(is_new_key, row_numbers, last_rank))
            rows_seen = row_numbers[-1]
            last_key = keys[-1].as_py()
            last_rank = ranks[-1]
            yield pa.array(ranks)

    return rank.asNondeterministic()(key)
