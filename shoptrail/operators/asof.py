"""Point-in-time (as-of) aggregates: for each row, aggregate the earlier history of its key.

A join would pair every row with every earlier event. Instead, rows and events are unioned and
sorted in one shuffle, and a window computes the result. Hot keys get three extra skew mitigations:

* their events are pre-aggregated to one row per order value before the shuffle;
* they are split into order buckets, as in ``running_aggregate``;
* a bucket that is still skewed, for example by duplicates of one row, is salted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from shoptrail.operators.running import (
    BUCKET_COLUMN,
    Aggregate,
    build_carry_rows,
    preceding_rows_window,
    with_order_bucket,
)
from shoptrail.operators.skew import SALT_COLUMN, HotKeys, find_hot_keys
from shoptrail.session import checkpoint_to_shared_folder


def aggregate_before(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    agg_func: Aggregate,
) -> DataFrame:
    """Add ``value_col`` to each row, aggregated over its key's events with a smaller ``order_col``.

    The result is null if there are no such events. Keys are matched null-safely. ``order_col`` is
    an integer column, and a null in it neither precedes nor follows any value. Every key and order
    value in ``df`` must occur together in ``events_df``, with a null ``value_col`` if necessary.
    """
    events_df = with_order_bucket(
        events_df.select(*keys, order_col, value_col), order_col
    )
    hot_keys, hot_buckets = find_hot_keys(events_df, keys, [*keys, BUCKET_COLUMN])
    is_hot = hot_keys.holds()

    history_df = (
        events_df.where(~is_hot)
        .dropna(subset=[order_col, value_col])
        .drop(BUCKET_COLUMN)
    )
    if hot_keys:
        preaggregated_df = (
            events_df.where(is_hot)
            .dropna(subset=order_col)
            .groupBy(*keys, BUCKET_COLUMN, order_col)
            .agg(agg_func(value_col).alias(value_col))
        )
        hot_history_df = preaggregated_df.unionByName(
            build_carry_rows(preaggregated_df, keys, order_col, value_col, agg_func)
        )
        history_df = history_df.unionByName(
            hot_buckets.copy(hot_history_df), allowMissingColumns=True
        )

    # Pack the row's columns into a struct, so the union adds only one null to each history row.
    target_df = hot_buckets.spread(with_order_bucket(df, order_col)).select(
        *keys,
        order_col,
        *[when(is_hot, col(name)).alias(name) for name in (BUCKET_COLUMN, SALT_COLUMN)],
        struct(*df.columns).alias("_row"),
    )
    window = Window.partitionBy(*keys, BUCKET_COLUMN, SALT_COLUMN).orderBy(order_col)
    return (
        target_df.unionByName(history_df, allowMissingColumns=True)
        .withColumn(
            value_col,
            agg_func(value_col).over(
                window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        .where("_row IS NOT NULL")
        .select("_row.*", value_col)
    )


def counts_before(
    df: DataFrame,
    condition: Column,
    columns: Sequence[str],
    order_col: str,
    key_sets: Mapping[str, Sequence[str]],
    flags: Sequence[str] = (),
) -> DataFrame:
    """Return ``columns`` of the rows matching ``condition``, with a prior row count per key set.

    Each count covers the rows with the same keys and a smaller ``order_col``; rows with a null key
    or order value are not counted. Each column in ``flags`` is returned as its maximum over all
    rows that match null-safely on the first key set.

    ``df`` is scanned three times: to detect the hot keys of all key sets, to pre-aggregate their
    rows, and to select and count rows in a single pass. In that last pass, a row is only shuffled
    while a remaining count still needs it.
    """
    keys = list(dict.fromkeys(key for key_set in key_sets.values() for key in key_set))
    target_row = when(condition, struct(*columns)).alias("_row")
    df = with_order_bucket(df, order_col).select(
        *keys, order_col, BUCKET_COLUMN, *flags, target_row
    )
    detected = find_hot_keys(
        df,
        *key_sets.values(),
        *[[*key_set, BUCKET_COLUMN] for key_set in key_sets.values()],
    )
    hot_keys = dict(zip(key_sets, detected))
    hot_buckets = dict(zip(key_sets, detected[len(key_sets) :]))
    preaggregated_df = (
        _aggregate_hot_key_steps(df, keys, order_col, hot_keys, flags)
        if any(hot_keys.values())
        else None
    )

    count_conditions = {
        name: ~hot_set.holds() & _all_not_null(*hot_set.keys, order_col)
        for name, hot_set in hot_keys.items()
    }
    pending_flags = list(flags)
    for name, key_set in key_sets.items():
        is_hot = hot_keys[name].holds()
        flag_conditions = [(col(flag) > 0) & ~is_hot for flag in pending_flags]
        df = df.where(
            reduce(
                or_, [isnotnull("_row"), *count_conditions.values(), *flag_conditions]
            )
        )
        df = (
            hot_buckets[name]
            .spread(df)
            .withColumn("_steps", when(count_conditions.pop(name), 1))
        )
        if hot_keys[name]:
            hot_history_df = _with_carry_rows(
                preaggregated_df.where(col("_for") == name),
                key_set,
                order_col,
                pending_flags,
            )
            df = df.unionByName(
                hot_buckets[name].copy(hot_history_df), allowMissingColumns=True
            )

        window = Window.partitionBy(
            *key_set, when(is_hot, struct(BUCKET_COLUMN, SALT_COLUMN))
        ).orderBy(order_col)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        count = F.sum("_steps").over(window.rangeBetween(Window.unboundedPreceding, -1))
        max_flags = {flag: F.max(flag).over(unbounded_window) for flag in pending_flags}
        df = df.withColumns({name: count, **max_flags})
        df = df.where("_for IS NULL").drop("_for") if hot_keys[name] else df
        pending_flags = []
    return (
        df.where("_row IS NOT NULL")
        .select("_row.*", *flags, *key_sets)
        .fillna(0, [*key_sets])
    )


def _all_not_null(*columns: str) -> Column:
    return reduce(and_, map(isnotnull, columns))


def _aggregate_hot_key_steps(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    hot_keys: Mapping[str, HotKeys],
    flags: Sequence[str],
) -> DataFrame:
    """Count rows (``_steps``) per hot key and order value, for each key set (named in ``_for``)."""

    def build_count_struct(name: str, hot_set: HotKeys) -> Column:
        masked_keys = [
            when(lit(key in hot_set.keys), col(key)).alias(key) for key in keys
        ]
        increment = when(_all_not_null(*hot_set.keys, order_col), 1).alias("_steps")
        return when(
            hot_set.holds(), struct(lit(name).alias("_for"), *masked_keys, increment)
        )

    exploded = inline(
        array(
            *[
                build_count_struct(name, hot_set)
                for name, hot_set in hot_keys.items()
                if hot_set
            ]
        )
    )
    return checkpoint_to_shared_folder(
        df.select(BUCKET_COLUMN, order_col, *flags, exploded)
        .where("_for IS NOT NULL")
        .groupBy("_for", *keys, BUCKET_COLUMN, order_col)
        .agg(
            F.sum("_steps").alias("_steps"),
            *[F.max(flag).alias(flag) for flag in flags],
        )
    )


def _with_carry_rows(
    preaggregated_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    flags: Sequence[str],
) -> DataFrame:
    """Prepend a carry row to each bucket with the prior count and the key's maximum flag values."""
    carry_df = (
        preaggregated_df.groupBy("_for", *keys, BUCKET_COLUMN)
        .agg(
            (F.min(order_col) - 1).alias(order_col),
            F.sum("_steps").alias("_steps"),
            *[F.max(flag).alias(flag) for flag in flags],
        )
        .withColumn(
            "_steps", F.sum("_steps").over(preceding_rows_window(keys, BUCKET_COLUMN))
        )
        .withColumns(
            {flag: F.max(flag).over(Window.partitionBy(*keys)) for flag in flags}
        )
    )
    return preaggregated_df.select(*carry_df.columns).union(carry_df)
