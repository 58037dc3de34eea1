"""Null-safe lookup joins that avoid sending a hot key to a single task.

Use ``lookup`` for evenly distributed keys, ``salted_lookup`` for high-cardinality keys with a few
hot values, and ``lookup_small_table`` for low-cardinality keys. A null-safe condition gives each
side its own shuffle, the plan shape in which adaptive query execution can split a skewed partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from shoptrail.operators.skew import SALT_COLUMN, find_hot_keys

# Measured as CSV text. Large enough for one row per file split of 100 TB (a million splits).
MAX_BROADCAST_BYTES = 128 * 2**20


def _join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``lookup_df``, which must have one row per key. Unmatched rows get nulls."""
    return _join(df, lookup_df, keys, "left")


def semi_join(df: DataFrame, include_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in ``include_df``, which is read twice (see ``lookup_small_table``)."""
    keys_df = include_df.select(*keys).distinct().withColumn("_wanted", lit(True))
    return lookup_small_table(df, keys_df, keys).where("_wanted").drop("_wanted")


def anti_join(df: DataFrame, exclude_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key is not in ``exclude_df``, which should have few rows per key."""
    return _join(df, exclude_df.select(*keys), keys, "left_anti")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup`` on keys that may be skewed, for example by a bot session or many duplicates.

    Rows with a hot key are salted, and the matching row of ``lookup_df`` is replicated for each
    salt. Other keys join as usual. If ``df`` is expensive to compute, pass a cheaper DataFrame with
    a similar key distribution as ``like`` to use for hot key detection.
    """
    (hot_keys,) = find_hot_keys(df if like is None else like, keys)
    if not hot_keys:
        return lookup(df, lookup_df, keys)
    return lookup(
        hot_keys.spread(df), hot_keys.copy(lookup_df), [*keys, SALT_COLUMN]
    ).drop(SALT_COLUMN)


def lookup_small_table(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run ``lookup`` against a table expected to be small, such as one row per category or file.

    By default, Spark shuffles ``df`` on those few keys before it knows the lookup table's size. To
    avoid that, the table is measured first and broadcast, falling back to a salted join if it is
    too large. This reads ``lookup_df`` twice, so it should be stored or checkpointed.
    """
    (size_bytes,) = lookup_df.selectExpr("sum(octet_length(to_csv(struct(*))))").first()
    if (size_bytes or 0) > MAX_BROADCAST_BYTES:
        return salted_lookup(df, lookup_df, keys)
    return lookup(df, broadcast(lookup_df), keys)
