"""Corpus-wide duplicate detection with skewed keys: one digest may cover a third of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, min_by, struct

from shoptrail.operators.joins import salted_lookup

# A line that occurs at least this many times in a corpus is boilerplate, regardless of length.
HOT_KEY_THRESHOLD = 50


def find_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, with the count as ``occurrences``.

    ``df`` is read twice, so it should already be materialized.
    """
    counts = (
        df.groupBy(key).agg(count("*").alias("occurrences")).where("occurrences > 1")
    )
    return salted_lookup(df, counts, [key]).where("occurrences IS NOT NULL")


def find_later_occurrences(
    df: DataFrame,
    key: str,
    *order_by: Column | str,
    rank: str | None = None,
    among: str | None = None,
    counted: bool = False,
) -> DataFrame:
    """Return all but the first occurrence of each ``key``, as ranked by ``rank`` and ``order_by``.

    Rows that differ only in rank count as one occurrence. If ``among`` names a boolean column, any
    row can be the first occurrence, but only flagged rows are joined and returned. If ``counted``
    is set, a ``places`` column holds the number of distinct positions for the key.

    ``df`` is read twice, so it should already be materialized.
    """
    position = struct(*order_by)
    earliest = (
        min_by(position, struct(rank, position)) if rank else F.min(position)
    ).alias("earliest")
    counts = [count_distinct(position).alias("places")] if counted else []
    if among:
        needed = expr(f"any({among}) AND count(*) > 1").alias("needed")
        first_occurrences = (
            df.groupBy(key)
            .agg(earliest, needed, *counts)
            .where("needed")
            .drop("needed")
        )
        df = df.where(among)
    else:
        first_occurrences = df.groupBy(key).agg(earliest, *counts)
    if counted:
        first_occurrences = first_occurrences.where("places > 1")
    return (
        salted_lookup(df, first_occurrences, [key])
        .where(position != col("earliest"))
        .drop("earliest")
    )
