"""Hot key detection and salting for skewed data.

Hot keys are detected from a sample. The sample only affects partitioning, never which rows match,
so an unrepresentative sample can slow a job down but can't change its result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    xxhash64,
)

from shoptrail.session import shuffle_partitions

SAMPLED_SHARE = 0.01
MIN_SAMPLED_ROWS = 20

# A key is hot if its row count exceeds this fraction of an average shuffle partition.
HOT_LOAD = 0.5

# Maximum number of tasks that rank the sampled counts before one final task merges their results.
MERGING_TASKS = 200

SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot values of ``keys``, grouped by the number of salts each needs.

    The key columns must have the same data types in every DataFrame this is applied to.
    """

    keys: Sequence[str]
    hashes_by_salts: Mapping[int, Sequence[int]]

    def __bool__(self) -> bool:
        return bool(self.hashes_by_salts)

    def holds(self) -> Column:
        """Return a condition that is true for rows with a hot key."""
        return self._salts() > 1

    def spread(self, df: DataFrame) -> DataFrame:
        """Add ``SALT_COLUMN`` to distribute the rows of each hot key. Other keys get salt 0.

        The salt is derived from the partition ID. This also distributes exact duplicates and,
        unlike ``rand()``, is deterministic across task retries.
        """
        return df.withColumn(
            SALT_COLUMN, spark_partition_id() % self._salts() if self else lit(0)
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every salt value that ``spread`` can assign to its key."""
        exploded_salts = (
            explode(sequence(lit(0), self._salts() - 1)) if self else lit(0)
        )
        return df.withColumn(SALT_COLUMN, exploded_salts)

    def _salts(self) -> Column:
        # Build a SQL string so thousands of hashes reach the JVM in one call instead of one each.
        key_hash = f"xxhash64({', '.join(self.keys)})"
        cases = [
            f"WHEN {key_hash} IN ({', '.join(map(str, hashes))}) THEN {num_salts}"
            for num_salts, hashes in self.hashes_by_salts.items()
        ]
        return expr(f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1")


def find_hot_keys(df: DataFrame, *key_sets: Sequence[str]) -> list[HotKeys]:
    """Detect the hot values of each set of key columns in a single pass over ``df``.

    Each hot key fills a minimum fraction of a partition, so the number of shuffle partitions bounds
    how many rows are collected to the driver.
    """
    max_hot_keys = math.ceil(shuffle_partitions(df.sparkSession) / HOT_LOAD)
    max_rows = 1 + max_hot_keys * len(key_sets)
    # All rows share the hash at position 0, so its count is the sample size.
    hashes = array(lit(0), *[xxhash64(*keys) for keys in key_sets])
    counts_df = (
        df.sample(SAMPLED_SHARE, seed=0)
        .select(posexplode(hashes).alias("place", "hash"))
        .groupBy("place", "hash")
        .count()
        .where(f"count >= {MIN_SAMPLED_ROWS}")
    )
    top_counts = (
        counts_df.coalesce(MERGING_TASKS).orderBy(desc("count"), "place").take(max_rows)
    )

    hot_hashes = [defaultdict(list) for _ in key_sets]
    for position, key_hash, count in top_counts[1:]:
        skew_ratio = max_hot_keys * count / top_counts[0]["count"]
        if skew_ratio > 1:
            # Powers of two limit the number of hash lists; doubling allows for uneven salts.
            num_salts = 2 * 2 ** math.ceil(math.log2(skew_ratio))
            hot_hashes[position - 1][num_salts].append(key_hash)
    return [
        HotKeys(keys, dict(hashes_by_salts))
        for keys, hashes_by_salts in zip(key_sets, hot_hashes)
    ]
