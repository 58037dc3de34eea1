"""Deterministic pseudorandom values derived from a seed and a row's key columns.

Unlike ``rand()``, they are stable across repartitioning, task retries and reruns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    md5,
    regexp_replace,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)


def uniform_draw(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and key columns to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(2**53)


def name_based_uuid(*key_cols: Column | str) -> Column:
    """Return a lowercase version 3 UUID derived from the key columns."""
    digest = md5(to_json(struct(*key_cols)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
