"""Holdout splits, cross-validation folds and class weights."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, try_divide, when

from shoptrail.functions.draws import uniform_draw
from shoptrail.operators.ranking import number_rows

SEED = 42


def with_holdout(
    examples: DataFrame, every_nth: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a stratified ``held_out`` flag on 1/``every_nth`` of each label's rows, within one row.

    Rows are ordered within each label by a seeded hash of their values, and every nth is held out.
    The split is therefore independent of input order, and duplicates can't skew the proportions.
    """
    hashed = examples.withColumn("_draw", uniform_draw(seed, *examples.columns))
    numbered = number_rows(hashed, ["label", "_draw", *examples.columns], "_turn")
    return numbered.select(
        *examples.columns, (col("_turn") % every_nth == 0).alias("held_out")
    )


def session_fold(num_folds: int, seed: int = SEED) -> Column:
    """Return a zero-based fold index per session, so its shared label can't leak across folds."""
    return floor(uniform_draw(seed, "user_session") * num_folds).cast("int")


def label_counts(examples: DataFrame) -> dict[int, int]:
    return dict(examples.groupBy("label").count().collect())


def balanced_weight(counts: Mapping[int, int]) -> Column:
    """Return class weights from ``label_counts`` that give both labels the same total weight."""
    total = sum(counts.values())
    class_count = when(col("label") == 1, counts.get(1, 0)).otherwise(counts.get(0, 0))
    return try_divide(lit(total), class_count * 2.0)
