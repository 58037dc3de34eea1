"""Numeric expressions with explicit handling of nulls and division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    exp,
    greatest,
    lit,
    log1p,
    nullif,
    try_divide,
)


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce_zero(try_divide(numerator, denominator))


def percentage(count: Column, total: Column) -> Column:
    """Return ``100 * count / total`` rounded half up to two decimals, or null if ``total`` is 0.

    Rounds using integer division, because floating-point error can put a tie just below the half.
    """
    basis_points = call_function(
        "div", count * 20_000 + total, nullif(total * 2, lit(0))
    )
    return basis_points / 100


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute numerically stable binary cross-entropy against a 0/1 label or a positive rate."""
    softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    return softplus - label * log_odds
