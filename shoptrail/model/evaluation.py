"""Binary classification metrics. ``cases`` must have a ``probability`` and a 0/1 ``label``."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    spark_partition_id,
    struct,
    trunc,
    try_divide,
    when,
)

from shoptrail.functions.numbers import coalesce_zero, ratio_or_zero
from shoptrail.model.predictions import THRESHOLD, predicts_purchase
from shoptrail.operators.running import preceding_rows_window

METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")
AUC_COLUMNS = {"positives": "bigint", "negatives": "bigint", "auc": "double"}


class ConfusionMatrix(NamedTuple):
    """Counts of true positives, false positives, false negatives and true negatives."""

    tp: Column
    fp: Column
    fn: Column
    tn: Column

    @classmethod
    def columns(cls) -> ConfusionMatrix:
        return cls(*map(col, cls._fields))

    @property
    def support(self) -> Column:
        return self.tp + self.fn

    def measures(self) -> list[Column]:
        """Return precision, recall and F1, each defaulting to 0 when undefined."""
        return [
            ratio_or_zero(self.tp, self.tp + self.fp),
            ratio_or_zero(self.tp, self.support),
            ratio_or_zero(2 * self.tp, 2 * self.tp + self.fp + self.fn),
        ]


def _bucketize_probability(edges: Sequence[float]) -> Column:
    """Return the bucket index: the number of edges at or below the probability.

    Scaling and flooring would put some boundary values in the wrong bucket.
    """
    return sum((col("probability") >= edge).cast("int") for edge in edges)


def _alias_metrics(metrics: Sequence[Column]) -> list[Column]:
    return [
        value.cast("double").alias(name) for name, value in zip(METRIC_COLUMNS, metrics)
    ]


def confusion_counts(cases: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Return a row of ``ConfusionMatrix`` counts per threshold, with a zero-based ``threshold_no``.

    Thresholds must be in ascending order. Cases are aggregated only once, by probability bucket.
    """
    cells = cases.groupBy(
        "label", _bucketize_probability(thresholds).alias("reached")
    ).count()
    indexes = explode(sequence(lit(0), lit(len(thresholds) - 1))).alias("threshold_no")

    def count(label: int, predicted: bool) -> Column:
        def add_cell(acc: Column, cell: Column) -> Column:
            predicts_positive = cell["reached"] > col("threshold_no")
            is_match = (cell["label"] == label) & (predicts_positive == predicted)
            return acc + when(is_match, cell["count"]).otherwise(0)

        return aggregate("cells", lit(0).cast("bigint"), add_cell)

    matrix = ConfusionMatrix(
        count(1, True), count(0, True), count(1, False), count(0, False)
    )
    return (
        cells.agg(collect_list(struct("*")).alias("cells"))
        .select("cells", indexes)
        .select(
            "threshold_no",
            *[value.alias(name) for name, value in matrix._asdict().items()],
        )
    )


def classification_report(cases: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Report per-class precision, recall, F1 and support, accuracy, and macro/weighted averages."""
    pos = ConfusionMatrix.columns()
    neg = ConfusionMatrix(tp=pos.tn, fp=pos.fn, fn=pos.fp, tn=pos.tp)
    total = pos.support + neg.support
    metric_pairs = list(zip(neg.measures(), pos.measures()))
    weighted = [
        ratio_or_zero(a * neg.support + b * pos.support, total) for a, b in metric_pairs
    ]
    entries = [
        ("0", neg.measures(), neg.support),
        ("1", pos.measures(), pos.support),
        (
            "accuracy",
            [lit(None), lit(None), ratio_or_zero(pos.tp + pos.tn, total)],
            total,
        ),
        ("macro avg", [(a + b) / 2 for a, b in metric_pairs], total),
        ("weighted avg", weighted, total),
    ]
    rows = [
        struct(
            lit(name).alias("row_name"),
            *_alias_metrics(metrics),
            support.alias("support"),
        )
        for name, metrics, support in entries
    ]
    return confusion_counts(cases, [threshold]).select(inline(array(*rows)))


def threshold_sweep(
    cases: DataFrame, percents: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at each threshold, given in percent."""
    percents = sorted(percents)
    return confusion_counts(cases, [percent / 100 for percent in percents]).select(
        lit(percents)[col("threshold_no")].alias("threshold_pct"),
        *ConfusionMatrix.columns(),
        *_alias_metrics(ConfusionMatrix.columns().measures()),
    )


def calibration_bins(cases: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute predicted and observed purchase rates and the Brier score per equal-width bin."""
    bin_index = _bucketize_probability(
        [i / num_bins for i in range(1, num_bins)]
    ).alias("band")
    return cases.groupBy(bin_index).agg(
        F.count("*").alias("cases"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("purchase_rate"),
        avg((col("probability") - col("label")) ** 2).alias("brier"),
    )


def compute_classification_metrics(
    cases: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Compute ``positives``, ``negatives``, ``accuracy`` and the exact ROC ``auc`` per group.

    The AUC is the fraction of correctly ranked (positive, negative) pairs, with ties counting as
    half. Pairs are never materialised: cases are counted per distinct probability and then
    range-partitioned. A positive outranks the lower-scored negatives in its own partition and
    all negatives in earlier partitions.
    """
    is_correct = predicts_purchase(col("probability"), threshold) == col("label")
    counts_by_score = cases.groupBy(*by, "probability").agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
        count_if(is_correct).alias("right"),
    )
    totals = [
        coalesce_zero(F.sum(name)).alias(name)
        for name in ("positives", "negatives", "right")
    ]
    # Use doubles because pair counts overflow 64-bit integers long before row counts do.
    positives = col("positives").cast("double")
    negatives = col("negatives")

    def sum_prior_negatives(partition_cols: Sequence[str], order_col: str) -> Column:
        return coalesce_zero(
            F.sum(negatives).over(preceding_rows_window(partition_cols, order_col))
        )

    outranked_in_partition = (
        sum_prior_negatives([*by, "range"], "probability") + negatives / 2
    )
    return (
        counts_by_score.repartitionByRange(*by, "probability")
        .withColumn("range", spark_partition_id())
        .withColumn("wins", positives * outranked_in_partition)
        .groupBy(*by, "range")
        .agg(*totals, F.sum("wins").alias("wins"))
        .withColumn("wins", col("wins") + positives * sum_prior_negatives(by, "range"))
        .groupBy(*by)
        .agg(*totals, F.sum("wins").alias("wins"))
        .select(
            *by,
            "positives",
            "negatives",
            try_divide("right", positives + negatives).alias("accuracy"),
            try_divide("wins", positives * negatives).alias("auc"),
        )
    )


def roc_auc(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact area under the ROC curve, which is null unless both labels are present."""
    return compute_classification_metrics(cases, by).drop("accuracy")


def compute_weekly_metrics(cases: DataFrame) -> DataFrame:
    """Compute accuracy and ROC AUC per week of ``scored_at``. Weeks start on Monday."""
    weekly_cases = cases.withColumn("week_start", trunc("scored_at", "week"))
    case_count = (col("positives") + col("negatives")).alias("cases")
    metrics = compute_classification_metrics(weekly_cases, ["week_start"])
    return metrics.select("week_start", case_count, "positives", "accuracy", "auc")
