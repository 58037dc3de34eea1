"""Queries for individual dashboard panels and for the full dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import dashboard, panels, rollup
from shoptrail.model import predictions
from shoptrail.period import Days, Period
from shoptrail.plans.defaults import CATEGORIES, PERIOD, WHOLE_DAYS
from shoptrail.schemas import CART_SCORES, RAW_EVENTS
from shoptrail.session import checkpoint_to_shared_folder
from shoptrail.warehouse import Warehouse


def _load_measures(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    return rollup.as_measures(Warehouse(spark, data_dir).events(period))


def conversion_rate(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Return the percentage of the period's events that are purchases."""
    return panels.conversion_rate(_load_measures(spark, data_dir, period))


def brand_share(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Rank the top eight brands by purchase count in the period."""
    return panels.brand_share(_load_measures(spark, data_dir, period))


def monthly_revenue(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Sum the period's revenue by calendar month."""
    return panels.monthly_revenue(_load_measures(spark, data_dir, period))


def price_tiers(
    spark: SparkSession,
    data_dir: str,
    period: Period = PERIOD,
    categories: Sequence[str] | None = CATEGORIES,
) -> DataFrame:
    """Count the period's purchases in the selected categories by price tier."""
    return panels.price_tiers(_load_measures(spark, data_dir, period), categories)


def category_revenue(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Rank the seven top-level categories with the highest revenue in the period."""
    return panels.category_revenue(_load_measures(spark, data_dir, period))


def events_by_weekday(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Count the period's events by day of the week."""
    return panels.events_by_weekday(_load_measures(spark, data_dir, period))


def price_volatility(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Compute the hourly mean and maximum purchase price, smoothed over three hourly buckets."""
    return panels.price_volatility(_load_measures(spark, data_dir, period))


def live_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten latest purchases, regardless of the dashboard's selected period."""
    return panels.live_purchases(Warehouse(spark, data_dir).events())


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-level categories available in the dashboard's category filter."""
    return panels.category_values(Warehouse(spark, data_dir).events())


def live_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score log's row count and its latest probability, prediction and price."""
    scores_df = Warehouse(spark, data_dir).read(CART_SCORES)
    return predictions.live_prediction(predictions.build_log_entries(scores_df))


def dashboard_refresh_job(
    spark: SparkSession,
    data_dir: str,
    period: Period = PERIOD,
    categories: Sequence[str] | None = CATEGORIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish all ten panels as tables, and return each published row's label and main metric."""
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, out_dir)
    log_df = predictions.build_log_entries(source.read(CART_SCORES))
    return dashboard.summarize_panels(
        dashboard.refresh_dashboard(source, log_df, target, period, categories)
    )


def daily_dashboard_rollup(
    spark: SparkSession,
    data_dir: str,
    days: Days | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Store a daily rollup of the panels' measures, so date range queries need not scan events.

    If ``days`` is given, only those dates are overwritten.
    """
    table = Warehouse(spark, out_dir).table(rollup.DAILY_ROLLUP)
    rollup.refresh_daily_rollup(
        Warehouse(spark, data_dir).table(RAW_EVENTS), table, days
    )
    return table.read()


def dashboard_from_rollup(
    spark: SparkSession,
    data_dir: str,
    days: Days = WHOLE_DAYS,
    categories: Sequence[str] | None = CATEGORIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute the six count and revenue panels for a date range from the stored daily rollup.

    The rollup is built first if it is missing from ``out_dir``; after that, no events are read.
    """
    table = rollup.get_or_create_daily_rollup(
        Warehouse(spark, out_dir), Warehouse(spark, data_dir)
    )
    measures_df = rollup.read_rollup_measures(table, days)
    return dashboard.summarize_panels(
        dashboard.build_additive_panels(
            checkpoint_to_shared_folder(measures_df), categories
        )
    )
