"""Queries for the dashboard's sales panels.

Panels that take ``measures`` (see ``rollup``) expect them to be pre-filtered to the time range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    date_format,
    date_trunc,
    dayofweek,
    desc,
    desc_nulls_first,
    rpad,
    try_divide,
    when,
)

from shoptrail.functions.events import (
    PURCHASE,
    in_categories,
    is_event_type,
    tier_label,
)
from shoptrail.functions.numbers import coalesce_zero, percentage
from shoptrail.operators.ranking import rank_top_n

LIVE_PURCHASES_LIMIT = 10

TREND_HOURS = 3


def _sum_for_purchases(measure: str) -> Column:
    return F.sum(when(is_event_type(PURCHASE), col(measure)))


def _truncate_event_time(unit: str) -> Column:
    return date_trunc(unit, "event_time").alias(f"{unit}_start")


def conversion_rate(measures: DataFrame) -> DataFrame:
    """Return one row with total events, total purchases and the conversion percentage."""
    return measures.agg(
        coalesce_zero(F.sum("events")).alias("total_events"),
        coalesce_zero(_sum_for_purchases("events")).alias("total_purchases"),
    ).withColumn(
        "conversion_pct", percentage(col("total_purchases"), col("total_events"))
    )


def conversion_by(measures: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate events, purchases, conversion and revenue by ``group_key``. Supports streaming."""
    event_count = F.sum("events")
    purchase_count = coalesce_zero(_sum_for_purchases("events"))
    return measures.groupBy(group_key).agg(
        event_count.alias("events"),
        purchase_count.alias("purchases"),
        percentage(purchase_count, event_count).alias("conversion_pct"),
        _sum_for_purchases("price_sum").alias("revenue"),
    )


def monthly_conversion(measures: DataFrame) -> DataFrame:
    return conversion_by(measures, _truncate_event_time("month")).orderBy("month_start")


def brand_share(measures: DataFrame, limit: int = 8) -> DataFrame:
    """Return the top brands by purchase count."""
    purchase_counts = (
        measures.where(is_event_type(PURCHASE) & col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.sum("events").alias("purchases"))
    )
    return rank_top_n(
        purchase_counts, [desc("purchases"), asc("brand")], limit, "brand_rank"
    )


def monthly_revenue(measures: DataFrame) -> DataFrame:
    return (
        measures.where(is_event_type(PURCHASE))
        .groupBy(_truncate_event_time("month"))
        .agg(F.sum("price_sum").alias("revenue"))
        .orderBy("month_start")
    )


def price_tiers(
    measures: DataFrame, categories: Sequence[str] | None = None
) -> DataFrame:
    """Count purchases per price tier in the selected categories."""
    return (
        measures.where(is_event_type(PURCHASE) & in_categories(categories))
        .groupBy("tier")
        .agg(F.sum("events").alias("purchases"))
        .select(tier_label(col("tier")).alias("price_tier"), "purchases")
        .orderBy("price_tier")
    )


def revenue_by_category(measures: DataFrame) -> DataFrame:
    return (
        measures.where(is_event_type(PURCHASE) & in_categories(None))
        .groupBy(col("category_level1").alias("category"))
        .agg(F.sum("price_sum").alias("revenue"))
    )


def category_revenue(measures: DataFrame, categories: int = 7) -> DataFrame:
    """Return the top categories by revenue. Null revenue (no priced purchases) ranks first."""
    sort_order = [desc_nulls_first("revenue"), asc("category")]
    return rank_top_n(
        revenue_by_category(measures), sort_order, categories, "revenue_rank"
    )


def events_by_weekday(measures: DataFrame) -> DataFrame:
    """Count events per weekday (0 = Sunday), with day names right-padded to equal width."""
    return (
        measures.groupBy((dayofweek("event_time") - 1).alias("dow_index"))
        .agg(
            rpad(date_format(F.min("event_time"), "EEEE"), 9, " ").alias("day_name"),
            F.sum("events").alias("events"),
        )
        .orderBy("dow_index")
    )


def hourly_prices(measures: DataFrame) -> DataFrame:
    """Compute the average and maximum price for each hour with purchases. Supports streaming."""
    return (
        measures.where(is_event_type(PURCHASE) & col("event_time").isNotNull())
        .groupBy(_truncate_event_time("hour"))
        .agg(
            try_divide(F.sum("price_sum"), F.sum("priced_events")).alias("avg_price"),
            F.max("price_max").alias("max_price"),
        )
    )


def with_price_trends(hourly_df: DataFrame) -> DataFrame:
    """Add a rolling average and maximum over the last hours with purchases, regardless of gaps.

    The window is unpartitioned because its input is bounded at 8,760 rows per year.
    """
    trend_window = Window.orderBy("hour_start").rowsBetween(1 - TREND_HOURS, 0)
    return hourly_df.withColumns(
        {
            "avg_trend": avg("avg_price").over(trend_window),
            "peak_trend": F.max("max_price").over(trend_window),
        }
    )


def price_volatility(measures: DataFrame) -> DataFrame:
    """Return hourly prices with their trends. Requires measures at hourly grain or finer."""
    return with_price_trends(hourly_prices(measures)).orderBy("hour_start")


def live_purchases(events: DataFrame, limit: int = LIVE_PURCHASES_LIMIT) -> DataFrame:
    """Return the latest purchases. A null ``event_time`` ranks as most recent."""
    detail_cols = ["brand", "price", "category_level2"]
    sort_order = [desc_nulls_first("event_time"), *map(asc_nulls_last, detail_cols)]
    purchases_df = events.where(is_event_type(PURCHASE)).select(
        "event_time", *detail_cols
    )
    return rank_top_n(purchases_df, sort_order, limit, "recency").select(
        "recency", *purchases_df.columns
    )


def category_values(events: DataFrame) -> DataFrame:
    """Return the distinct values for the dashboard's category filter."""
    categorized_events = events.where(in_categories(None))
    return categorized_events.select(
        col("category_level1").alias("category")
    ).distinct()
