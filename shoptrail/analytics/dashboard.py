"""Refresh all dashboard panels in one job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_format,
    desc,
    isnull,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from shoptrail.analytics import panels
from shoptrail.analytics.rollup import as_measures, roll_up
from shoptrail.functions.events import PURCHASE, is_event_type
from shoptrail.model.predictions import live_prediction
from shoptrail.period import Period
from shoptrail.schemas import TableSpec
from shoptrail.session import checkpoint_to_shared_folder, run_concurrently
from shoptrail.sinks.database import Database
from shoptrail.warehouse import Warehouse


def build_additive_panels(
    measures: DataFrame, categories: Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Build the count and revenue panels, which only require measures at daily grain."""
    return {
        "conversion_rate": panels.conversion_rate(measures),
        "brand_share": panels.brand_share(measures),
        "monthly_revenue": panels.monthly_revenue(measures),
        "price_tiers": panels.price_tiers(measures, categories),
        "category_revenue": panels.category_revenue(measures),
        "events_by_weekday": panels.events_by_weekday(measures),
    }


def refresh_dashboard(
    source: Warehouse,
    score_log: DataFrame,
    target: Warehouse,
    period: Period,
    categories: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite each panel's table in ``target`` and return the tables by name.

    Eight panels share an hourly rollup built from one scan. Brand and tier are retained only for
    purchases within ``period``, which keeps the rollup small. The rollup also provides a lower time
    bound for the latest purchases, so their scan skips all earlier files.
    """
    events = source.events()
    in_period = period.holds("event_time")
    purchase_dimensions = {
        name: when(in_period & is_event_type(PURCHASE), col(name))
        for name in ("brand", "tier")
    }
    measures = as_measures(events).withColumns(
        {**purchase_dimensions, "is_shown": in_period}
    )
    hourly_rollup = checkpoint_to_shared_folder(roll_up(measures, "hour", "is_shown"))
    panel_dfs = {
        **build_additive_panels(hourly_rollup.where("is_shown"), categories),
        "price_volatility": panels.price_volatility(hourly_rollup.where("is_shown")),
        "live_purchases": panels.live_purchases(
            events.where(_recent_purchases_filter(hourly_rollup))
        ),
        "category_values": panels.category_values(hourly_rollup),
        "live_prediction": live_prediction(score_log),
    }
    writes = [
        partial(target.publish, TableSpec(name, dict(df.dtypes)), df)
        for name, df in panel_dfs.items()
    ]
    return dict(zip(panel_dfs, run_concurrently(target.spark, writes)))


def _recent_purchases_filter(hourly_rollup: DataFrame) -> Column:
    """Build an ``event_time`` predicate that narrows the scan for the latest purchases."""
    purchase_hours = hourly_rollup.where(is_event_type(PURCHASE)).select(
        unix_seconds("event_time").alias("hour")
    )
    # Each row represents at least one purchase, so the latest N rows cover the latest N purchases.
    latest_rows = (
        purchase_hours.dropna().orderBy(desc("hour")).take(panels.LIVE_PURCHASES_LIMIT)
    )
    lower_bound = timestamp_seconds(lit(latest_rows[-1].hour if latest_rows else 0))
    return isnull("event_time") | (col("event_time") >= lower_bound)


def copy_to_database(panel_dfs: Mapping[str, DataFrame], database: Database) -> None:
    """Overwrite each panel's ``panel_<name>`` database table for use by a BI tool."""
    for name, df in panel_dfs.items():
        database.replace(TableSpec(f"panel_{name}", dict(df.dtypes)), df)


def summarize_panels(panel_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the panels in long format, with labels in ``item`` and main metrics in ``amount``."""
    summary_columns = {
        "conversion_rate": (lit("all"), col("conversion_pct")),
        "brand_share": (col("brand"), col("purchases")),
        "monthly_revenue": (date_format("month_start", "yyyy-MM"), col("revenue")),
        "price_tiers": (col("price_tier"), col("purchases")),
        "category_revenue": (col("category"), col("revenue")),
        "events_by_weekday": (col("dow_index"), col("events")),
        "price_volatility": (
            date_format("hour_start", "yyyy-MM-dd HH"),
            col("avg_trend"),
        ),
        "live_purchases": (col("recency"), col("price")),
        "category_values": (col("category"), lit(None)),
        "live_prediction": (lit("all"), col("probability")),
    }
    summary_dfs = [
        panel_dfs[name].select(
            lit(name).alias("panel"),
            item.cast("string").alias("item"),
            amount.cast("double").alias("amount"),
        )
        for name, (item, amount) in summary_columns.items()
        if name in panel_dfs
    ]
    return reduce(DataFrame.unionByName, summary_dfs)
