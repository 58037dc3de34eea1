"""Revenue per minute and per category, and the reporting tables for analysts."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_trunc, lit

from shoptrail.analytics.customers import CUSTOMER_FEATURES, rebuild_features
from shoptrail.analytics.panels import revenue_by_category
from shoptrail.analytics.rollup import as_measures
from shoptrail.functions.events import PURCHASE, is_event_type
from shoptrail.operators.joins import lookup
from shoptrail.schemas import TableSpec
from shoptrail.session import checkpoint_to_shared_folder, run_concurrently
from shoptrail.sinks.database import Database
from shoptrail.sinks.tables import Table
from shoptrail.warehouse import Warehouse

SALES_PER_MINUTE = TableSpec(
    "sales_per_minute",
    {"minute": "timestamp", "total_sales": "double"},
    keys=("minute",),
    has_primary_key=True,
)
SALES_BY_CATEGORY = TableSpec(
    "sales_by_category",
    {"category": "string", "total_sales": "double"},
    keys=("category",),
)

# Specs for the three tables as published to the database's ``analytics`` schema.
PUBLISHED_MINUTES, PUBLISHED_CATEGORIES, PUBLISHED_CUSTOMERS = (
    replace(spec, name=f"analytics.{spec.name}")
    for spec in (SALES_PER_MINUTE, SALES_BY_CATEGORY, CUSTOMER_FEATURES)
)


def minute_sales(events: DataFrame) -> DataFrame:
    """Compute revenue for each minute with purchases. Supports streaming."""
    return (
        events.where(is_event_type(PURCHASE) & col("event_time").isNotNull())
        .groupBy(date_trunc("minute", "event_time").alias("minute_start"))
        .agg(F.sum("price").alias("total_sales"))
    )


def category_sales(events: DataFrame) -> DataFrame:
    """Compute revenue per top-level category, including purchases with a null ``event_time``."""
    return revenue_by_category(as_measures(events)).withColumnRenamed(
        "revenue", "total_sales"
    )


def upsert_minute_totals(totals_table: Table, events: DataFrame) -> DataFrame:
    """Upsert per-minute totals recomputed from ``events``, leaving other minutes unchanged.

    Returns the updated table with each minute's ``outcome``: inserted, updated or kept.
    """
    recomputed_totals = checkpoint_to_shared_folder(minute_sales(events))
    existing_minutes = totals_table.read().select(
        "minute_start", lit("updated").alias("outcome")
    )
    upserted_minutes = lookup(
        recomputed_totals.select("minute_start"), existing_minutes, ["minute_start"]
    )
    totals_table.upsert(recomputed_totals)
    outcomes = upserted_minutes.fillna("inserted", "outcome")
    return lookup(totals_table.read(), outcomes, ["minute_start"]).fillna(
        "kept", "outcome"
    )


def build_analytics_tables(
    events: DataFrame, target: Warehouse, as_of: datetime
) -> None:
    """Create or rebuild minute sales, category sales and customer features in ``target``."""
    minute_totals = minute_sales(events).withColumnRenamed("minute_start", "minute")
    writes = [
        partial(target.table(SALES_PER_MINUTE).replace, minute_totals),
        partial(target.table(SALES_BY_CATEGORY).replace, category_sales(events)),
        partial(rebuild_features, events, target, as_of),
    ]
    run_concurrently(target.spark, writes)


def publish_analytics(
    events: DataFrame, target: Database | Warehouse, as_of: datetime
) -> None:
    """Refresh the ``analytics`` schema: upsert per-minute sales and overwrite the other tables.

    All three tables are staged before any write to the target, and each is updated atomically.
    """
    staging = Warehouse(events.sparkSession)
    build_analytics_tables(events, staging, as_of)
    target.table(PUBLISHED_MINUTES).upsert(staging.read(SALES_PER_MINUTE))
    target.table(PUBLISHED_CATEGORIES).replace(staging.read(SALES_BY_CATEGORY))
    target.table(PUBLISHED_CUSTOMERS).replace(staging.read(CUSTOMER_FEATURES))
