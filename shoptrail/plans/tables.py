"""Queries that build or repair stored tables and return the results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.analytics import counters, customers, sales
from shoptrail.model import predictions
from shoptrail.operators.joins import anti_join
from shoptrail.plans.defaults import FEATURES_BUILT_AT, FEATURES_REFRESHED_AT
from shoptrail.schemas import (
    CART_COUNTS,
    CART_SCORES,
    CATEGORY_COUNTERS,
    MINUTE_TOTALS,
    PREDICTIONS,
    SCORE_LOG,
    SESSION_COUNTERS,
    TOPIC_MESSAGES,
)
from shoptrail.sinks.database import Database
from shoptrail.sinks.keyvalue import KeyValueStore
from shoptrail.warehouse import Warehouse


def analytics_tables_build(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = FEATURES_BUILT_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the three analytics tables from the fact table; return their row counts and revenue."""
    target = Warehouse(spark, out_dir)
    sales.build_analytics_tables(Warehouse(spark, data_dir).events(), target, as_of)
    return target.control_totals(
        "table_name",
        sales_per_minute=(sales.SALES_PER_MINUTE, "total_sales"),
        sales_by_category=(sales.SALES_BY_CATEGORY, "total_sales"),
        customer_features=(customers.CUSTOMER_FEATURES, "total_spent"),
    )


def analytics_database_publish(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    as_of: datetime = FEATURES_BUILT_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the three analytics tables to a database, read them back and return their union.

    A missing minute sales table is initialized from the stored minute totals. If ``database`` is
    omitted, the tables are written to ``out_dir`` instead.
    """
    source = Warehouse(spark, data_dir)
    target = database or Warehouse(spark, out_dir)
    minute_table = target.table(sales.PUBLISHED_MINUTES)
    if not minute_table.exists():
        minute_table.replace(
            source.table(MINUTE_TOTALS).read_or_empty().toDF(*minute_table.spec.columns)
        )
    sales.publish_analytics(source.events(), target, as_of)

    minute_sales, category_sales, features = (
        target.read(spec).withColumn("table_name", lit(spec.name.partition(".")[2]))
        for spec in (
            sales.PUBLISHED_MINUTES,
            sales.PUBLISHED_CATEGORIES,
            sales.PUBLISHED_CUSTOMERS,
        )
    )
    select_exprs = ["table_name", "minute AS minute_start", "category", "total_sales"]
    combined_df = minute_sales.unionByName(category_sales, True).unionByName(
        features, True
    )
    return combined_df.selectExpr(*select_exprs, *sales.PUBLISHED_CUSTOMERS.columns)


def sales_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the revenue of every minute with a purchase."""
    return sales.minute_sales(Warehouse(spark, data_dir).events())


def minute_sales_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert minute totals recomputed from the fact table, and report the outcome per minute."""
    source = Warehouse(spark, data_dir)
    totals_table = Warehouse(spark, out_dir).working_copy(MINUTE_TOTALS, source)
    return sales.upsert_minute_totals(totals_table, source.events())


def sales_by_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the all-time revenue of each top-level category."""
    totals = sales.category_sales(Warehouse(spark, data_dir).events())
    return Warehouse(spark, out_dir).publish(sales.SALES_BY_CATEGORY, totals)


def customer_features(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = FEATURES_BUILT_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Store activity and spend features per user and session, with the run timestamp."""
    events = Warehouse(spark, data_dir).events()
    return customers.rebuild_features(events, Warehouse(spark, out_dir), as_of)


def customer_features_refresh(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = FEATURES_BUILT_AT,
    as_of: datetime = FEATURES_REFRESHED_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the customer features from the topic, and return the affected rows.

    If ``out_dir`` has no feature table, it is first built from the fact table as of ``built_at``.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, out_dir)
    specs = customers.CUSTOMER_AGGREGATES, customers.CUSTOMER_FEATURES
    if not all(target.table(spec).exists() for spec in specs):
        customers.rebuild_features(source.events(), target, built_at)
    return customers.refresh_features(source.read(TOPIC_MESSAGES), target, as_of)


def cart_count_by_user(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store: KeyValueStore | None = None,
) -> DataFrame:
    """Rebuild per-user cart counts from the fact table, to recover lost running counters."""
    counts = counters.cart_counts(Warehouse(spark, data_dir).events())
    published_counts = Warehouse(spark, out_dir).publish(CART_COUNTS, counts)
    if store:
        store.put_cart_counts(published_counts)
    return published_counts


def serving_counters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store: KeyValueStore | None = None,
) -> DataFrame:
    """Publish the event counts per session and category code used in online scoring.

    If ``store`` is given, also write them there and delete stale keys: those found only in the
    previous table in ``out_dir``.
    """
    counts = counters.serving_counters(Warehouse(spark, data_dir).events())
    target = Warehouse(spark, out_dir)
    previous_counts = target.table(counters.SERVING_COUNTERS).read_or_empty()
    published_counts = target.publish(counters.SERVING_COUNTERS, counts)
    if store:
        store.put_counters(published_counts)
        store.delete_counters(
            anti_join(previous_counts, published_counts, ["counter_key"])
        )
    return published_counts


def scoring_counters_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the counter tables used in stream scoring, and report how stale they were."""
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, out_dir)
    session_report, category_report = (
        counters.rebuild_counters(target.working_copy(spec, source), source.events())
        for spec in (SESSION_COUNTERS, CATEGORY_COUNTERS)
    )
    return session_report.unionByName(category_report)


def latest_prediction_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each session's latest incoming score, even if the stored prediction is newer."""
    source = Warehouse(spark, data_dir)
    table = Warehouse(spark, out_dir).working_copy(PREDICTIONS, source)
    table.upsert(predictions.get_latest_predictions(source.read(CART_SCORES)))
    return table.read()


def score_log_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append scores to the monitoring log, then retain and return its last 10,000 rows in order."""
    source = Warehouse(spark, data_dir)
    score_log = Warehouse(spark, out_dir).working_copy(SCORE_LOG, source)
    predictions.append_to_log(score_log, source.read(CART_SCORES))
    return predictions.number_log_entries(score_log.read())
