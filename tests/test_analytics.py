"""Tests for what single-run SQL comparisons miss: reruns, parameters, estimates and query plans."""

import math
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from shoptrail.analytics import customers, panels, rollup
from shoptrail.functions.numbers import percentage
from shoptrail.model.predictions import append_to_log, number_log_entries
from shoptrail.period import Days, Period
from shoptrail.plans import dashboard, ingestion, tables
from shoptrail.plans.defaults import FEATURES_BUILT_AT
from shoptrail.plans.sql import resolve_dependencies, load_sql
from shoptrail.schemas import CART_SCORES, RAW_EVENTS, SCORE_LOG, TOPIC_MESSAGES
from shoptrail.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    make_event,
    make_df,
    messages,
    payload,
    collect_rows,
    sql_rows,
)


def query_period_events(folder: str, statement: str) -> list[tuple]:
    return sql_rows(
        folder, resolve_dependencies(f"-- uses: period_events\n{statement}")
    )


@pytest.fixture(params=["shop", "awkward"])
def folder(request, awkward_dir):
    return data_dir("sf0.1") if request.param == "shop" else awkward_dir


def test_percentage_rounds_half_up(spark):
    counts = make_df(
        spark, "part bigint, whole bigint", [(201, 20_000), (1, 32), (2, 3), (0, 0)]
    )
    percentages = counts.select(percentage(col("part"), col("whole")))
    assert collect_rows(percentages) == [(1.01,), (3.13,), (66.67,), (None,)]


def test_category_with_null_revenue_ranks_first(spark):
    prices = {"b": 5.0, "a": 5.0, "z": None, "c": 9.0}
    purchases = [
        make_event("purchase", code=code, price=price) for code, price in prices.items()
    ]
    events = make_df(spark, RAW_EVENTS, purchases)
    top_categories = panels.category_revenue(rollup.as_measures(events), categories=3)
    assert_same_rows(top_categories, [("z", None, 1), ("c", 9.0, 2), ("a", 5.0, 3)])


def test_selecting_all_categories_excludes_only_nulls(spark, awkward_dir):
    actual = ingestion.time_range_extract(spark, awkward_dir, categories=None)
    expected = query_period_events(
        awkward_dir, "FROM period_events WHERE category_level1 NOTNULL"
    )
    assert_same_rows(actual, expected)
    assert ingestion.time_range_extract(spark, awkward_dir, categories=[]).isEmpty()


def test_panel_uses_column_pruning_and_predicate_pushdown(spark, awkward_dir, capsys):
    dashboard.brand_share(spark, awkward_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<event_time:timestamp,event_type:string,brand:string>"
        in plan
    )
    pushed = re.search("PushedFilters: .*", plan)[0]
    assert (
        "EqualTo(event_type,purchase)" in pushed
        and "LessThanOrEqual(event_time" in pushed
    )
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "query",
    [
        dashboard.dashboard_refresh_job,
        tables.analytics_tables_build,
        tables.customer_features_refresh,
        tables.latest_prediction_merge,
        ingestion.message_backfill,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, side_by_side, query):
    def check(query):
        out_dir = Warehouse(spark).root
        query(spark, awkward_dir, out_dir=out_dir)
        rerun_result = query(spark, awkward_dir, out_dir=out_dir)
        assert_same_rows(rerun_result, sql_rows(awkward_dir, load_sql(query.__name__)))

    side_by_side(check)


@pytest.mark.parametrize(
    "query",
    [
        ingestion.message_backfill,
        ingestion.message_validation,
        tables.customer_features_refresh,
    ],
)
def test_incremental_topic_load_matches_full_load(
    spark, awkward_dir, side_by_side, query
):
    def check(query):
        full = Warehouse(spark, awkward_dir)
        initial = Warehouse(spark)
        target = Warehouse(spark)
        initial.working_copy(RAW_EVENTS, full)
        subset = full.read(TOPIC_MESSAGES).where(
            "topic_offset < 99000 OR message_id % 4 = 0"
        )
        initial.publish(TOPIC_MESSAGES, subset)
        for source in (initial, full, full):
            result = query(spark, source.root, out_dir=target.root)
        assert_same_rows(result, sql_rows(awkward_dir, load_sql(query.__name__)))

    side_by_side(check)


def test_counts_exceeding_int32_are_preserved_and_logged(spark, warehouse, caplog):
    customers.rebuild_features(
        make_df(spark, RAW_EVENTS, [make_event("view")]), warehouse, at(0)
    )
    aggregates = warehouse.table(customers.CUSTOMER_AGGREGATES)
    aggregates.rewrite(lambda df: df.withColumn("total_events", lit(2**31 - 1)))
    topic = make_df(spark, TOPIC_MESSAGES, messages([payload("view")] * 3))
    features = customers.refresh_features(topic, warehouse, at(1))
    assert collect_rows(features.select("total_events", "view_count")) == [
        (2**31 - 1, 4)
    ]
    assert aggregates.read().first().total_events == 2**31 + 2
    assert "1 sessions have counts beyond 32 bits" in caplog.text


def test_feature_refresh_matches_rebuild_and_skips_unaffected_rows(
    spark, awkward_dir, warehouse
):
    for _rebuild in range(2):
        tables.analytics_tables_build(spark, awkward_dir, out_dir=warehouse.root)
        updated = tables.customer_features_refresh(
            spark, awkward_dir, out_dir=warehouse.root
        )
    features = warehouse.read(customers.CUSTOMER_FEATURES)
    rebuild_sql = resolve_dependencies(
        "-- uses: all_events | customer_summary\nFROM customer_summary"
    )
    assert_same_rows(
        features.select(*customers.FEATURE_COLUMNS), sql_rows(awkward_dir, rebuild_sql)
    )
    unchanged_count = collect_rows(features.select("feature_timestamp")).count(
        (FEATURES_BUILT_AT,)
    )
    assert 0 < unchanged_count == features.count() - updated.count()


def test_panels_from_daily_rollup_match_panels_from_events(spark, awkward_dir):
    from_rollup = dashboard.dashboard_from_rollup(spark, awkward_dir)
    period = Period(datetime(2024, 7, 1), datetime(2024, 12, 31, 23, 59, 59))
    panel_names = {row.panel for row in from_rollup.collect()}
    assert len(panel_names) == 6
    from_events = dashboard.dashboard_refresh_job(spark, awkward_dir, period)
    assert_same_rows(from_rollup, from_events.where(col("panel").isin(panel_names)))


def test_rollup_refresh_for_late_event_rewrites_only_its_date(spark, warehouse):
    facts = warehouse.table(RAW_EVENTS)
    daily = warehouse.table(rollup.DAILY_ROLLUP)
    facts.append(
        make_df(spark, RAW_EVENTS, [make_event("view"), make_event("view", at(86_400))])
    )
    rollup.refresh_daily_rollup(facts, daily)
    day1, day2 = date(2024, 8, 1), date(2024, 8, 2)
    day2_files = daily.read(Days(day2, day2)).inputFiles()
    facts.append(make_df(spark, RAW_EVENTS, [make_event("view")]))
    rollup.refresh_daily_rollup(facts, daily, Days(day1, day1))
    assert_same_rows(
        daily.read().select("event_date", "events"), [(day1, 2), (day2, 1)]
    )
    assert daily.read(Days(day2, day2)).inputFiles() == day2_files


def test_score_log_is_independent_of_batching(spark):
    scores = [(i, at(i // 2), "s", None, i / 10) for i in range(9)]
    for batches in ([scores], [scores[:2], [], scores[2:8], scores[8:]]):
        log = Warehouse(spark).table(SCORE_LOG).create()
        for batch in batches:
            append_to_log(log, make_df(spark, CART_SCORES, batch[::-1]), length=3)
        entries = number_log_entries(log.read()).select("log_no", "probability")
        assert collect_rows(entries) == [(1, 0.6), (2, 0.7), (3, 0.8)]
