"""Tests for intermediate result paths, time zone independence and recovery from executor loss."""

from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import Mock

import pytest

from shoptrail.period import Period
from shoptrail.plans.dashboard import price_volatility
from shoptrail.plans.ingestion import cart_purchase_extract
from shoptrail.plans.sql import load_sql
from shoptrail.session import cached, new_temp_path, run_concurrently, shared_folder
from tests.support import assert_matches_sql


def make_mock_session(master: str, **settings: str) -> Mock:
    spark = Mock()
    spark.conf.get = settings.get
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_temp_paths_use_configured_checkpoint_dir():
    spark = make_mock_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_temp_path(spark, "tables").startswith("hdfs:///shared/shoptrail/tables-")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_only_local_mode_falls_back_to_temp_dir():
    assert Path(shared_folder(make_mock_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_session("yarn"))


def test_result_survives_executor_loss(spark, batched_dir):
    ranked = cart_purchase_extract(spark, batched_dir)
    sql = load_sql("cart_purchase_extract")
    assert_matches_sql(ranked, batched_dir, sql)

    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)
    assert_matches_sql(ranked, batched_dir, sql)


def test_results_are_independent_of_session_time_zone(spark, awkward_dir, set_conf):
    set_conf({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    result = price_volatility(spark, awkward_dir)
    assert_matches_sql(result, awkward_dir, load_sql("price_volatility"))


def test_period_uses_utc_dates_and_rejects_end_before_start():
    just_after_midnight = datetime(2024, 7, 2, 1, tzinfo=timezone(timedelta(hours=2)))
    assert Period(just_after_midnight, datetime(2024, 7, 3)).days.first.day == 1
    with pytest.raises(ValueError):
        Period(datetime(2024, 7, 3), just_after_midnight)


def test_concurrent_job_failure_propagates_and_releases_cache(spark):
    df, results = spark.range(10), []
    with pytest.raises(ZeroDivisionError), cached(df):
        run_concurrently(spark, [lambda: 1 / 0, lambda: results.append(df.count())])
    assert results == [10] and not df.is_cached
