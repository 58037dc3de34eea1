"""Tests that each query with reference SQL matches it on real, edge-case and empty tables."""

import re

import pytest

from shoptrail.operators import joins, skew
from shoptrail.plans import catalog
from shoptrail.plans.sql import has_sql, load_sql
from tests.support import assert_matches_sql, data_dir, get_physical_plan

QUERIES = {name: query for name, query in catalog().items() if has_sql(name)}
SKEW_AWARE = [
    "cart_feature_lookup",
    "cart_purchase_extract",
    "export_window_shift",
    "stream_cart_outcomes",
    "stream_online_features",
    "training_set",
]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["shop", "awkward", "empty"])
def test_query_matches_reference_sql(
    spark, awkward_dir, empty_dir, side_by_side, tables, name
):
    data_dirs = {
        "shop": data_dir("sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def check_query(tables, name):
        result = QUERIES[name](spark, data_dirs[tables])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
        )
        assert_matches_sql(result, data_dirs[tables], load_sql(name))

    side_by_side(check_query)


@pytest.mark.parametrize("name", SKEW_AWARE)
def test_query_matches_reference_sql_with_hot_keys(
    spark, batched_dir, monkeypatch, side_by_side, name
):
    """These tables are too small to have hot keys, so treat nearly every repeated key as hot."""
    monkeypatch.setattr(skew, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(skew, "MIN_SAMPLED_ROWS", 3)
    monkeypatch.setattr(skew, "HOT_LOAD", 0.1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)

    def check_query(name):
        assert_matches_sql(
            QUERIES[name](spark, batched_dir), batched_dir, load_sql(name)
        )

    side_by_side(check_query)
