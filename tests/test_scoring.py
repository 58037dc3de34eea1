"""Tests for tree evaluation, using root-to-leaf traversal as the reference."""

import math
import tracemalloc
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shoptrail.model import forest, scoring
from shoptrail.model.bundle import PurchaseModel
from shoptrail.model.encoding import Feature, fit_scaler, build_input_vector
from shoptrail.model.forest import Forest
from shoptrail.model.training import BoostingParams
from shoptrail.warehouse import Warehouse
from tests.awkward import random_tree
from tests.support import assert_same_rows, make_df

FEATURE_NAMES = ["a", "b", "rarely_set", "unused"]


def traverse_tree(nodes: list[dict], row: list[float]) -> float:
    node = nodes[0]
    while node["leaf_value"] is None:
        value = row[FEATURE_NAMES.index(node["feature_name"])]
        goes_left = (
            node["missing_left"] if math.isnan(value) else value <= node["threshold"]
        )
        node = nodes[node["left_node" if goes_left else "right_node"]]
    return node["leaf_value"]


@pytest.mark.parametrize("leaves", [1, 2, 31, 32, 33, 64, 65, 400])
@pytest.mark.parametrize("mask_bytes", [forest.MASK_BYTES, -1])
def test_log_odds_match_reference_traversal_for_any_tree_size(
    monkeypatch, leaves, mask_bytes
):
    monkeypatch.setattr(forest, "MASK_BYTES", mask_bytes)
    rng = Random(leaves)
    sizes = [leaves, *(rng.randint(1, leaves) for _ in range(11))]
    trees = [random_tree(rng, FEATURE_NAMES[:3], size) for size in sizes]
    values = [math.nan, math.inf, -math.inf, -0.513, -0.0, 0.25, 0.5, 5.0, 12.5]
    values_per_feature = [values, values, values + [-9.0] * 30, values]
    rows = [
        [rng.choice(candidates) for candidates in values_per_feature]
        for _ in range(600)
    ]
    stages = [1, 5, 12, 50]
    expected = [
        [sum(traverse_tree(tree, row) for tree in trees[:count]) for count in stages]
        for row in rows
    ]
    assert Forest(trees, FEATURE_NAMES).log_odds(
        np.array(rows), stages
    ) == pytest.approx(np.array(expected))


def test_one_stage_per_tree_avoids_quadratic_memory():
    rng, row = Random(0), [0.25, 5.0, math.nan, 0.5]
    trees = [random_tree(rng, FEATURE_NAMES[:3], 2) for _ in range(2_000)]
    model = Forest(trees, FEATURE_NAMES)
    tracemalloc.start()
    (log_odds,) = model.log_odds(np.array([row]), range(len(trees) + 1))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert log_odds == pytest.approx(
        np.cumsum([0, *(traverse_tree(tree, row) for tree in trees)])
    )
    assert peak_bytes < len(trees) ** 2


def test_rejects_trees_with_unknown_features():
    with pytest.raises(ValueError, match="lacks.*stranger"):
        Forest([random_tree(Random(0), ["stranger"], 2)], FEATURE_NAMES)


def test_model_size_is_validated_before_broadcast(spark, awkward_dir, monkeypatch):
    warehouse = Warehouse(spark, awkward_dir)
    model = PurchaseModel.load(warehouse)
    with pytest.raises(ValueError, match="between 1 and"):
        scoring.Scorer(replace(model, trees=model.trees.limit(0)))
    with pytest.raises(ValueError, match="too large"):
        BoostingParams(max_depth=20)
    monkeypatch.setattr(scoring, "MAX_NODES", 100)
    with pytest.raises(ValueError, match="between 1 and 100 nodes"):
        scoring.Scorer(model)


def test_input_vector_encodes_unseen_categories_as_zero_and_preserves_numeric_nulls(
    spark,
):
    features = [
        Feature("price", 10.0, 4.0),
        Feature("category_level1_a.b `c`"),
        Feature("retired_feature", 1.0, 0.0),
    ]
    rows = [(12.0, "a.b `c`"), (None, "unseen"), (10.0, None)]
    carts = make_df(spark, "price double, category_level1 string", rows)
    vectors = [
        vector for (vector,) in carts.select(build_input_vector(features)).collect()
    ]
    assert vectors == [[0.5, 1.0, -1.0], [None, 0.0, -1.0], [0.0, 0.0, -1.0]]


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_features(spark):
    carts = spark.range(1000).select(
        lit(0.1).alias("price"),
        (col("id") % 2 * 4).alias("user_activity_count"),
        lit(None).cast("bigint").alias("category_popularity"),
    )
    assert_same_rows(
        fit_scaler(carts),
        [
            ("price", 1000, 0.1, 1.0),
            ("user_activity_count", 1000, 2.0, 2.0),
            ("category_popularity", 0, None, None),
        ],
    )
