"""Boosting on binned blocks matches Spark ML and cleans up its caches and temporary files.

The carts are synthetic: cheap carts and those in two specific categories have higher purchase rates.
"""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from shoptrail.model import blocks, boosting, training
from shoptrail.model.scoring import Scorer
from shoptrail.model.training import BoostingParams, Trainer
from shoptrail.session import checkpoint_to_shared_folder

UNSAMPLED = BoostingParams(rounds=5, row_sampling=1.0, feature_sampling=1.0)


def make_synthetic_carts(spark, num_rows: int, num_categories: int = 6):
    """Generate labeled synthetic carts.

    No numeric feature has more distinct values than bins, so every fit must choose the same bins.
    """
    carts = spark.range(num_rows).selectExpr(
        "id",
        "double(nullif(pmod(hash(id, 1), 9), 0)) price",
        "1 + pmod(hash(id, 2), 7) event_weekday",
        "pmod(hash(id, 3), 30) user_activity_count",
        "pmod(hash(id, 4), 50) category_popularity",
        "nullif(pmod(hash(id, 5), 24), 3) hour",
        "0 is_weekend",
        "string(pmod(hash(id, 6), 3)) category_code",
        "string(nullif(pmod(hash(id, 7), 4), 0)) category_level1",
        f"if(id % 5 = 0, 'last', string(pmod(hash(id, 8), {num_categories}))) category_level2",
    )
    category_effect = (
        "2 * int(category_level1 <=> '2') + 3 * int(category_level2 = 'last')"
    )
    label = f"int(pmod(hash(id, 9), 20) < 10 - coalesce(price, 5) + {category_effect}) label"
    return checkpoint_to_shared_folder(carts.selectExpr("*", label))


def predict_probabilities(model, carts) -> np.ndarray:
    return (
        Scorer(model)
        .score_as_trained(carts)
        .orderBy("id")
        .toArrow()["probability"]
        .to_numpy()
    )


def test_large_dataset_fit_uses_all_rows_without_gbt_classifier(spark, monkeypatch):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("Fitted cart by cart.")
    )
    carts = make_synthetic_carts(spark, 100_000)
    scores = predict_probabilities(
        Trainer(carts).fit(replace(UNSAMPLED, rounds=1, max_depth=2)), carts
    )

    labels = carts.orderBy("id").toArrow()["label"].to_numpy()
    weights = 1 / np.bincount(labels)[labels]
    assert len(set(scores)) == 4
    for score in set(scores):
        positive_rate = np.average(labels, weights=weights * (scores == score))
        assert np.log(score / (1 - score)) == pytest.approx(
            4 * positive_rate - 2, abs=1e-9
        )


@pytest.mark.parametrize(
    ("categories", "limits"),
    [(6, {}), (300, {"MAX_BINS_PER_PASS": 1_500, "ROUNDS_PER_COPY": 2})],
    ids=["few categories", "many categories in several passes"],
)
def test_block_boosting_matches_spark_ml_scores(spark, monkeypatch, categories, limits):
    carts = make_synthetic_carts(spark, 9_000, categories)
    expected = predict_probabilities(Trainer(carts).fit(UNSAMPLED), carts)
    monkeypatch.setattr(training, "MANY_CARTS", 1)
    for name, limit in limits.items():
        monkeypatch.setattr(boosting, name, limit)
    assert len(set(expected)) > 100
    assert predict_probabilities(Trainer(carts).fit(UNSAMPLED), carts) == pytest.approx(
        expected, abs=1e-9
    )


def test_bins_are_equal_frequency_or_one_per_distinct_value():
    quantiles = np.arange(4 * boosting.QUANTILES_PER_BIN + 1.0)
    assert boosting._compute_bin_edges(quantiles, 4).tolist() == [64.5, 128.5, 192.5]
    assert boosting._compute_bin_edges(quantiles.clip(0, 3), 4).tolist() == [
        0.5,
        1.5,
        2.5,
    ]


@pytest.mark.parametrize(
    "setting", ["rounds", "row_sampling", "feature_sampling", "max_bins"]
)
def test_rejects_params_that_allow_no_trees(spark, setting):
    carts = spark.range(3).selectExpr("1d price", "1 label")
    with pytest.raises(ValueError, match="No trees"):
        boosting.fit_boosted_trees(
            carts, ["price"], {}, {1: 0.5}, BoostingParams(**{setting: 0})
        )


def test_rows_are_sampled_independently_per_round():
    (block,) = blocks.build_blocks_by_label(0, np.ones((50_000, 2), np.uint8), {1: 1.0})
    first, repeated, second = (
        blocks.next_round({}, {1: 0.0}, (42, tree_id), 0.8, block)
        for tree_id in (1, 1, 2)
    )
    assert (first.drawn == repeated.drawn).all()
    assert first.drawn.mean() == pytest.approx(0.8, abs=0.01)
    assert (first.drawn & second.drawn).mean() == pytest.approx(0.64, abs=0.01)
    assert (
        blocks.histograms({}, [1], [0, 2], first)[0, blocks.CARTS, 1]
        == first.drawn.sum()
    )


def test_features_are_sampled_independently_per_node():
    candidates = boosting.SplitCandidates([], [10])
    rng = np.random.default_rng(0)
    histogram = np.array([[100.0] * 11, [100.0] * 11, [0.0] * 10 + [50.0]])
    best_splits = [
        candidates.best(histogram, BoostingParams(), rng)[0] for _ in range(2_000)
    ]
    assert best_splits.count(9) / len(best_splits) == pytest.approx(0.8, abs=0.03)


def test_multi_partition_fit_on_identical_rows_cleans_up(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(boosting, "shared_folder", lambda spark: str(tmp_path))
    monkeypatch.setattr(boosting, "ROUNDS_PER_COPY", 1)
    monkeypatch.setattr(boosting, "MAX_TASKS_PER_SUM", 3)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    carts = spark.range(0, 3, 1, 9).selectExpr("1d price", "0 level", "1 label")
    nodes = boosting.fit_boosted_trees(
        carts, ["price"], {"level": 0}, {1: 0.5}, replace(UNSAMPLED, rounds=3)
    )

    expected = [2.0]
    for _ in range(2):
        expected.append(0.4 / (1 + np.exp(sum(expected))))
    assert [node.leaf_value for node in sorted(nodes.collect())] == pytest.approx(
        expected
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    assert not list(Path(tmp_path, "shoptrail").iterdir())
