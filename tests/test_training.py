"""Model training: data leakage, model persistence and performance on held-out carts."""

import inspect
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Row
from pyspark.sql.functions import coalesce, col, lit, transform

from shoptrail.model import selection, training
from shoptrail.model.bundle import PurchaseModel
from shoptrail.model.encoding import NUMERIC_FEATURES, build_input_vector, read_features
from shoptrail.model.features import CART_KEY, build_labelled_examples
from shoptrail.model.recalibration import Correction, fit_recalibration
from shoptrail.model.scoring import Scorer
from shoptrail.model.splits import session_fold, with_holdout
from shoptrail.model.training import (
    COMPACT_PARAMS,
    MISSING_INPUT,
    BoostingParams,
    Trainer,
)
from shoptrail.operators.asof import counts_before
from shoptrail.period import timestamp_literal
from shoptrail.plans import training as plans
from shoptrail.plans.defaults import BACKTEST_CUTOFF
from shoptrail.plans.features import stratified_split
from shoptrail.plans.monitoring import score_recalibration
from shoptrail.plans.sql import resolve_dependencies, load_sql
from shoptrail.schemas import RAW_EVENTS
from shoptrail.session import checkpoint_to_shared_folder
from shoptrail.warehouse import Warehouse
from tests.support import (
    assert_has_all_carts,
    assert_same_rows,
    at,
    data_dir,
    make_event,
    make_df,
    pairwise_auc,
    collect_rows,
    sql_rows,
)

TINY_PARAMS = BoostingParams(rounds=4, max_depth=4, min_leaf_rows=2)
SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def shop_dir():
    return data_dir("sf0.01")


def make_price_sensitive_events(spark, num_carts: int):
    """Generate synthetic events where purchase probability decreases as price increases."""
    events = []
    for i, (price, budget) in enumerate(
        np.random.default_rng(0).random((num_carts, 2)).tolist()
    ):
        event_types = ["cart", "purchase"] if price < budget else ["cart"]
        events += [
            make_event(event_type, at(i), "a.b", user_session=str(i), price=price)
            for event_type in event_types
        ]
    return make_df(spark, RAW_EVENTS, events)


def test_split_is_stratified_with_balanced_class_weights(spark, awkward_dir):
    split = stratified_split(spark, awkward_dir)
    assert_has_all_carts(split, awkward_dir)
    rows = split.collect()
    assert all((row.class_weight is None) == (row.subset == "test") for row in rows)
    train_count = sum(row.subset == "train" for row in rows)
    for label in (0, 1):
        class_rows = [row for row in rows if row.label == label]
        assert (
            abs(sum(row.subset == "test" for row in class_rows) - len(class_rows) / 5)
            < 1
        )
        assert sum(row.class_weight or 0 for row in class_rows) == pytest.approx(
            train_count / 2
        )


def test_holdout_ignores_input_order_and_splits_duplicates_proportionally(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 2000, id, null) place", "int(id % 3 = 0) label"
    )
    held_out = Counter(collect_rows(with_holdout(df).where("held_out")))
    assert held_out == Counter(
        collect_rows(with_holdout(df.repartition(3)).where("held_out"))
    )
    assert held_out != Counter(collect_rows(with_holdout(df, seed=1).where("held_out")))
    assert held_out.total() == 600
    positions = [row[0] for row in held_out.elements()]
    assert abs(positions.count(None) - 200) <= 2
    assert np.mean([pos for pos in positions if pos is not None]) == pytest.approx(
        1000, abs=100
    )


def test_reloaded_bundle_matches_spark_ml_scores(
    spark, awkward_dir, warehouse, monkeypatch
):
    fitted_models = []
    original_tree_table = training.tree_table

    def spy_tree_table(model, features):
        fitted_models.append(model)
        return original_tree_table(model, features)

    monkeypatch.setattr(training, "tree_table", spy_tree_table)
    examples = checkpoint_to_shared_folder(
        build_labelled_examples(Warehouse(spark, awkward_dir).events())
    )
    Trainer(examples).fit(TINY_PARAMS).save(warehouse)

    model = PurchaseModel.load(warehouse)
    one_hot_rows = sql_rows(
        awkward_dir, load_sql("category_one_hot") + "ORDER BY feature_no"
    )
    features = read_features(model.features)
    feature_names = [feature.name for feature in features]
    assert feature_names == [*NUMERIC_FEATURES, *(row[0] for row in one_hot_rows)]
    fill_value = lit(MISSING_INPUT)
    imputed = transform(
        build_input_vector(features), lambda value: coalesce(value, fill_value)
    )
    scored_df = Scorer(model).score_as_trained(examples)
    comparison_df = fitted_models[0].transform(
        scored_df.select(
            col("probability").alias("ours"), array_to_vector(imputed).alias("features")
        )
    )
    scores = np.array(
        comparison_df.select("ours", vector_to_array("probability")[1]).collect()
    )
    assert len(set(scores[:, 0])) > 10
    assert scores[:, 0] == pytest.approx(scores[:, 1])


def test_training_reports_metrics_on_holdout_set(
    spark, shop_dir, warehouse, monkeypatch
):
    original_fit, train_counts = Trainer.fit, []

    def spy_fit(trainer, settings):
        train_counts.append(trainer._vectors.count())
        return original_fit(trainer, settings)

    monkeypatch.setattr(Trainer, "fit", spy_fit)
    scores = plans.model_training_job(
        spark, shop_dir, BoostingParams(rounds=25), warehouse.root
    )
    assert_has_all_carts(scores, shop_dir)
    held_out = scores.where("held_out").collect()
    assert train_counts == [scores.count() - len(held_out)]
    assert pairwise_auc(held_out) > 0.6
    assert warehouse.read(training.HOLDOUT_AUC).first().auc == pytest.approx(
        pairwise_auc(held_out)
    )
    accuracy = (
        warehouse.read(training.HOLDOUT_REPORT).where("row_name = 'accuracy'").first()
    )
    is_correct = [(row.probability >= 0.4) == row.label for row in held_out]
    assert (accuracy.f1_score, accuracy.support) == (
        pytest.approx(np.mean(is_correct)),
        len(held_out),
    )


def test_training_without_carts_raises(spark, empty_dir):
    with pytest.raises(ValueError, match="no carts"):
        plans.model_training_job(spark, empty_dir)


def test_cross_validation_groups_folds_by_session(spark, shop_dir, warehouse):
    scores = plans.model_cross_validation(spark, shop_dir, out_dir=warehouse.root)
    assert_has_all_carts(scores, shop_dir)
    predictions = scores.collect()
    assert pairwise_auc(predictions) > 0.6
    session_folds = {(row.user_session, row.fold) for row in predictions}
    assert len(session_folds) == len(dict(session_folds))
    auc_by_fold = {
        row.fold: row.auc for row in warehouse.read(selection.FOLD_AUC).collect()
    }
    for fold in range(5):
        assert (
            0.15
            < np.mean([assigned_fold == fold for _, assigned_fold in session_folds])
            < 0.25
        )
        assert auc_by_fold[fold] == pytest.approx(
            pairwise_auc([row for row in predictions if row.fold == fold])
        )


def test_backtest_generalizes_to_carts_after_cutoff(spark, shop_dir):
    scores = plans.model_time_backtest(spark, shop_dir)
    assert_has_all_carts(scores, shop_dir, "event_time >= '2024-11-01'")
    assert pairwise_auc(scores.collect()) > 0.6


def test_backtest_scores_do_not_depend_on_later_events(spark, shop_dir):
    def get_november_scores(events):
        scores = selection.backtest(events, BACKTEST_CUTOFF, TINY_PARAMS)
        return scores.where("event_time < '2024-12-01'").select(
            *CART_KEY, "probability"
        )

    events = Warehouse(spark, shop_dir).events()
    events_before_december = events.where("event_time < '2024-12-01'")
    assert_same_rows(
        get_november_scores(events), get_november_scores(events_before_december)
    )


def test_saved_and_retrained_models_use_same_out_of_time_test_set(spark, shop_dir):
    comparison = plans.model_retraining_gain(
        spark, shop_dir, settings=TINY_PARAMS
    ).collect()
    saved, retrained = sorted(comparison, key=lambda row: row.model, reverse=True)
    expected_sql = resolve_dependencies("""
-- uses: later_carts, later_carts | model_inputs | reached_leaves | probabilities
SELECT probability, label FROM later_carts JOIN probabilities USING (cart_id)
""")
    predictions = [
        Row(probability=prob, label=label)
        for prob, label in sql_rows(shop_dir, expected_sql)
    ]
    assert (saved.model, saved.auc) == (
        "saved",
        pytest.approx(pairwise_auc(predictions)),
    )
    assert retrained.model == "retrained" and retrained.auc != saved.auc
    positive_count = sum(prediction.label for prediction in predictions)
    for row in comparison:
        assert (row.positives, row.negatives) == (
            positive_count,
            len(predictions) - positive_count,
        )


@pytest.mark.parametrize("start", [-SECONDS_PER_DAY / 2, 0, 0.5, 9 * SECONDS_PER_DAY])
def test_examples_since_cutoff_use_full_history_without_sorting_earlier_days(
    spark, monkeypatch, start
):
    sorted_row_counts = []

    def spy_counts_before(df, *args):
        sorted_row_counts.append(df.count())
        return counts_before(df, *args)

    times = [
        at(second)
        for second in (
            -2 * SECONDS_PER_DAY,
            -SECONDS_PER_DAY / 2 - 0.5,
            -SECONDS_PER_DAY / 2,
            -1,
            0,
            0.5,
            1,
            SECONDS_PER_DAY,
        )
    ]
    rows = [
        make_event(event_type, time, code, user_session=session)
        for time in [*times, None]
        for event_type, code in [
            ("cart", "a.b"),
            ("cart", "a.b"),
            ("cart", None),
            (None, "a.b"),
        ]
        for session in ["early", "late", "undated", "never", None]
    ]
    purchase_times = {
        "early": times[0],
        "late": times[-1],
        "undated": None,
        None: times[0],
    }
    rows += [
        make_event("purchase", time, user_session=session)
        for session, time in purchase_times.items()
    ]
    rows += [make_event("cart", times[-1], "a.b", user_session="new")]
    events = make_df(spark, RAW_EVENTS, rows)
    cutoff = at(start)
    expected_df = build_labelled_examples(events).where(
        col("event_time") >= timestamp_literal(cutoff)
    )

    monkeypatch.setattr("shoptrail.model.features.counts_before", spy_counts_before)
    actual_df = selection._build_examples_since(events, cutoff)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)
    event_dates = [row["event_time"].date() for row in rows if row["event_time"]]
    assert sorted_row_counts == [sum(day >= cutoff.date() for day in event_dates)]


def test_trained_model_scores_stream_and_restart_is_idempotent(
    spark, shop_dir, warehouse
):
    scores = plans.train_then_serve_job(spark, shop_dir, out_dir=warehouse.root)
    labels = resolve_dependencies("""
-- uses: all_events
SELECT message_id, bool_or(event_type = 'purchase') OVER (PARTITION BY user_session)::INT
FROM all_events QUALIFY event_type = 'cart' AND message_id IS NOT NULL
""")
    labels = make_df(spark, "message_id bigint, label int", sql_rows(shop_dir, labels))
    assert_same_rows(scores.select("message_id"), labels.select("message_id"))
    assert pairwise_auc(scores.join(labels, "message_id").collect()) > 0.6
    assert_same_rows(
        plans.train_then_serve_job(spark, shop_dir, out_dir=warehouse.root), scores
    )


def test_training_retraining_and_tuning_default_to_production_params():
    estimator = BoostingParams().estimator()
    assert (estimator.getMaxIter(), estimator.getStepSize(), estimator.getSeed()) == (
        500,
        0.05,
        42,
    )
    assert (estimator.getSubsamplingRate(), estimator.getFeatureSubsetStrategy()) == (
        0.8,
        "0.8",
    )
    assert estimator.getMaxDepth() == 5
    for query in (plans.model_training_job, plans.model_retraining_gain):
        assert (
            inspect.signature(query).parameters["settings"].default == BoostingParams()
        )
    assert BoostingParams() in selection.DEFAULT_GRID
    assert {settings.rounds for settings in selection.DEFAULT_GRID} == {500}


def test_deep_trees_learn_last_category_of_high_cardinality_feature(spark, warehouse):
    rng = np.random.default_rng(0)
    category_codes = [f"rare.{i:05}" for i in range(10_050)] + ["rare.zz"] * 100
    events = []
    for i, code in enumerate(category_codes):
        event_types = (
            ["cart", "purchase"]
            if code == "rare.zz" or rng.random() < 0.3
            else ["cart"]
        )
        time, price = at(int(rng.integers(10**6))), rng.random()
        events += [
            make_event(event_type, time, code, user_session=str(i), price=price)
            for event_type in event_types
        ]
    settings = BoostingParams(
        rounds=1, max_depth=10, min_leaf_rows=2, feature_sampling=1.0, max_bins=8
    )
    scores = training.train_and_evaluate(
        make_df(spark, RAW_EVENTS, events), warehouse, settings
    )

    model = PurchaseModel.load(warehouse)
    assert model.features.count() == len(NUMERIC_FEATURES) + 10_050
    (nodes,) = model.trees.select("nodes").first()
    assert len(nodes) > 128 and nodes[0].feature_name == "category_level2_zz"
    assert scores.where("user_session >= 10050 AND probability > 0.8").count() == 100


def test_failed_training_run_preserves_previous_model(
    spark, awkward_dir, warehouse, monkeypatch
):
    def raise_disk_error(predictions):
        raise OSError("disk on fire")

    plans.model_training_job(
        spark, awkward_dir, replace(TINY_PARAMS, rounds=1), warehouse.root
    )
    monkeypatch.setattr(training, "roc_auc", raise_disk_error)
    with pytest.raises(OSError, match="disk on fire"):
        plans.model_training_job(
            spark, awkward_dir, replace(TINY_PARAMS, rounds=2), warehouse.root
        )
    assert Scorer(PurchaseModel.load(warehouse)).tree_count == 1


def test_early_stopping_triggers_after_patience_rounds_without_sufficient_improvement():
    assert (
        selection.find_stopping_round(
            [5, 4, 4.5, 4.1, 3, 3.5, 2.9999, 3.1, 1], patience=3
        )
        == 8
    )
    assert selection.find_stopping_round([5, 4, 4.5, 4.1], patience=3) is None


def test_early_stopping_saves_round_with_lowest_validation_loss(
    spark, shop_dir, warehouse
):
    loss_curve = plans.boosting_early_stopping(
        spark, shop_dir, out_dir=warehouse.root
    ).collect()
    (saved,) = [row for row in loss_curve if row.is_saved]
    assert len(loss_curve) == saved.rounds + selection.EARLY_STOPPING_PATIENCE
    assert PurchaseModel.load(warehouse).trees.count() == saved.rounds

    examples = checkpoint_to_shared_folder(
        build_labelled_examples(Warehouse(spark, shop_dir).events())
    )
    trainer = Trainer(examples.where(session_fold(5) != 0))
    reference_scorer = Scorer(
        trainer.fit(replace(selection.UNSAMPLED, rounds=len(loss_curve) + 10))
    )
    validation_df = reference_scorer.with_saved_means(
        examples.where(session_fold(5) == 0)
    )
    staged_log_odds = reference_scorer.log_odds(
        stages=range(1, reference_scorer.tree_count + 1)
    )
    labels, log_odds = map(
        np.array, zip(*validation_df.select("label", staged_log_odds).collect())
    )
    weights = [1 / trainer.label_counts[label] for label in labels]
    losses = np.average(
        np.logaddexp(0, log_odds) - labels[:, None] * log_odds, 0, weights
    )
    assert [row.log_loss for row in loss_curve] == pytest.approx(
        losses[: len(loss_curve)]
    )
    assert saved.rounds == losses.argmin() + 1 and saved.log_loss < np.log(2)


def test_large_dataset_schedule_needs_fewer_fits_for_same_loss_curve(
    spark, warehouse, monkeypatch
):
    original_fit, rounds_per_fit = Trainer.fit, []

    def spy_fit(trainer, settings):
        rounds_per_fit.append(settings.rounds)
        return original_fit(trainer, settings)

    monkeypatch.setattr(Trainer, "fit", spy_fit)
    events = make_price_sensitive_events(spark, 3_000)
    settings = replace(selection.UNSAMPLED, rounds=10, learning_rate=0.02, max_depth=1)
    loss_curve = selection.train_with_early_stopping(
        events, warehouse, settings, patience=1
    )
    assert rounds_per_fit == [10]

    rounds_per_fit.clear()
    monkeypatch.setattr(selection, "FEW_CARTS", 3_000)
    assert_same_rows(
        selection.train_with_early_stopping(events, warehouse, settings, patience=1),
        loss_curve,
    )
    assert rounds_per_fit == [3, 6, 10]


def test_round_schedule_ends_at_max_rounds_and_fits_large_datasets_once():
    assert selection.build_round_schedule(100, patience=15, most=500) == [
        45,
        90,
        180,
        360,
        500,
    ]
    assert selection.build_round_schedule(10_000, patience=15, most=500) == [
        90,
        180,
        360,
        500,
    ]
    assert selection.build_round_schedule(100_000, patience=15, most=500) == [500]


def test_tuning_ranks_all_default_grid_candidates(spark, shop_dir):
    grid = [replace(settings, rounds=2) for settings in selection.DEFAULT_GRID]
    trials = plans.model_tuning(spark, shop_dir, grid).orderBy("auc_rank").collect()
    assert sorted(trial.candidate for trial in trials) == list(range(len(grid)))
    assert [trial.auc for trial in trials] == sorted(
        (trial.auc for trial in trials), reverse=True
    )


def test_tuning_saves_params_with_best_auc(spark, shop_dir, warehouse):
    grid = [
        replace(COMPACT_PARAMS, rounds=1, max_depth=1),
        replace(COMPACT_PARAMS, rounds=10),
    ]
    trials = (
        plans.model_tuning(spark, shop_dir, grid, warehouse.root)
        .orderBy("auc_rank")
        .collect()
    )
    assert [trial.rounds for trial in trials] == [10, 1] and trials[0].auc > max(
        trials[1].auc, 0.6
    )
    assert selection.best_settings(warehouse) == grid[1]
    assert PurchaseModel.load(warehouse).trees.count() == 10


def test_tuning_runs_sequentially_on_low_memory_with_same_ranking(
    spark, warehouse, monkeypatch
):
    original_fit = Trainer.fit
    active_fits = []
    concurrency_levels = []

    def spy_fit(trainer, settings):
        active_fits.append(settings)
        concurrency_levels.append(len(active_fits))
        model = original_fit(trainer, settings)
        active_fits.remove(settings)
        return model

    monkeypatch.setattr(Trainer, "fit", spy_fit)
    events = make_price_sensitive_events(spark, 500)
    grid = [TINY_PARAMS, replace(TINY_PARAMS, max_depth=1)]
    parallel_trials = selection.tune_hyperparameters(events, warehouse, grid)
    assert concurrency_levels == [1, 2]

    concurrency_levels.clear()
    monkeypatch.setattr(training, "cache_bytes", lambda spark: 100_000)
    assert_same_rows(
        selection.tune_hyperparameters(events, warehouse, grid), parallel_trials
    )
    assert concurrency_levels == [1, 1]


def test_recalibration_matches_newtons_method(spark, shop_dir):
    predictions = sql_rows(
        shop_dir, f"SELECT probability, label FROM ({load_sql('logged_cases')})"
    )
    raw_probs, labels = np.array(predictions).T
    raw_probs = raw_probs.clip(0.001, 0.999)
    design_matrix = np.column_stack(
        [np.ones(len(predictions)), np.log(raw_probs / (1 - raw_probs))]
    )
    coefficients = np.zeros(2)
    for _ in range(30):
        calibrated_probs = 1 / (1 + np.exp(-design_matrix @ coefficients))
        hessian = (
            design_matrix.T
            * (calibrated_probs * (1 - calibrated_probs))
            @ design_matrix
        )
        coefficients -= np.linalg.solve(
            hessian, (calibrated_probs - labels) @ design_matrix
        )
    losses = [
        -np.log(np.where(labels, p, 1 - p)).mean()
        for p in (raw_probs, calibrated_probs)
    ]

    fit = score_recalibration(spark, shop_dir).first()
    assert tuple(fit) == pytest.approx(
        (len(predictions), *coefficients, *losses), rel=1e-8
    )
    calibrated_col = Correction(fit.intercept, fit.slope).apply(lit(predictions[0][0]))
    assert spark.range(1).select(calibrated_col).first()[0] == pytest.approx(
        calibrated_probs[0]
    )


@pytest.mark.parametrize(
    "cases",
    [
        [],
        [(0.2, 1), (0.7, 1)],
        [(0.2, 0), (0.7, 1)],
        [(0.2, 1), (0.5, 1), (0.5, 0), (0.7, 0)],
        [(0.9995, 0), (1.0, 1), (0.9991, 1)],
    ],
    ids=["no cases", "one label", "separated", "touching", "equal once clipped"],
)
def test_recalibration_returns_null_coefficients_without_unique_optimum(spark, cases):
    fit = fit_recalibration(
        make_df(spark, "probability double, label int", cases)
    ).first()
    assert (fit.cases, fit.intercept, fit.slope, fit.loss_after) == (
        len(cases),
        None,
        None,
        None,
    )
    assert (fit.loss_before is None) == (not cases)
