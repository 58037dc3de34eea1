"""Every training job learns a known rule injected into edge-case data, without dropping carts.

The data is synthetic: shoppers purchase if and only if the cart price is low or null.
"""

from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from shoptrail.model.training import BoostingParams
from shoptrail.plans import training
from shoptrail.schemas import RAW_EVENTS, TOPIC_MESSAGES
from tests.awkward import CODES, write_edge_case_tables
from tests.support import (
    arrow_table,
    assert_has_all_carts,
    at,
    make_event,
    messages,
    pairwise_auc,
    payload,
)

FAST_PARAMS = BoostingParams(
    rounds=5, learning_rate=0.2, max_depth=2, feature_sampling=1.0
)
GOOD_AUC = 0.9


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    rng, events, payloads = Random(2), [], []
    for i in range(2_000):
        price = rng.choice([None, -1.0, 5.0, 20.0, 90.0, 300.0, 700.0, 1e9])
        is_buyer = price is None or price < 50
        time, code = at(rng.randrange(150 * 86_400)), rng.choice(CODES)
        session = f"{'buyer' if is_buyer else 'browser'}-{i}"
        if i < 200:
            payloads.append(payload("cart", time, price=price, user_session=session))
        else:
            event_types = ["cart", "purchase"] if is_buyer else ["cart"]
            events += [
                make_event(event_type, time, code, price=price, user_session=session)
                for event_type in event_types
            ]

    folder = write_edge_case_tables(tmp_path_factory.mktemp("planted"))
    for spec, rows in [
        (RAW_EVENTS, events),
        (TOPIC_MESSAGES, messages(payloads, first=10**6)),
    ]:
        path = Path(folder, f"{spec.name}.parquet")
        pq.write_table(
            pa.concat_tables([pq.read_table(path), arrow_table(spec.ddl, rows)]), path
        )
    return folder


def training_job(spark, shop) -> float:
    scores = training.model_training_job(spark, shop, FAST_PARAMS)
    assert_has_all_carts(scores.where("probability between 0 and 1"), shop)
    return pairwise_auc(scores.where("held_out").collect())


def cross_validation(spark, shop) -> float:
    scores = training.model_cross_validation(spark, shop, FAST_PARAMS)
    assert_has_all_carts(scores.where("probability between 0 and 1"), shop)
    return pairwise_auc(scores.collect())


def backtest(spark, shop) -> float:
    scores = training.model_time_backtest(spark, shop, settings=FAST_PARAMS)
    assert_has_all_carts(
        scores.dropna(subset="probability"), shop, "event_time >= '2024-11-01'"
    )
    return pairwise_auc(scores.collect())


def serving(spark, shop) -> float:
    scores = training.train_then_serve_job(spark, shop, FAST_PARAMS)
    injected = scores.where(col("user_session").rlike("buyer|browser"))
    labeled_rows = injected.withColumn(
        "label", col("user_session").startswith("buyer")
    ).collect()
    assert len(labeled_rows) == 200
    return pairwise_auc(labeled_rows)


def tuning(spark, shop) -> float:
    trials = training.model_tuning(
        spark, shop, [replace(FAST_PARAMS, max_depth=0), FAST_PARAMS]
    )
    best = trials.where("auc_rank = 1").first()
    assert best.max_depth == FAST_PARAMS.max_depth
    return best.auc


def early_stopping(spark, shop) -> float:
    """Return balanced accuracy, which equals the AUC of the binary predictions."""
    return (
        training.boosting_early_stopping(spark, shop, FAST_PARAMS)
        .where("is_saved")
        .first()
        .accuracy
    )


def retraining(spark, shop) -> float:
    comparison = training.model_retraining_gain(spark, shop, settings=FAST_PARAMS)
    auc_by_model = dict(comparison.select("model", "auc").collect())
    assert auc_by_model["saved"] < GOOD_AUC
    return auc_by_model["retrained"]


@pytest.mark.parametrize(
    "job",
    [
        training_job,
        cross_validation,
        backtest,
        serving,
        tuning,
        early_stopping,
        retraining,
    ],
)
def test_model_generalizes_to_held_out_carts(spark, shop, side_by_side, job):
    def check(job):
        assert job(spark, shop) > GOOD_AUC

    side_by_side(check)
