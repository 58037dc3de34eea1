"""Train the purchase model's gradient-boosted trees."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from shoptrail.model.boosting import fit_boosted_trees
from shoptrail.model.bundle import PurchaseModel
from shoptrail.model.encoding import (
    NUMERIC_FEATURES,
    build_feature_table,
    fit_vocabulary,
    flags_per_index,
    scaled_features,
    with_input_columns,
    with_sparse_vector,
)
from shoptrail.model.evaluation import (
    AUC_COLUMNS,
    METRIC_COLUMNS,
    classification_report,
    roc_auc,
)
from shoptrail.model.features import (
    category_means,
    build_labelled_examples,
    with_relative_price,
)
from shoptrail.model.scoring import MAX_NODES, Scorer
from shoptrail.model.splits import SEED, balanced_weight, label_counts, with_holdout
from shoptrail.schemas import TableSpec
from shoptrail.session import (
    cache_bytes,
    checkpoint_to_shared_folder,
    new_temp_path,
    run_concurrently,
)
from shoptrail.warehouse import Warehouse

log = logging.getLogger(__name__)

# Spark ML trees don't support missing values. This sentinel is below every real input, so a tree
# can isolate it and missing values take the left branch at every node.
MISSING_INPUT = -1e300

# Boosting runs one Spark job per tree level, so overhead dominates tasks much smaller than this.
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 1_000_000
MIN_TASKS = 2

# At this many carts or more, training on binned blocks outweighs the Python task startup cost.
# Smaller datasets use Spark ML, which is several times slower per cart.
MANY_CARTS = 100_000

# Each fit caches its own copy of the carts: a bin index per feature, plus the running predictions.
CACHED_BYTES_PER_INPUT = 4
CACHED_BYTES_PER_CART = 200
CACHE_MEMORY_FRACTION = 0.75
MAX_CONCURRENT_FITS = 12

TRAINING_SCORES = TableSpec(
    "training_scores",
    {
        "user_session": "string",
        "event_time": "timestamp",
        "product_id": "bigint",
        "label": "int",
        "held_out": "boolean",
        "probability": "double",
        "prediction": "int",
    },
)
HOLDOUT_REPORT = TableSpec(
    "holdout_report",
    {
        "row_name": "string",
        **dict.fromkeys(METRIC_COLUMNS, "double"),
        "support": "bigint",
    },
)
HOLDOUT_AUC = TableSpec("holdout_auc", AUC_COLUMNS)


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Defaults match the production model; depth 5 allows 32 leaves."""

    rounds: int = 500
    learning_rate: float = 0.05
    max_depth: int = 5
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    min_leaf_rows: int = 20
    max_bins: int = 64
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.rounds * (2 ** (self.max_depth + 1) - 1) > MAX_NODES:
            raise ValueError(
                f"{self.rounds} trees of depth {self.max_depth} are too large."
            )

    def estimator(self) -> GBTClassifier:
        return GBTClassifier(
            weightCol="weight",
            maxIter=self.rounds,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            subsamplingRate=self.row_sampling,
            featureSubsetStrategy=str(float(self.feature_sampling)),
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.max_bins,
            seed=self.seed,
        )


# For jobs that fit many models or need fast training: 90 passes over the data instead of 2,500.
COMPACT_PARAMS = BoostingParams(rounds=30, learning_rate=0.15, max_depth=3)


class Trainer:
    """Encodes labelled examples once and fits any number of models on them.

    The scaler, vocabulary and category means are fitted on ``encode_on``, which defaults to
    ``examples``. The vocabulary stays in a DataFrame and vectors are sparse, so its size is unlimited.
    """

    def __init__(self, examples: DataFrame, encode_on: DataFrame | None = None):
        spark, encode_on = examples.sparkSession, (
            examples if encode_on is None else encode_on
        )
        fit_functions = scaled_features, fit_vocabulary, category_means
        self.label_counts, scaler, vocabulary, self._means = run_concurrently(
            spark,
            [
                partial(label_counts, examples),
                *[partial(fit, encode_on) for fit in fit_functions],
            ],
        )
        if not self.label_counts:
            raise ValueError("There are no carts to learn from.")
        self._features = checkpoint_to_shared_folder(
            build_feature_table(scaler, vocabulary).hint("rebalance")
        )

        num_rows = sum(self.label_counts.values())
        usable_cores = min(
            spark.sparkContext.defaultParallelism, num_rows / MIN_ROWS_PER_TASK
        )
        num_partitions = math.ceil(
            max(MIN_TASKS, usable_cores, num_rows / MAX_ROWS_PER_TASK)
        )
        enriched = with_relative_price(examples, self._means)
        self._in_blocks = num_rows >= MANY_CARTS
        if self._in_blocks:
            self._flags = flags_per_index(vocabulary)
            encoded = with_input_columns(enriched, scaler, vocabulary, MISSING_INPUT)
            input_columns = [*NUMERIC_FEATURES, *self._flags]
        else:
            encoded = with_sparse_vector(enriched, scaler, vocabulary, MISSING_INPUT)
            input_columns = [
                "features",
                balanced_weight(self.label_counts).alias("weight"),
            ]
        self._vectors = checkpoint_to_shared_folder(
            encoded.select(*input_columns, "label").repartition(num_partitions)
        )

    def fit(self, settings: BoostingParams) -> PurchaseModel:
        if self._in_blocks:
            num_rows = sum(self.label_counts.values())
            class_weights = {
                label: num_rows / (2 * class_count)
                for label, class_count in self.label_counts.items()
            }
            nodes = fit_boosted_trees(
                self._vectors, NUMERIC_FEATURES, self._flags, class_weights, settings
            )
            trees = _nodes_to_trees(nodes, self._features)
        else:
            trees = tree_table(settings.estimator().fit(self._vectors), self._features)
        return PurchaseModel(
            self._features, checkpoint_to_shared_folder(trees), self._means
        )

    def fits_at_once(self) -> int:
        """Estimate how many fits can run concurrently without spilling cached data to disk."""
        num_inputs = (
            len(self._vectors.columns) if self._in_blocks else self._features.count()
        )
        bytes_per_cart = CACHED_BYTES_PER_CART + CACHED_BYTES_PER_INPUT * num_inputs
        bytes_per_fit = bytes_per_cart * sum(self.label_counts.values())
        cache_budget = CACHE_MEMORY_FRACTION * cache_bytes(self._vectors.sparkSession)
        return min(max(1, int(cache_budget / bytes_per_fit)), MAX_CONCURRENT_FITS)


def tree_table(fitted: GBTClassificationModel, features: DataFrame) -> DataFrame:
    """Convert a Spark ML model to ``model_trees`` rows, so all models can use the same scorer."""
    spark = features.sparkSession
    model_path = new_temp_path(spark, "trees")
    fitted.save(model_path)
    # Spark's probability is the sigmoid of twice the weighted sum of the leaf values.
    weight = 2 * when(col("treeID") == 0, 1.0).otherwise(fitted.getStepSize())
    raw_nodes = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    nodes = raw_nodes.select(
        (col("treeID") + 1).cast("bigint").alias("tree_id"),
        col("id").alias("node_no"),
        col("split.featureIndex").alias("feature_no"),
        get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        col("leftChild").alias("left_node"),
        col("rightChild").alias("right_node"),
        when(col("leftChild") < 0, weight * col("prediction")).alias("leaf_value"),
    )
    return _nodes_to_trees(nodes, features)


def _nodes_to_trees(nodes: DataFrame, features: DataFrame) -> DataFrame:
    """Aggregate node rows into one ``model_trees`` row per tree."""
    is_leaf = isnotnull("leaf_value")
    split_fields = {
        "feature_name": col("feature_name"),
        "threshold": col("threshold"),
        "missing_left": lit(True),
        "left_node": col("left_node"),
        "right_node": col("right_node"),
    }
    node = struct(
        *[when(~is_leaf, value).alias(name) for name, value in split_fields.items()],
        "leaf_value",
    )
    sorted_nodes = sort_array(collect_list(struct("node_no", node.alias("node"))))
    return (
        nodes.join(features, "feature_no", "left")
        .groupBy("tree_id")
        .agg(sorted_nodes["node"].alias("nodes"))
    )


def train_and_evaluate(
    events: DataFrame, folder: Warehouse, settings: BoostingParams = BoostingParams()
) -> DataFrame:
    """Train on 80% of the carts, evaluate on the 20% holdout, and save the model bundle.

    Also writes ``holdout_report``, ``holdout_auc`` and ``training_scores`` to ``folder``, and
    returns ``training_scores``. All scores come from a bundle saved to staging and reloaded. The
    existing model in ``folder`` is replaced only after all of these steps succeed.
    """
    examples = with_holdout(
        checkpoint_to_shared_folder(build_labelled_examples(events)), seed=settings.seed
    )
    model = Trainer(examples.where(~col("held_out")), encode_on=examples).fit(settings)
    staging = Warehouse(folder.spark)
    model.save(staging)

    scored = Scorer(PurchaseModel.load(staging)).score_as_trained(examples)
    scores = folder.publish(TRAINING_SCORES, scored)
    holdout_scores = scores.where("held_out")
    for spec, metric_fn in [
        (HOLDOUT_REPORT, classification_report),
        (HOLDOUT_AUC, roc_auc),
    ]:
        for row in folder.publish(spec, metric_fn(holdout_scores)).collect():
            log.info("%s: %s", spec.name, row.asDict())
    model.save(folder)
    return scores
