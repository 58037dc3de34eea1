"""Score carts with a saved model, using column expressions that need no shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, explode, size, struct

from shoptrail.functions.events import CATEGORY_LEVELS
from shoptrail.functions.numbers import sigmoid
from shoptrail.model import forest
from shoptrail.model.bundle import PurchaseModel
from shoptrail.model.encoding import NUMERIC_FEATURES, read_features
from shoptrail.model.features import with_relative_price
from shoptrail.model.predictions import THRESHOLD, predicts_purchase
from shoptrail.schemas import TableSpec
from shoptrail.session import run_concurrently

HISTORY_SCORES = TableSpec(
    "history_scores",
    {
        "user_session": "string",
        "event_time": "timestamp",
        "product_id": "bigint",
        "price": "double",
        "probability": "double",
        "prediction": "int",
    },
)

# Model size limit for one process: 500 full trees of depth 11. Hyperparameters can exceed it, but
# data volume alone cannot.
MAX_NODES = 2**21

MAX_INPUTS_PER_BATCH = 2**22

cloudpickle.register_pickle_by_value(forest)


class Scorer:
    """Scores carts with a model that is loaded, validated and broadcast once.

    Only features used in splits are loaded, so memory use is bounded by the node count.
    """

    def __init__(self, model: PurchaseModel):
        spark = model.trees.sparkSession
        (node_count,) = model.trees.agg(F.sum(size("nodes"))).first()
        if not node_count or node_count > MAX_NODES:
            raise ValueError(f"A model must have between 1 and {MAX_NODES} nodes.")
        split_features = model.trees.select(
            explode("nodes.feature_name").alias("feature_name")
        )
        used_features = model.features.join(
            broadcast(split_features), "feature_name", "left_semi"
        )
        trees, features = run_concurrently(
            spark, [model.trees.toArrow, partial(read_features, used_features)]
        )
        compiled = (
            forest.InputEncoder(
                [
                    (feature.source, feature.category, *feature.scaling)
                    for feature in features
                ]
            ),
            forest.Forest(
                trees.sort_by("tree_id")["nodes"].to_pylist(),
                [feature.name for feature in features],
            ),
        )
        self.model, self.tree_count = model, len(trees)
        self._rows_at_once = 1 + MAX_INPUTS_PER_BATCH // (1 + len(features))
        self._compiled = spark.sparkContext.broadcast(cloudpickle.dumps(compiled))

    def score(self, carts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``probability`` and ``prediction`` to carts that have all their unscaled features."""
        scored = carts.withColumn("probability", self.probability())
        return scored.withColumn(
            "prediction", predicts_purchase(col("probability"), threshold)
        )

    def score_as_trained(
        self, carts: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Add the relative price from the model's saved category means, then ``score``."""
        return self.score(self.with_saved_means(carts), threshold)

    def with_saved_means(self, carts: DataFrame) -> DataFrame:
        """Add the price relative to the category means that the model was trained with."""
        if self.model.category_means is None:
            raise ValueError("This model was saved without its category means.")
        return with_relative_price(carts, self.model.category_means)

    def inputs(self) -> Column:
        """Return the model input struct: seven unscaled numeric features and two category levels."""
        numeric_columns = [
            col(name).cast("double").alias(name) for name in NUMERIC_FEATURES
        ]
        return struct(*numeric_columns, *CATEGORY_LEVELS)

    def probability(self, inputs: Column | None = None) -> Column:
        """Return the purchase probability for ``inputs``, which defaults to ``self.inputs()``."""
        return sigmoid(self.log_odds(inputs)[0])

    def log_odds(
        self,
        inputs: Column | None = None,
        stages: Sequence[int] | None = None,
        blanked: Sequence[str | None] = (None,),
    ) -> Column:
        """Return an array of log-odds: for each ``blanked`` field, one per tree count in ``stages``.

        Each ``blanked`` field is ablated in turn by setting its features to 0. By default the array
        has one element, computed with all fields and all trees.
        """
        broadcast_model = self._compiled
        chunk_size = self._rows_at_once

        @arrow_udf("array<double>")
        def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder, ensemble = cloudpickle.loads(broadcast_model.value)
            for batch in batches:
                for carts in (
                    batch[start : start + chunk_size]
                    for start in range(0, len(batch), chunk_size)
                ):
                    matrices = (encoder.matrix(carts, field) for field in blanked)
                    margins = np.hstack(
                        [ensemble.log_odds(matrix, stages) for matrix in matrices]
                    )
                    offsets = (
                        np.arange(len(carts) + 1, dtype=np.int32) * margins.shape[1]
                    )
                    yield pa.ListArray.from_arrays(offsets, margins.ravel())

        return evaluate(self.inputs() if inputs is None else inputs)
