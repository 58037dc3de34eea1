"""Save and load a purchase model's trees together with its fitted preprocessing state."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.schemas import MODEL_FEATURES, MODEL_TREES, TableSpec
from shoptrail.warehouse import Warehouse

# Features, trees and category means share one table, so a single write replaces them together
# and readers never combine new trees with a stale scaler.
MODEL_BUNDLE = TableSpec(
    "model_bundle",
    {
        **MODEL_FEATURES.columns,
        **MODEL_TREES.columns,
        "category_code": "string",
        "category_avg": "double",
    },
)


@dataclass(frozen=True)
class PurchaseModel:
    """The ``model_features`` and ``model_trees`` rows, and any saved category means."""

    features: DataFrame
    trees: DataFrame
    category_means: DataFrame | None = None

    def save(self, folder: Warehouse) -> None:
        if self.category_means is None:
            raise ValueError(
                "A bundle needs the category means that the model was trained with."
            )
        bundle = self.features.unionByName(self.trees, allowMissingColumns=True)
        bundle = bundle.unionByName(self.category_means, allowMissingColumns=True)
        folder.table(MODEL_BUNDLE).replace(bundle.hint("rebalance"))

    @classmethod
    def load(cls, folder: Warehouse) -> PurchaseModel:
        """Load the bundle, falling back to the ``model_features`` and ``model_trees`` tables.

        Raises ``TableNotFound`` if ``folder`` contains neither format.
        """
        if not folder.table(MODEL_BUNDLE).exists():
            return cls(folder.read(MODEL_FEATURES), folder.read(MODEL_TREES))
        bundle = folder.read(MODEL_BUNDLE)

        def select_component(key_col: str, *value_cols: str) -> DataFrame:
            return bundle.where(col(key_col).isNotNull()).select(key_col, *value_cols)

        return cls(
            select_component(*MODEL_FEATURES.columns),
            select_component(*MODEL_TREES.columns),
            select_component("category_code", "category_avg"),
        )
