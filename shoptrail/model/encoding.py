"""Build the model's input vector from cart features using standardisation and one-hot encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    avg,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
)

from shoptrail.functions.events import CATEGORY_LEVELS
from shoptrail.operators.joins import lookup_small_table
from shoptrail.operators.ranking import number_rows
from shoptrail.schemas import MODEL_FEATURES, TableSpec

# The leading elements of the input vector, in order. The one-hot category features follow.
NUMERIC_FEATURES = (
    "price",
    "event_weekday",
    "user_activity_count",
    "category_popularity",
    "hour",
    "is_weekend",
    "price_vs_category_avg",
)
SCALED_FEATURES = ("price", "user_activity_count", "category_popularity")

LEVEL_INDEXES = {
    level: f"{level.removeprefix('category_')}_index" for level in CATEGORY_LEVELS
}

FEATURE_SCALER = TableSpec(
    "feature_scaler",
    {
        "feature_name": "string",
        "observed": "bigint",
        "scale_mean": "double",
        "scale_std": "double",
    },
)
CATEGORY_FLAGS = TableSpec(
    "category_flags", {"feature_name": "string", "feature_no": "int", "carts": "bigint"}
)


class Feature(NamedTuple):
    """An input vector element: a numeric feature, or the one-hot feature ``<level>_<value>``."""

    name: str
    scale_mean: float | None = None
    scale_std: float | None = None

    @property
    def source(self) -> str | None:
        """The cart column this feature is derived from, or ``None`` if the feature is unknown."""
        if self.name in NUMERIC_FEATURES:
            return self.name
        return next(
            (level for level in CATEGORY_LEVELS if self.name.startswith(f"{level}_")),
            None,
        )

    @property
    def category(self) -> str | None:
        """The category value this feature encodes, or ``None`` if it is not a one-hot feature."""
        return (
            self.name.removeprefix(f"{self.source}_")
            if self.source in CATEGORY_LEVELS
            else None
        )

    @property
    def scaling(self) -> tuple[float, float]:
        """The mean and standard deviation used to standardise the value."""
        if self.scale_mean is None or self.scale_std is None:
            return 0.0, 1.0
        return self.scale_mean, self.scale_std or 1.0

    @property
    def sql(self) -> str:
        """The SQL expression for this input. Unknown features are 0 before scaling.

        Null numeric values stay null. Using SQL text lets a vector of any width be sent to the
        JVM in a single call.
        """
        value, (mean, std) = self.source or "0", self.scaling
        if self.category is not None:
            # Hex-encode the category so that it never needs escaping.
            value = f"{value} <=> string(X'{self.category.encode().hex()}')"
        if (mean, std) == (0, 1):
            return f"double({value})"
        return f"(double({value}) - double('{mean}')) / double('{std}')"

    def input(self) -> Column:
        return expr(self.sql)


def build_input_vector(features: Sequence[Feature]) -> Column:
    """Build a single array column containing the model's inputs."""
    return expr(f"array({', '.join(feature.sql for feature in features)})").cast(
        "array<double>"
    )


def read_features(table: DataFrame) -> tuple[Feature, ...]:
    """Collect a feature table and return its features in vector order."""
    rows = sorted(table.collect(), key=lambda row: row.feature_no)
    return tuple(
        Feature(row.feature_name, row.scale_mean, row.scale_std) for row in rows
    )


def summarize_scaled_features(carts: DataFrame) -> DataFrame:
    """Compute each scaled feature's non-null count, mean and standard deviation in one pass."""
    summaries = [
        struct(
            lit(name).alias("feature_name"),
            count(name).alias("observed"),
            avg(name).alias("mean"),
            # Rounding error can give a constant column a tiny std, which must not become a divisor.
            when(F.min(name) == F.max(name), 0.0)
            .otherwise(stddev_pop(name))
            .alias("std"),
        )
        for name in SCALED_FEATURES
    ]
    return carts.agg(array(*summaries).alias("features")).select(inline("features"))


def fit_scaler(carts: DataFrame) -> DataFrame:
    """Compute each scaled feature's mean and population standard deviation (1 if constant)."""
    return summarize_scaled_features(carts).select(
        "feature_name",
        "observed",
        F.col("mean").alias("scale_mean"),
        when(F.col("std") == 0, 1.0).otherwise(F.col("std")).alias("scale_std"),
    )


def scaled_features(carts: DataFrame) -> dict[str, Feature]:
    """Fit the scaler on ``carts`` and return the three scaled features, keyed by name."""
    rows = fit_scaler(carts).select("feature_name", "scale_mean", "scale_std").collect()
    return {row.feature_name: Feature(*row) for row in rows}


def fit_vocabulary(carts: DataFrame) -> DataFrame:
    """Return both category levels' values, with their ``carts`` count and per-level ``index``.

    The value at index 0 is the level's baseline and has no one-hot feature. Every other value
    has a ``feature_no``, its position in the input vector.
    """
    values = carts.unpivot([], list(CATEGORY_LEVELS), "level", "value").dropna()
    counts = values.groupBy("level", "value").agg(count("*").alias("carts"))
    numbered = number_rows(counts, ["level", "value"], "position")
    baselines = [row[1] for row in numbered.groupBy("level").min("position").collect()]

    position = F.col("position")
    prior_baselines = F.filter(
        lit(baselines).cast("array<bigint>"), lambda x: x <= position
    )
    index = position - array_max(prior_baselines)
    feature_no = len(NUMERIC_FEATURES) - 1 + position - array_size(prior_baselines)
    return numbered.select(
        "level",
        "value",
        "carts",
        index.cast("int").alias("index"),
        when(index > 0, feature_no).cast("int").alias("feature_no"),
    )


def category_flags(vocabulary: DataFrame) -> DataFrame:
    """Return the one-hot features of a vocabulary."""
    name = concat_ws("_", "level", "value").alias("feature_name")
    return vocabulary.where(F.col("index") > 0).select(name, "feature_no", "carts")


def with_level_indexes(carts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``level1_index`` and ``level2_index``. Null and unseen values map to the baseline, 0."""
    for level, name in LEVEL_INDEXES.items():
        indexes = vocabulary.where(F.col("level") == level).select("value", "index")
        carts = lookup_small_table(carts, indexes.toDF(level, name), [level]).fillna(
            0, name
        )
    return carts


def build_feature_table(
    scaled: Mapping[str, Feature], vocabulary: DataFrame
) -> DataFrame:
    """Build the ``model_features`` rows that describe the full input vector layout."""
    numeric_rows = [
        (name, feature_no, *scaled.get(name, Feature(name))[1:])
        for feature_no, name in enumerate(NUMERIC_FEATURES)
    ]
    return vocabulary.sparkSession.createDataFrame(
        numeric_rows, MODEL_FEATURES.ddl
    ).unionByName(category_flags(vocabulary).drop("carts"), allowMissingColumns=True)


def flags_per_index(vocabulary: DataFrame) -> dict[str, int]:
    """Return the number of one-hot features for each level's index column, in vector order."""
    counts = dict(vocabulary.where("index > 0").groupBy("level").count().collect())
    return {name: counts.get(level, 0) for level, name in sorted(LEVEL_INDEXES.items())}


def with_input_columns(
    carts: DataFrame,
    scaled: Mapping[str, Feature],
    vocabulary: DataFrame,
    fill_value: float,
) -> DataFrame:
    """Add level indexes and convert numeric features to inputs, using ``fill_value`` for nulls."""
    inputs = {
        name: scaled.get(name, Feature(name)).input() for name in NUMERIC_FEATURES
    }
    return (
        with_level_indexes(carts, vocabulary)
        .withColumns(inputs)
        .fillna(fill_value, list(inputs))
    )


def with_sparse_vector(
    carts: DataFrame,
    scaled: Mapping[str, Feature],
    vocabulary: DataFrame,
    fill_value: float,
) -> DataFrame:
    """Add a Spark ML ``features`` vector, using ``fill_value`` for null numeric features.

    At most two one-hot features are active in each vector.
    """
    df = with_level_indexes(carts, vocabulary)
    input_cols = [f"_{name}" for name in NUMERIC_FEATURES]
    for col, name in zip(input_cols, NUMERIC_FEATURES):
        df = df.withColumn(col, scaled.get(name, Feature(name)).input()).fillna(
            fill_value, col
        )
    for level, size in sorted(
        vocabulary.where("index > 0").groupBy("level").count().collect()
    ):
        # The baseline becomes -1, which the encoder treats as unknown and encodes as all zeros.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": size}}
        df = df.select(
            "*", (F.col(LEVEL_INDEXES[level]) - 1).alias("_flag", metadata=metadata)
        )
        encoder = OneHotEncoder(
            inputCol="_flag", outputCol=f"_{level}", handleInvalid="keep"
        )
        df = encoder.fit(df).transform(df).drop("_flag")
        input_cols.append(f"_{level}")
    assembled = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        df
    )
    # Clear the metadata so that one-hot features are split on thresholds like any other input.
    return assembled.withMetadata("features", {}).select(*carts.columns, "features")
