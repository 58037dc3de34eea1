"""Distributed gradient boosting: executors build histograms and the driver selects the splits.

The loss, split criterion and leaf values match Spark ML's ``GBTClassifier``. However, a cart takes
about 18 bytes regardless of the number of one-hot features, and histograms are aggregated only for
the smaller child of each split.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from operator import add
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from shoptrail.files import HadoopFileSystem
from shoptrail.model import blocks
from shoptrail.model.blocks import CARTS, ERROR, WEIGHT
from shoptrail.session import shared_folder

if TYPE_CHECKING:
    from shoptrail.model.training import BoostingParams

NODE_SCHEMA = (
    "tree_id bigint, node_no int, feature_no int, threshold double, "
    "left_node int, right_node int, leaf_value double"
)

# Bin edges come from finer quantiles, so a rare value in a low-cardinality column gets its own bin.
QUANTILES_PER_BIN = 64

# Limit the data sent to the driver in one pass, regardless of the number of carts.
MAX_BINS_PER_PASS = 2**16
MAX_TASKS_PER_SUM = 64

# Checkpoint interval: at most this many rounds are recomputed to recover a lost executor's blocks.
ROUNDS_PER_COPY = 25

# Smaller differences between mean residuals are treated as floating-point noise.
MIN_ERROR_GAP = 1e-9

cloudpickle.register_pickle_by_value(blocks)


class SplitCandidates:
    """All candidate splits for a node: numeric bin edges and one-vs-rest categorical splits."""

    def __init__(self, bin_edges: Sequence[np.ndarray], one_hot_sizes: Sequence[int]):
        self.rules, self.tests = [], []
        for column, edges in enumerate(bin_edges):
            self.rules += [
                (column, first, len(edges)) for first in range(1, len(edges) + 1)
            ]
            self.tests += [(column, edge) for edge in edges.tolist()]
        self._feature_count = len(bin_edges)
        for column, size in enumerate(one_hot_sizes, len(bin_edges)):
            self.rules += [(column, index, index) for index in range(1, size + 1)]
            self.tests += [
                (self._feature_count + offset, 0.5) for offset in range(size)
            ]
            self._feature_count += size

        widths = [
            1 + num_splits for num_splits in (*map(len, bin_edges), *one_hot_sizes)
        ]
        self.starts = np.cumsum([0, *widths])
        self.bin_type = np.min_scalar_type(max(widths))
        columns, firsts, lasts = np.array(self.rules, int).reshape(-1, 3).T
        self._before, self._last = (
            self.starts[columns] + firsts - 1,
            self.starts[columns] + lasts,
        )
        self._features = np.array([feature for feature, _ in self.tests], int)

    def total(self, histogram: np.ndarray) -> np.ndarray:
        return histogram[:, : self.starts[1]].sum(axis=1)

    def best(
        self, histogram: np.ndarray, settings: BoostingParams, rng: np.random.Generator
    ) -> tuple[int, np.ndarray, np.ndarray] | None:
        """Find the split on a sampled feature that most reduces the residual variance.

        Returns its index and the left and right child totals, or ``None`` if no split qualifies.
        """
        sample_size = math.ceil(settings.feature_sampling * self._feature_count)
        is_sampled = rng.permutation(self._feature_count) < sample_size
        cumulative = histogram.cumsum(axis=1)
        right = cumulative[:, self._last] - cumulative[:, self._before]
        left = self.total(histogram)[:, None] - right
        has_min_rows = np.minimum(left[CARTS], right[CARTS]) >= max(
            1, settings.min_leaf_rows
        )
        eligible = np.flatnonzero(has_min_rows & is_sampled[self._features])
        left = left[:, eligible]
        right = right[:, eligible]
        mean_diffs = abs(left[ERROR] / left[WEIGHT] - right[ERROR] / right[WEIGHT])
        if not (mean_diffs > MIN_ERROR_GAP).any():
            return None
        best = np.argmax(left[WEIGHT] * right[WEIGHT] * mean_diffs**2)
        return eligible[best], left[:, best], right[:, best]


def fit_boosted_trees(
    carts: DataFrame,
    numeric_cols: Sequence[str],
    one_hot_sizes: Mapping[str, int],
    weights: Mapping[int, float],
    settings: BoostingParams,
) -> DataFrame:
    """Fit trees to the carts' ``label`` using class ``weights``, and return ``NODE_SCHEMA`` rows.

    The features are ``numeric_cols``, which must not contain nulls, followed by the one-hot
    features of each column in ``one_hot_sizes``. Each of those columns holds the one-based index
    of its active feature, or 0 if none is active.
    """
    rates = settings.learning_rate, settings.row_sampling, settings.feature_sampling
    below_minimum = (
        settings.rounds < 1 or settings.max_depth < 0 or settings.max_bins < 2
    )
    if below_minimum or not all(0 < rate <= 1 for rate in rates):
        raise ValueError(f"No trees can be fitted with {settings}.")
    spark = carts.sparkSession
    num_quantiles = QUANTILES_PER_BIN * settings.max_bins
    probabilities = np.linspace(0, 1, num_quantiles + 1).tolist()
    quantiles = carts.approxQuantile(
        list(numeric_cols), probabilities, 0.5 / num_quantiles
    )
    edges = [_compute_bin_edges(values, settings.max_bins) for values in quantiles]
    candidates = SplitCandidates(edges, list(one_hot_sizes.values()))

    fs = HadoopFileSystem(spark, checkpoint_dir := f"{shared_folder(spark)}/shoptrail")
    rdd = _bin_features(
        carts.select(*numeric_cols, *one_hot_sizes, "label"),
        edges,
        candidates.bin_type,
        weights,
    )
    nodes, splits, leaves, cached_rdds, checkpoints = [], {}, {1: 0.0}, [], []
    try:
        for tree_id in range(1, settings.rounds + 1):
            seed = settings.seed % 2**64, tree_id
            update = partial(
                blocks.next_round, splits, leaves, seed, settings.row_sampling
            )
            cached_rdds.append(
                rdd := rdd.map(update).persist(StorageLevel.MEMORY_AND_DISK_DESER)
            )
            split_ids, residuals = _grow_tree(
                rdd, candidates, settings, np.random.default_rng(seed)
            )
            # In log-odds, Spark ML's loss is twice as steep. Its first tree has no shrinkage.
            step_size = 4 if tree_id == 1 else 8 * settings.learning_rate
            leaves = {
                node: step_size * residual for node, residual in residuals.items()
            }
            splits = {
                node: candidates.rules[split_id] for node, split_id in split_ids.items()
            }
            conditions = {
                node: candidates.tests[split_id] for node, split_id in split_ids.items()
            }
            nodes += [(tree_id, *node) for node in _to_node_rows(conditions, leaves)]

            if tree_id % ROUNDS_PER_COPY == 0 and tree_id < settings.rounds:
                checkpoints.append(fs.reserve(checkpoint_dir, "blocks-"))
                rdd.saveAsPickleFile(checkpoints[-1].path, batchSize=0)
                rdd = spark.sparkContext.pickleFile(checkpoints[-1].path)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            if len(checkpoints) > 1:
                checkpoints.pop(0).discard()
    finally:
        for cached_rdd in cached_rdds:
            cached_rdd.unpersist()
        for checkpoint in checkpoints:
            checkpoint.discard()
    return spark.createDataFrame(nodes, NODE_SCHEMA)


def _compute_bin_edges(quantiles: Sequence[float], max_bins: int) -> np.ndarray:
    """Return the midpoints between adjacent distinct values as bin edges.

    With more than ``max_bins`` distinct values, keep only the edges of equal-frequency bins.
    """
    values = np.unique(quantiles)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= max_bins:
        return midpoints
    indexes = np.searchsorted(values, quantiles[QUANTILES_PER_BIN:-1:QUANTILES_PER_BIN])
    return np.unique(midpoints.take(indexes, mode="clip"))


def _bin_features(
    carts: DataFrame,
    edges: Sequence[np.ndarray],
    kind: np.dtype,
    weights: Mapping[int, float],
) -> RDD:
    """Convert carts to an RDD of blocks, replacing the leading numeric columns with bin indexes."""
    num_columns = len(carts.columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [column.to_numpy() for column in batch.columns]
            columns[: len(edges)] = map(np.searchsorted, edges, columns)
            yield pa.record_batch(
                {"bins": [np.column_stack(columns).astype(kind).tobytes()]}
            )

    def unpack(partition_id: int, packed: Iterator) -> Iterator[blocks.Block]:
        rows = np.frombuffer(b"".join(batch.bins for batch in packed), kind)
        return blocks.build_blocks_by_label(
            partition_id, rows.reshape(-1, num_columns), weights
        )

    return carts.mapInArrow(pack, "bins binary").rdd.mapPartitionsWithIndex(unpack)


def _grow_tree(
    carts: RDD,
    candidates: SplitCandidates,
    settings: BoostingParams,
    rng: np.random.Generator,
) -> tuple[dict[int, int], dict[int, float]]:
    """Grow one tree and return each internal node's split index and each leaf's mean residual."""
    split_ids = {}
    reduce_depth = max(
        1, math.ceil(math.log(carts.getNumPartitions(), MAX_TASKS_PER_SUM))
    )
    batch_size = max(1, MAX_BINS_PER_PASS // candidates.starts[-1])

    def build_histograms(nodes: list[int]) -> np.ndarray:
        splits = {
            node: candidates.rules[split_id] for node, split_id in split_ids.items()
        }
        block_histograms = carts.map(
            partial(blocks.histograms, splits, nodes, candidates.starts)
        )
        return block_histograms.treeReduce(add, reduce_depth)

    (root,) = build_histograms([1])
    leaves = {1: candidates.total(root)}
    pending = [(1, root)] if settings.max_depth else []
    while pending:
        pending, batch, parents = pending[:-batch_size], pending[-batch_size:], {}
        for node, histogram in batch:
            if best_split := candidates.best(histogram, settings, rng):
                split_ids[node], leaves[2 * node], leaves[2 * node + 1] = best_split
                del leaves[node]
                if node.bit_length() < settings.max_depth:
                    smaller = min(
                        2 * node, 2 * node + 1, key=lambda child: leaves[child][CARTS]
                    )
                    parents[smaller] = histogram
        if parents:
            for (child, parent_hist), hist in zip(
                parents.items(), build_histograms(list(parents))
            ):
                pending += [(child, hist), (child ^ 1, parent_hist - hist)]
    return split_ids, {
        node: float(sums[ERROR] / (sums[WEIGHT] or 1)) for node, sums in leaves.items()
    }


def _to_node_rows(
    conditions: Mapping[int, tuple[int, float]], leaves: Mapping[int, float]
) -> list[tuple]:
    """Convert a tree to node rows, renumbering the nodes consecutively from 0."""
    ids = {node: index for index, node in enumerate(sorted([*conditions, *leaves]))}
    internal = [
        (ids[node], *condition, ids[2 * node], ids[2 * node + 1], None)
        for node, condition in conditions.items()
    ]
    return internal + [
        (ids[node], None, None, None, None, value) for node, value in leaves.items()
    ]
