"""Vectorised inference for boosted trees on a batch of carts, inside a Spark task.

Written as one SQL expression, 500 trees are too large for Spark to compile. Small trees are
evaluated with bitmasks instead, and all others by traversal; both reach the same leaves.

This module imports only numpy and Arrow, so that tasks can run it without the package installed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BITMASK_LEAVES = 64
MASK_BYTES = 64 * 2**20
ROWS_PER_BATCH = 256

Trees = Sequence[Sequence[Mapping]]


class InputEncoder:
    """Encodes cart fields as feature vectors.

    Each feature spec is a tuple of source field, category (one-hot features only), mean and
    standard deviation. One-hot indices are looked up by value, which scales to high cardinality.
    """

    def __init__(
        self, feature_specs: Sequence[tuple[str | None, str | None, float, float]]
    ):
        self._sources = np.array([spec[0] or "" for spec in feature_specs], str)
        self._means, self._deviations = (
            np.array([spec[2:] for spec in feature_specs]).reshape(-1, 2).T
        )
        self._numbers, self._flags = {}, defaultdict(dict)
        for index, (source, category, *_) in enumerate(feature_specs):
            if category is not None:
                self._flags[source][category] = index
            elif source:
                self._numbers[source] = index

    def matrix(self, carts: pa.StructArray, blanked: str | None = None) -> np.ndarray:
        """Return the scaled feature matrix, with one row per cart.

        Null numeric values become NaN. Features derived from the ``blanked`` field are set to 0.
        """
        values = np.zeros((len(carts), len(self._sources)))
        for source, index in self._numbers.items():
            values[:, index] = carts.field(source).to_numpy(zero_copy_only=False)
        for source, category_indices in self._flags.items():
            codes = (
                pc.index_in(carts.field(source), pa.array(category_indices))
                .fill_null(-1)
                .to_numpy()
            )
            values[
                codes >= 0, np.array(list(category_indices.values()))[codes[codes >= 0]]
            ] = 1
        return np.where(
            self._sources == blanked, 0, (values - self._means) / self._deviations
        )


class Forest:
    """A tree ensemble over named features. Each tree is a list of nodes with the root first."""

    def __init__(self, trees: Trees, feature_names: Sequence[str]):
        feature_indices = {name: index for index, name in enumerate(feature_names)}
        splits = {
            (node["feature_name"], node["threshold"])
            for nodes in trees
            for node in nodes
            if node["leaf_value"] is None
        }
        split_features = {name for name, _ in splits}
        if unknown := split_features - feature_indices.keys():
            raise ValueError(
                f"The trees use features that the model lacks: {sorted(unknown)}"
            )
        self.tree_count = len(trees)
        mask_bytes = 8 * self.tree_count * (len(splits) + 2 * len(split_features))
        use_bitmasks = (
            max(map(len, trees)) < 2 * MAX_BITMASK_LEAVES and mask_bytes <= MASK_BYTES
        )
        self._trees = (_QuickScorerEvaluator if use_bitmasks else _TraversalEvaluator)(
            trees, feature_indices
        )

    def log_odds(
        self, inputs: np.ndarray, stages: Sequence[int] | None = None
    ) -> np.ndarray:
        """Return log-odds per row and stage, where stage n sums the leaves of the first n trees.

        Defaults to a single stage with all trees. NaN inputs are treated as missing.
        """
        tree_counts = np.clip(stages or [self.tree_count], 0, self.tree_count)
        margins = np.empty((len(inputs), len(tree_counts)))
        for start in range(0, len(inputs), ROWS_PER_BATCH):
            batch = slice(start, start + ROWS_PER_BATCH)
            leaf_values = self._trees.reached(inputs[batch])
            if stages:
                margins[batch] = np.where(
                    tree_counts > 0, leaf_values.cumsum(axis=1)[:, tree_counts - 1], 0
                )
            else:
                margins[batch] = leaf_values.sum(axis=1, keepdims=True)
        return margins


class _TraversalEvaluator:
    """Traverses all trees for all rows at once, one level at a time."""

    def __init__(self, trees: Trees, feature_indices: Mapping[str, int]):
        tree_sizes = [len(nodes) for nodes in trees]
        self._roots = np.cumsum([0, *tree_sizes[:-1]])
        nodes = [node for tree in trees for node in tree]

        def to_array(field: str, dtype: type) -> np.ndarray:
            return np.array([node[field] or 0 for node in nodes], dtype)

        self._place = np.array(
            [feature_indices.get(node["feature_name"], -1) for node in nodes]
        )
        self._threshold = to_array("threshold", float)
        self._value = to_array("leaf_value", float)
        self._missing_left = to_array("missing_left", bool)
        self._left = to_array("left_node", int) + np.repeat(self._roots, tree_sizes)
        self._right = to_array("right_node", int) + np.repeat(self._roots, tree_sizes)

    def reached(self, inputs: np.ndarray) -> np.ndarray:
        current_nodes = np.tile(self._roots, len(inputs))
        active = np.arange(len(current_nodes))
        while len(active := active[self._place[current_nodes[active]] >= 0]):
            node = current_nodes[active]
            value = inputs[active // len(self._roots), self._place[node]]
            is_left = (value <= self._threshold[node]) | np.isnan(
                value
            ) & self._missing_left[node]
            current_nodes[active] = np.where(
                is_left, self._left[node], self._right[node]
            )
        return self._value[current_nodes].reshape(len(inputs), -1)


class _QuickScorerEvaluator:
    """QuickScorer (Lucchese et al., SIGIR 2015): evaluates all trees with one lookup per feature.

    Each leaf of a tree maps to one bit, left to right. When a row takes a split's right branch,
    the bits of the left subtree are cleared. The lowest remaining set bit is the exit leaf.
    """

    def __init__(self, trees: Trees, feature_indices: Mapping[str, int]):
        splits_by_feature = defaultdict(list)
        leaves = [
            self._read_tree(tree_index, nodes, splits_by_feature)
            for tree_index, nodes in enumerate(trees)
        ]
        max_leaves = max(map(len, leaves))
        self._tree_count = len(trees)
        self._bits = np.uint32 if max_leaves <= 32 else np.uint64
        self._leaves = np.concatenate(
            [values + [0.0] * (max_leaves - len(values)) for values in leaves]
        )
        self._first_leaf = np.arange(self._tree_count) * max_leaves
        self._masks = [
            (feature_indices[name], *self._tabulate(splits))
            for name, splits in splits_by_feature.items()
        ]

    def reached(self, inputs: np.ndarray) -> np.ndarray:
        candidate_leaves = np.full((len(inputs), self._tree_count), ~self._bits(0))
        for feature_index, thresholds, masks in self._masks:
            bin_indices = np.searchsorted(thresholds, inputs[:, feature_index])
            # Rows below every threshold clear no bits, the common case for one-hot features.
            rows = np.flatnonzero(bin_indices)
            if 2 * len(rows) > len(inputs):
                candidate_leaves &= masks[bin_indices]
            else:
                candidate_leaves[rows] &= masks[bin_indices[rows]]
        exit_leaf_indices = np.bitwise_count(
            ~candidate_leaves & (candidate_leaves - self._bits(1))
        )
        return self._leaves.take(self._first_leaf + exit_leaf_indices)

    @staticmethod
    def _read_tree(
        tree_index: int, nodes: Sequence[Mapping], splits_by_feature: dict
    ) -> list[float]:
        """Add the tree's splits to ``splits_by_feature``; return its leaf values, left to right."""
        leaves = []

        def visit(node: Mapping) -> None:
            if node["leaf_value"] is not None:
                leaves.append(node["leaf_value"])
                return
            first_leaf = len(leaves)
            visit(nodes[node["left_node"]])
            left_mask = (1 << len(leaves)) - (1 << first_leaf)
            split = (node["threshold"], tree_index, left_mask, not node["missing_left"])
            splits_by_feature[node["feature_name"]].append(split)
            visit(nodes[node["right_node"]])

        visit(nodes[0])
        return leaves

    def _tabulate(self, splits: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        """Return a feature's sorted thresholds and its bitmask lookup table.

        Row i holds the leaves still reachable for a value above the first i thresholds. The final
        threshold is infinity and only NaN sorts after it, so the last row handles missing values.
        """
        split_values, tree_indices, left_masks, missing_right = zip(*splits)
        tree_indices = np.array(tree_indices)
        missing_right = np.array(missing_right)
        keep_masks = ~np.array(left_masks, self._bits)
        thresholds = np.unique([*split_values, np.inf])
        masks = np.full((len(thresholds) + 1, self._tree_count), ~self._bits(0))
        np.bitwise_and.at(
            masks,
            (np.searchsorted(thresholds, split_values) + 1, tree_indices),
            keep_masks,
        )
        masks = np.bitwise_and.accumulate(masks, dtype=self._bits)
        masks[-1] = ~self._bits(0)
        np.bitwise_and.at(
            masks[-1], tree_indices[missing_right], keep_masks[missing_right]
        )
        return thresholds, masks
