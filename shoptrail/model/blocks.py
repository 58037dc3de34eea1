"""Executor-side operations on blocks of binned carts during tree training.

The root of a tree is node 1, and node n has left child 2n and right child 2n + 1.

This module depends only on numpy, so executors can run it without the package installed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from types import SimpleNamespace

import numpy as np

# Histogram row indexes: cart count, total weight, and weighted sum of residuals.
CARTS, WEIGHT, ERROR = range(3)

# The carts for one partition and label: bin indexes per column, log-odds, and a sampling mask.
Block = SimpleNamespace

# Maps each internal node to its split column and the first and last bins sent to the right child.
Splits = Mapping[int, tuple[int, int, int]]


def build_blocks_by_label(
    task: int, rows: np.ndarray, weights: Mapping[int, float]
) -> Iterator[Block]:
    """Yield a partition's blocks, one per label. Each row holds a cart's bins, then its label."""
    for label, weight in weights.items():
        bins = rows[rows[:, -1] == label, :-1].T.copy()
        yield Block(
            task=task,
            label=label,
            weight=weight,
            bins=bins,
            odds=np.zeros(bins.shape[1]),
        )


def next_round(
    splits: Splits,
    leaves: Mapping[int, float],
    seed: Sequence[int],
    share: float,
    block: Block,
) -> Block:
    """Return a new block with a tree added to its log-odds and rows resampled at rate ``share``."""
    log_odds = block.odds.copy()
    for node, mask in _iter_leaf_masks(
        splits, block.bins, np.ones(len(log_odds), bool)
    ):
        log_odds[np.flatnonzero(mask)] += leaves[node]
    draws = np.random.default_rng([*seed, block.label, 1 + block.task]).random(
        len(log_odds)
    )
    return Block(**{**vars(block), "odds": log_odds, "drawn": draws < share})


def histograms(
    splits: Splits, nodes: Sequence[int], starts: Sequence[int], block: Block
) -> np.ndarray:
    """Build a histogram of sampled carts for each of ``nodes``. ``starts`` holds column offsets."""
    sums = np.zeros((len(nodes), 3, starts[-1]))
    sums_by_node = dict(zip(nodes, sums))
    for node, mask in _iter_leaf_masks(splits, block.bins, block.drawn):
        if node not in sums_by_node:
            continue
        rows = np.flatnonzero(mask)
        residuals = block.label - 1 / (1 + np.exp(-block.odds.take(rows)))
        for column, start, end in zip(block.bins, starts, starts[1:]):
            bins = column.take(rows).astype(np.intp)
            sums_by_node[node][CARTS, start:end] = np.bincount(
                bins, minlength=end - start
            )
            sums_by_node[node][ERROR, start:end] = np.bincount(
                bins, residuals, end - start
            )
    sums[:, [WEIGHT, ERROR]] = block.weight * sums[:, [CARTS, ERROR]]
    return sums


def _iter_leaf_masks(
    splits: Splits, bins: np.ndarray, mask: np.ndarray, node: int = 1
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf under ``node`` with a mask of that node's carts that reach the leaf."""
    if node not in splits:
        yield node, mask
        return
    column, first_bin, last_bin = splits[node]
    right_mask = mask & (bins[column] >= first_bin) & (bins[column] <= last_bin)
    yield from _iter_leaf_masks(splits, bins, mask ^ right_mask, 2 * node)
    yield from _iter_leaf_masks(splits, bins, right_mask, 2 * node + 1)
