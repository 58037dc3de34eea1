"""A linear-chain conditional random field with two tags (Lafferty et al., ICML 2001).

A tagging scores the weights of the features of each word tagged 1, plus ``coupling`` for each two
neighbours that both are. Sequences lie end to end in flat arrays, with ``bounds`` between them.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shoptrail.llm.arrays import flat_bytes
from shoptrail.llm.words import hash_slices

# A word's features are itself and its beginnings of these many bytes, which inflections share.
STEM_BYTES = range(3, 11)

MAX_LOG_ODDS = 30
TOLERANCE = 1e-10


def features_by_kind(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature: the words' hashes, and the word that each belongs to."""
    data, bounds = flat_bytes(words)
    starts, sizes = bounds[:-1], np.diff(bounds)
    yield ~hash_slices(data, starts, sizes), np.arange(len(words))
    for size in STEM_BYTES:
        owners = np.flatnonzero(sizes >= size)
        yield hash_slices(data, starts[owners], np.full(len(owners), size)), owners


def forward(odds: np.ndarray, bounds: np.ndarray, coupling: float) -> np.ndarray:
    """The factor by which all earlier words of its sequence change each word's odds.

    The recursion is swept over all places at once, and again wherever its input has changed. A
    word's influence fades within a few steps, so few sweeps are needed however long the sequence.
    """
    follows = np.ones(len(odds) + 1, bool)
    follows[bounds] = False
    messages = np.ones(len(odds))
    places = np.flatnonzero(follows)
    while len(places):
        before = odds[places - 1] * messages[places - 1]
        updated = (1 + np.exp(coupling) * before) / (1 + before)
        changed = np.abs(updated - messages[places]) > TOLERANCE * updated
        messages[places] = updated
        places = places[changed] + 1
        places = places[follows[places]]
    return messages


def forward_backward(
    scores: np.ndarray, bounds: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Each word's marginal probability of tag 1, and its odds given only the words up to it."""
    odds = np.exp(np.clip(scores, -MAX_LOG_ODDS, MAX_LOG_ODDS))
    so_far = odds * forward(odds, bounds, coupling)
    overall = so_far * forward(odds[::-1], len(odds) - bounds, coupling)[::-1]
    return overall / (1 + overall), so_far


@dataclass(frozen=True)
class Tagger:
    """A fitted field: ``weights`` for the sorted hashes of ``features``, of which it has some."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        words: pa.DictionaryArray,
        bounds: np.ndarray,
        tags: np.ndarray,
        penalty: float = 0.3,
    ) -> Tagger:
        """Maximise the likelihood of the words' boolean ``tags``, less a squared ``penalty``."""
        hashes, owners = map(np.concatenate, zip(*features_by_kind(words.dictionary)))
        features, feature_no = np.unique(hashes, return_inverse=True)
        word_no = words.indices.to_numpy()
        distinct = len(words.dictionary)
        follows = np.setdiff1d(np.arange(len(tags)), bounds)
        pairs = np.sum(tags[follows - 1] & tags[follows])

        def loss(point: np.ndarray) -> tuple[float, np.ndarray]:
            weights, (bias, coupling) = point[:-2], np.clip(
                point[-2:], -MAX_LOG_ODDS, MAX_LOG_ODDS
            )
            scores = bias + np.bincount(owners, weights[feature_no], distinct)
            scores = np.clip(scores, -MAX_LOG_ODDS, MAX_LOG_ODDS)[word_no]
            marginals, so_far = forward_backward(scores, bounds, coupling)
            value = np.log1p(so_far).sum() - scores[tags].sum() - coupling * pairs
            excess = np.bincount(word_no, marginals - tags, distinct)
            before = np.exp(coupling) * so_far[follows - 1]
            excess_pairs = np.sum(marginals[follows] * before / (1 + before)) - pairs
            slope = np.r_[
                np.bincount(feature_no, excess[owners]), excess.sum(), excess_pairs
            ]
            shrunk = np.r_[weights, 0, coupling]
            return value + penalty * np.sum(shrunk**2) / 2, slope + penalty * shrunk

        start = np.r_[
            np.zeros(len(features)), np.log((tags.sum() + 1) / (len(tags) + 1)), 0
        ]
        point = minimise(loss, start)
        return cls(features, point[:-2], float(point[-2]), float(point[-1]))

    def marginals(self, words: pa.DictionaryArray, bounds: np.ndarray) -> np.ndarray:
        """Each word's probability of tag 1, given its whole sequence."""
        hashes, owners = map(np.concatenate, zip(*features_by_kind(words.dictionary)))
        hashes, feature_no = np.unique(hashes, return_inverse=True)
        found = np.minimum(
            np.searchsorted(self.features, hashes), len(self.features) - 1
        )
        weights = np.where(self.features[found] == hashes, self.weights[found], 0)
        scores = self.bias + np.bincount(
            owners, weights[feature_no], len(words.dictionary)
        )
        return forward_backward(
            scores[words.indices.to_numpy()], bounds, self.coupling
        )[0]


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    steps: int = 60,
) -> np.ndarray:
    """The minimum of a convex function that gives its value and gradient, by L-BFGS."""

    def dot(one: np.ndarray, other: np.ndarray) -> float:
        return np.einsum("i,i", one, other)

    (value, slope), history = loss(point), deque(maxlen=6)
    for _ in range(steps):
        direction, shares = -slope, []
        for move, turn, curvature in reversed(history):
            shares.append(dot(move, direction) / curvature)
            direction -= shares[-1] * turn
        if history:
            direction *= history[-1][2] / dot(history[-1][1], history[-1][1])
        else:
            direction /= 1 + np.sqrt(dot(slope, slope))
        for (move, turn, curvature), share in zip(history, reversed(shares)):
            direction += (share - dot(turn, direction) / curvature) * move

        while (trial := loss(point + direction))[0] > value + 1e-4 * dot(
            slope, direction
        ) + 1e-9:
            direction /= 2
        gain, turn = value - trial[0], trial[1] - slope
        point, (value, slope) = point + direction, trial
        if gain <= 1e-5 * value or dot(direction, turn) <= 0:
            break
        history.append((direction, turn, dot(direction, turn)))
    return point
