"""Byte-pair encoding with bounded lookahead (Berglund and van der Merwe, NCMA 2023)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from shoptrail.llm.arrays import concat_ranges

STEP_SYMBOLS = 4096
NO_MERGE, STALE = np.iinfo(np.int32).max, -1

Merges = Sequence[tuple[str, str]]


def sufficient_lookahead(merges: Merges) -> int:
    """Return how many trailing symbols may be tokenized differently if more input is appended.

    A change propagates left one token at a time: a merge may or may not consume the token ``left``,
    and only a later merge whose right part starts with ``left`` can propagate that further. The
    result is the length of the longest such chain. The bound only holds if no merge uses a token
    produced by a later merge; otherwise ``ValueError`` is raised.
    """
    chain_length_by_prefix = {}
    later_tokens = set()
    max_chain_length = 0
    for left, right in reversed(merges):
        if left in later_tokens or right in later_tokens:
            raise ValueError(
                f"The merge of {left!r} and {right!r} precedes one of its parts."
            )
        later_tokens.add(left + right)
        chain_length = len(left) + chain_length_by_prefix.get(left, 0)
        max_chain_length = max(max_chain_length, chain_length)
        for length in range(1, len(right) + 1):
            chain_length_by_prefix[right[:length]] = max(
                chain_length, chain_length_by_prefix.get(right[:length], 0)
            )
    return max_chain_length


class BpeTransducer:
    """Streaming left-to-right BPE encoder, vectorised across words.

    Buffers at most ``lookahead`` symbols plus one step per word. Tokens that end before the
    lookahead region are stable and are emitted; the remaining symbols are reread in the next step.
    """

    def __init__(
        self, vocabulary: Mapping[str, int], merges: Merges, step: int = STEP_SYMBOLS
    ):
        self.lookahead = sufficient_lookahead(merges)
        self._window = self.lookahead + max(step, *map(len, vocabulary))
        pairs = [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        pairs = np.array([*pairs, np.iinfo(np.int64).max])
        self._ranks = np.argsort(pairs).astype(np.int32)
        self._pairs = np.sort(pairs)
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )

    def stream(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each step's newly stable tokens and the positions of their last symbols."""
        cursors, ends = offsets[:-1], offsets[1:]
        while (is_active := cursors < ends).any():
            cursors = cursors[is_active]
            ends = ends[is_active]
            window_sizes = np.minimum(ends - cursors, self._window)
            stable_until = np.where(
                cursors + window_sizes == ends,
                ends,
                cursors + window_sizes - self.lookahead,
            )
            positions = concat_ranges(cursors, window_sizes)
            word_ids = np.repeat(np.arange(len(cursors), dtype=np.int32), window_sizes)
            tokens = self._merge(symbols[positions], word_ids)
            stable = np.flatnonzero(
                (tokens >= 0) & (positions < stable_until[word_ids])
            )
            np.maximum.at(cursors, word_ids[stable], positions[stable] + 1)
            yield tokens[stable], positions[stable]

    def _merge(self, tokens: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Apply each word's highest-priority merge until none applies.

        Returns the token that ends at each position, or -1 where no token ends.
        """
        result = np.full(len(tokens), -1, np.int32)
        positions = np.arange(len(tokens))
        ranks = np.full(len(tokens), STALE, np.int32)
        while len(tokens):
            last_indices = np.flatnonzero(np.diff(word_ids, append=-1))
            ranks[last_indices] = NO_MERGE
            stale = np.flatnonzero(ranks == STALE)
            ranks[stale] = self._rank(tokens[stale], tokens[stale + 1])
            sizes = np.diff(last_indices, prepend=-1)
            best_ranks = np.repeat(
                np.minimum.reduceat(ranks, last_indices + 1 - sizes), sizes
            )
            is_active = best_ranks != NO_MERGE
            result[positions[~is_active]] = tokens[~is_active]

            # When pairs overlap, as in "aaaa", merge every second pair, starting from the left.
            pairs = np.flatnonzero(is_active & (ranks == best_ranks))
            run_start = np.maximum.accumulate(
                np.where(np.diff(pairs, prepend=-2) > 1, pairs, 0)
            )
            pairs = pairs[(pairs - run_start) % 2 == 0]
            tokens[pairs + 1] = self._merged[ranks[pairs]]
            ranks[pairs - 1] = ranks[pairs + 1] = STALE
            is_active[pairs] = False
            tokens = tokens[is_active]
            word_ids = word_ids[is_active]
            positions = positions[is_active]
            ranks = ranks[is_active]
        return result

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], NO_MERGE)
