"""Vectorised tokenisation and hashing of text batches, without a Python object per word."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.arrays import (
    to_list_array,
    to_string_array,
    to_struct_array,
    sizes_to_offsets,
    flatten_strings,
    mix,
    concat_ranges,
)

# The two separator sets. Non-ASCII characters are always part of a word.
WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Half-open, zero-based character ranges in the original text.
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def hash_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice of ``data``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = chunks[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes += sizes.astype(np.uint64) * np.uint64(HASH_MULTIPLIER)

    long_ids = np.flatnonzero(sizes > 8)
    n_tails = (sizes[long_ids] - 1) // 8
    offsets = 8 * concat_ranges(np.ones_like(n_tails), n_tails)
    ids = np.repeat(long_ids, n_tails)
    tails = (
        chunks[starts[ids] + offsets]
        & LOW_BYTE_MASKS[np.minimum(sizes[ids] - offsets, 8)]
    )
    hashes[long_ids] += np.add.reduceat(
        mix(tails ^ mix(offsets)), sizes_to_offsets(n_tails)[:-1]
    )
    return mix(hashes)


class WordBatch:
    """A tokenised batch of texts, with A-Z lowercased and words indexed from 0 across the batch.

    Text ``i`` contains the words in ``[bounds[i], bounds[i + 1])``. A null text has no words.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        self._texts = texts
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.raw, self._text_starts = flatten_strings(padded)
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        self._folded = np.frombuffer(
            self.raw.tobytes().translate(translation_table), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self._folded != ord(" "), prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        word_bytes = self._folded[self._folded != ord(" ")]
        return to_string_array(word_bytes, sizes_to_offsets(self.ends - self.starts))

    def phrases(self) -> SpanHasher:
        return SpanHasher(
            hash_slices(self._folded, self.starts, self.ends - self.starts)
        )

    def text_of(self, word_indexes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indexes, "right") - 1

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, ends and per-text offsets of all sliding windows of ``size`` words.

        A text with at least one word but fewer than ``size`` yields a single window.
        """
        lengths = np.minimum(self.counts, size)
        window_counts = np.where(self.counts > 0, self.counts - lengths + 1, 0)
        starts = concat_ranges(self.bounds[:-1], window_counts)
        return (
            starts,
            starts + np.repeat(lengths, window_counts),
            sizes_to_offsets(window_counts),
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of each text's maximal runs of words selected by ``mask``."""
        joined = np.zeros(len(self) + 1, bool)
        joined[1:-1] = mask[:-1] & mask[1:]
        joined[self.bounds] = False
        return (
            np.flatnonzero(mask & ~joined[:-1]),
            np.flatnonzero(mask & ~joined[1:]) + 1,
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Convert word ranges to a list of character spans per text (``SPANS_SCHEMA``)."""
        continuation_offsets = np.flatnonzero(self.raw & 0xC0 == 0x80)
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self._text_starts[self.text_of(starts)],
                self.starts[starts],
                self.ends[ends - 1],
            )
        )
        spans = to_struct_array(start=start - text_start, end=end - text_start)
        return to_list_array(spans, np.searchsorted(starts, self.bounds))

    def texts_without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the original texts with the given word ranges removed, preserving nulls."""
        span_offsets = concat_ranges(
            self.starts[starts], self.ends[ends - 1] - self.starts[starts]
        )
        removed_offsets = np.sort(
            np.concatenate([span_offsets, self._text_starts[1:] - 1])
        )
        bounds = self._text_starts - np.searchsorted(removed_offsets, self._text_starts)
        remaining = to_string_array(np.delete(self.raw, removed_offsets), bounds)
        return pc.if_else(self._texts.is_valid(), remaining, None)


class SpanHasher:
    """Polynomial rolling hash that hashes any span of a word sequence in constant time."""

    def __init__(self, word_hashes: np.ndarray):
        count = len(word_hashes)
        powers = np.cumprod(np.full(count, HASH_MULTIPLIER, np.uint64))
        self._inverses = np.cumprod(
            np.full(count + 1, pow(HASH_MULTIPLIER, -1, 2**64), np.uint64)
        )
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum(word_hashes * powers, out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def sliding(self, size: int) -> np.ndarray:
        """Hash every window of ``size`` words, including those that cross text boundaries."""
        return self.between(slice(None, -size), slice(size, None))
