"""Split texts at guaranteed token boundaries so that each distinct chunk is tokenized once."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shoptrail.llm.arrays import (
    to_list_array,
    to_string_array,
    sizes_to_offsets,
    flatten_strings,
    flatten_lists,
    interleave,
    mix,
    concat_ranges,
)

# Number of cache slots (112 MiB in total) and the size limits for a cached chunk.
CACHED_CHUNKS = 2**21
MAX_CACHED_CHUNK_BYTES = 24
MAX_CACHED_CHUNK_IDS = 8

# Pre-tokenization pattern of tokenizers that drop whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}

# Every possible first byte of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = string.whitespace.encode() + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
PUNCTUATION = b".,!?;:"

# Maps chunks to lists of 32-bit token ids.
EncodeFn = Callable[[pa.Array], pa.Array]


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` JSON file, looking in ``$TOKENIZER_DIR`` if ``path`` does not exist."""
    resolved_path = (
        Path(path)
        if Path(path).exists()
        else Path(os.environ.get("TOKENIZER_DIR", ""), path)
    )
    return resolved_path.read_text(encoding="utf-8")


class ChunkCache:
    """Encodes texts chunk by chunk, with a fixed-size cache for short chunks.

    Texts are split before the last character of a whitespace run and between a word and its
    punctuation. This does not change the ids of byte-level and end-of-word-suffix tokenizers. Other
    tokenizers receive unsplit texts.
    """

    def __init__(self, tokenizer_json: str, encode: EncodeFn):
        settings = json.loads(tokenizer_json)
        added_tokens = [token["content"].encode() for token in settings["added_tokens"]]
        self._gap_bytes = WHITESPACE_LEAD_BYTES + bytes(
            token[0] for token in added_tokens
        )
        splits_words = drops_whitespace(settings) or _keeps_leading_spaces(settings)
        is_supported = splits_words and has_plain_added_tokens(settings)
        self._can_cut = is_supported and not any(
            self._cuts(np.frombuffer(token, np.uint8), [len(token)]).any()
            for token in added_tokens
        )
        self._encode = encode

    def __getstate__(self) -> dict:
        """Exclude the cache slots from pickling, so that each worker populates its own."""
        return {name: value for name, value in vars(self).items() if name != "_slots"}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, or an empty list for a null text."""
        data, text_offsets = flatten_strings(texts)
        is_boundary = (
            self._cuts(data, text_offsets)
            if self._can_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = (
            to_string_array(data, chunk_offsets)
            .view(pa.large_binary())
            .dictionary_encode()
        )
        ids, id_offsets = flatten_lists(
            self._ids(chunks.dictionary).take(chunks.indices)
        )
        return to_list_array(
            ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    def _ids(self, chunks: pa.Array) -> pa.Array:
        """Return each distinct chunk's ids. The cache is direct-mapped and evicts on collision."""
        slot_keys, slot_ids = self._slots
        keys, is_short = _build_cache_keys(chunks)
        slots = reduce(lambda hashes, part: mix(hashes + part), keys.T, 0) % len(
            slot_keys
        )
        is_cached = is_short & (slot_keys[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)
        padded = slot_ids[slots[hits]]
        cached_ids = to_list_array(
            padded[padded >= 0], sizes_to_offsets((padded >= 0).sum(axis=1))
        )

        encoded = self._encode(chunks.take(misses).view(pa.large_string()))
        ids, offsets = flatten_lists(encoded)
        counts = np.diff(offsets)
        cacheable = np.flatnonzero(is_short[misses] & (counts <= MAX_CACHED_CHUNK_IDS))
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        to_cache = cacheable[first_indices]
        padded = np.full((len(to_cache), MAX_CACHED_CHUNK_IDS), -1, np.int32)
        padded[np.arange(MAX_CACHED_CHUNK_IDS) < counts[to_cache, None]] = ids[
            concat_ranges(offsets[to_cache], counts[to_cache])
        ]
        slot_keys[target_slots], slot_ids[target_slots] = keys[misses[to_cache]], padded
        return interleave(is_cached, cached_ids, encoded)

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray]:
        """Lazily allocated arrays of cache keys and padded token ids."""
        keys = np.zeros((CACHED_CHUNKS, MAX_CACHED_CHUNK_BYTES // 8), np.uint64)
        return keys, np.zeros((CACHED_CHUNKS, MAX_CACHED_CHUNK_IDS), np.int32)

    def _cuts(self, data: np.ndarray, text_offsets: Sequence[int]) -> np.ndarray:
        """Return a mask of the byte offsets, 0 through ``len(data)``, where a chunk may start."""
        raw = data.tobytes()
        is_boundary = np.zeros(len(data) + 1, bool)

        def is_in(byte_set: bytes) -> np.ndarray:
            return np.frombuffer(
                raw.translate(bytes(byte in byte_set for byte in range(256))), bool
            )

        continues_text = np.append(~is_in(self._gap_bytes), False)
        continues_text[text_offsets] = False
        precedes_content = continues_text[1:-1]
        ends_line = (data[:-1] == ord("\n")) & precedes_content
        is_boundary[:-2] = ends_line | (data[:-1] == ord(" ")) & precedes_content
        is_boundary[1:-1] |= (
            ends_line | is_in(ALPHANUMERIC)[:-1] & is_in(PUNCTUATION)[1:]
        )
        return is_boundary


def _build_cache_keys(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a fixed-width prefix key per chunk and a mask of the chunks that fit in their key.

    Bytes are inverted so that no valid UTF-8 byte collides with the zero padding.
    """
    data, offsets = flatten_strings(chunks)
    padded = np.append(~data, np.zeros(MAX_CACHED_CHUNK_BYTES, np.uint8))
    sizes = np.diff(offsets)
    keys = sliding_window_view(padded, MAX_CACHED_CHUNK_BYTES)[offsets[:-1]]
    keys *= np.arange(MAX_CACHED_CHUNK_BYTES) < sizes[:, None]
    return keys.view(np.uint64), sizes <= MAX_CACHED_CHUNK_BYTES


def get_tokenizer_steps(settings: dict, stage: str) -> list[dict]:
    """Return the steps of a tokenizer's ``normalizer`` or ``pre_tokenizer``."""
    step = settings[stage] or {"normalizers": []}
    return step.get("normalizers", step.get("pretokenizers", [step]))


def drops_whitespace(settings: dict) -> bool:
    """Return whether the tokenizer keeps only the lowercased matches of ``WORD_PATTERN``."""
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    split_config = {
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        get_tokenizer_steps(settings, "normalizer"),
        get_tokenizer_steps(settings, "pre_tokenizer"),
    ) == (
        [{"type": "NFC"}, collapse_whitespace, {"type": "Lowercase"}],
        [{"type": "Split", **split_config}, {**BYTE_LEVEL_CONFIG, "use_regex": False}],
    )


def _keeps_leading_spaces(settings: dict) -> bool:
    pre_tokenizers = get_tokenizer_steps(settings, "pre_tokenizer")
    return not get_tokenizer_steps(settings, "normalizer") and pre_tokenizers == [
        {**BYTE_LEVEL_CONFIG, "use_regex": True}
    ]


def has_plain_added_tokens(settings: dict) -> bool:
    """Return whether all added tokens are matched literally, regardless of the surrounding text."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return not any(
        token[option] for token in settings["added_tokens"] for option in options
    )
