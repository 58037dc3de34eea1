"""Vectorized tokenization, hashing and span removal match their regex equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.words import NOT_ALPHANUMERIC, WHITESPACE, WordBatch
from tests.llm.samples import alphanumeric_words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "😀",
    "\0",
    " ",
    "\n",
    ".",
    "\xa0",
    "abcdefgh",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)
fast_settings = settings(max_examples=150, deadline=None, database=None)


@fast_settings
@given(TEXTS)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts):
    words = WordBatch(pa.array(["skipped", *texts], pa.string())[1:], NOT_ALPHANUMERIC)
    expected = [word for text in texts for word in alphanumeric_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(alphanumeric_words(text)) for text in texts]

    starts, ends, _ = words.windows(2)
    ngrams = [tuple(expected[start:end]) for start, end in zip(starts, ends)]
    hashes = words.phrases().between(starts, ends).tolist()
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


@fast_settings
@given(TEXTS, st.integers(0, 1000))
def test_spans_are_character_offsets_of_removed_text(texts, seed):
    words = WordBatch(pa.array(texts, pa.string()), WHITESPACE)
    mask = np.random.default_rng(seed).random(len(words)) < 0.6
    runs, removed_word_count = words.runs(mask), 0
    for text, spans, remaining in zip(
        texts, words.spans(*runs).to_pylist(), words.texts_without(*runs)
    ):
        for span in reversed(spans):
            removed_word_count += len(
                re.findall(r"[^ \n]+", text[span["start"] : span["end"]])
            )
            text = text[: span["start"]] + text[span["end"] :]
        assert remaining.as_py() == text
    assert removed_word_count == mask.sum()
