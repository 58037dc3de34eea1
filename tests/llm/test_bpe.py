import functools
import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shoptrail.llm import chunks
from shoptrail.llm.bpe import Decoder, Encoder, decode_documents, encode_documents
from shoptrail.llm.chunks import ChunkCache, read_tokenizer
from shoptrail.llm.queries import DEFAULT_TOKENIZER, bpe_round_trip
from shoptrail.llm.transducer import BpeTransducer, sufficient_lookahead
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    read_table_rows,
    to_row_multiset,
)
from tests.support import data_dir, make_df

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"

# Synthetic fragments that stress normalisation, pre-tokenization and chunking.
TEXT_FRAGMENTS = [
    *[
        "the",
        "The",
        "ing",
        "a",
        "aaa",
        "'s",
        "'LL",
        "'",
        "1",
        "42",
        ".",
        ",",
        "!",
        "?!",
        ":",
        "<",
    ],
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "　",
    ],
    *["é", "é", "́", "̸", "İ", "ΟΔΟΣ", "ß", "한", "하", "漢字", "😀", "½", "\0"],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof", "</w>"],
]


@functools.cache
def library(name):
    return Tokenizer.from_str(read_tokenizer(name))


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, BYTE_LEVEL_TOKENIZER])
def test_encode_and_decode_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(chunks, "CACHED_CHUNKS", 500)
    rng = random.Random(0)
    config = read_tokenizer(name)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=i % 14)) for i in range(8_000)]
    texts += [
        "".join(rng.choices("etaoinshr", k=6_000)),
        "a" * 5_001,
        "!" * 4_000,
        "ha" * 3_000,
    ]
    cache = ChunkCache(config, Encoder(config, step=1))
    ids = pa.concat_arrays(
        [cache.encode(pa.array(texts[offset::3])) for offset in range(3)]
    )
    expected = [
        reference_token_ids(name, text)
        for offset in range(3)
        for text in texts[offset::3]
    ]
    assert ids.to_pylist() == expected

    expected += [
        rng.choices(range(id_limit), k=9)
        for id_limit in (256, 60_000)
        for _ in range(500)
    ]
    decoded = Decoder(config).decode(pa.array(expected, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library(name).decode(token_ids, False) for token_ids in expected
    ]


def test_lookahead_covers_full_merge_chain():
    letters = "abcdefghijklmnop"
    merges = list(itertools.pairwise(letters))[::-1]
    vocabulary = {token: i for i, token in enumerate([*letters, *map("".join, merges)])}
    transducer = BpeTransducer(vocabulary, merges, step=1)
    id_to_token = list(vocabulary)
    assert (
        transducer.lookahead == len(merges) and sufficient_lookahead(merges[::-1]) == 1
    )

    # Whether "a" merges depends on where the letter sequence ends, however far away that is.
    for size in range(1, len(letters) + 1):
        symbols = np.array([0] * 7 + [*range(size)] + [0] * 30, np.int32)
        steps = list(transducer.stream(symbols, np.array([0, len(symbols)])))
        pairs = [letters[i : i + 2] for i in range(size % 2, size, 2)]
        tokens = [id_to_token[token_id] for emitted, _ in steps for token_id in emitted]
        assert tokens == ["a"] * (7 + size % 2) + pairs + ["a"] * 30 and len(steps) > 5


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="precedes"):
        sufficient_lookahead([("ab", "c"), ("a", "b")])


def test_streaming_decoder_buffers_partial_multibyte_characters():
    ids = reference_token_ids(BYTE_LEVEL_TOKENIZER, "a😀")
    pieces = list(
        Decoder(read_tokenizer(BYTE_LEVEL_TOKENIZER)).stream(np.array(ids)[:, None])
    )
    assert len(ids) > 2 and [piece for piece in pieces if piece] == ["a", "😀"]


def test_edge_case_rows_round_trip_exactly(spark):
    encoded_df = encode_documents(
        documents(spark, make_edge_case_rows()), BYTE_LEVEL_TOKENIZER
    )
    expected = Counter((doc_id, text or "") for doc_id, text in make_edge_case_rows())
    assert (
        to_row_multiset(decode_documents(encoded_df, BYTE_LEVEL_TOKENIZER)) == expected
    )
    assert encode_documents(documents(spark, []), BYTE_LEVEL_TOKENIZER).collect() == []


def test_readable_decoding_skips_null_and_unknown_ids(spark):
    rows = [
        (1, [None, -5, *reference_token_ids(DEFAULT_TOKENIZER, "Café  Crème"), 10**6]),
        (2, None),
    ]
    encoded_df = make_df(spark, "doc_id bigint, token_ids array<int>", rows)
    decoded_df = decode_documents(encoded_df, DEFAULT_TOKENIZER, readable=True)
    assert to_row_multiset(decoded_df) == Counter([(1, "café crème "), (2, "")])


def test_query_digests_match_reference_tokenizer(spark):
    expected = Counter()
    for doc_id, text in read_table_rows("documents", "doc_id", "text"):
        ids = reference_token_ids(DEFAULT_TOKENIZER, text)
        decoded = library(DEFAULT_TOKENIZER).decode(ids, skip_special_tokens=False)
        expected[
            doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded)
        ] += 1
    assert to_row_multiset(bpe_round_trip(spark, data_dir("sf0.01"))) == expected
