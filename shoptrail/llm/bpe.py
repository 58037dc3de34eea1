"""Encode documents with a byte-level BPE tokenizer and decode token ids back to text."""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from shoptrail.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    list_offsets,
)
from shoptrail.llm.chunks import (
    ChunkCache,
    has_plain_added_tokens,
    read_tokenizer,
    get_tokenizer_steps,
)
from shoptrail.llm.tasks import broadcast, apply_arrow_kernel
from shoptrail.llm.transducer import STEP_SYMBOLS, BpeTransducer

IDS_PER_BATCH = 16_384


def byte_level_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if printable, else U+0100 onwards."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    ]


class Encoder:
    """BPE encoder for a ``tokenizers`` file. The library only normalises and pre-tokenizes."""

    def __init__(self, tokenizer_json: str, step: int = STEP_SYMBOLS):
        settings = json.loads(tokenizer_json)
        model = settings["model"]
        step_types = {
            config["type"] for config in get_tokenizer_steps(settings, "pre_tokenizer")
        }
        has_unsupported_options = any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in step_types
            or has_unsupported_options
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")
        if not has_plain_added_tokens(settings):
            raise ValueError("Added tokens must be matched as they are written.")
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.transducer = BpeTransducer(vocabulary, merges, step)

        self._inner, self._final = np.zeros((2, 0x200), np.int32)
        for character in byte_level_alphabet():
            self._inner[ord(character)] = vocabulary[character]
            self._final[ord(character)] = vocabulary[character + suffix]
        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, added_token_ids, text_offsets = self._split(
            texts.to_numpy(zero_copy_only=False)
        )
        characters = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        word_offsets = sizes_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        symbols = self._inner[characters]
        symbols[word_offsets[1:] - 1] = self._final[characters[word_offsets[1:] - 1]]
        symbols[word_offsets[list(added_token_ids)]] = list(added_token_ids.values())

        token_by_end = np.full(len(symbols), -1, np.int32)
        for tokens, positions in self.transducer.stream(symbols, word_offsets):
            token_by_end[positions] = tokens
        positions = np.flatnonzero(token_by_end >= 0)
        return to_list_array(
            token_by_end[positions],
            np.searchsorted(positions, word_offsets[text_offsets]),
        )

    def _split(
        self, texts: Iterable[str]
    ) -> tuple[list[str], dict[int, int], list[int]]:
        """Return all words, the added-token ids by placeholder word index, and the text offsets."""
        words, added_token_ids, offsets = [], {}, [0]
        normalize = self._normalizer.normalize_str if self._normalizer else str
        pre_tokenize = self._splitter.pre_tokenize_str
        for text in texts:
            for part in self._added_pattern.split(text):
                if part in self._added:
                    added_token_ids[len(words)] = self._added[part]
                    words.append("?")
                else:
                    words += [word for word, _ in pre_tokenize(normalize(part))]
            offsets.append(len(words))
        return words, added_token_ids, offsets


class Decoder:
    """Incremental decoder from token ids to UTF-8 text that buffers at most three bytes.

    By default the output matches the ``tokenizers`` library, which joins the raw tokens with spaces
    if the file defines no decoder. Set ``readable`` to get the text they represent instead.
    """

    def __init__(self, tokenizer_json: str, readable: bool = False):
        settings = json.loads(tokenizer_json)
        if (
            settings["decoder"]
            and settings["decoder"]["type"] != "ByteLevel"
            and not readable
        ):
            raise ValueError(
                f"A {settings['decoder']['type']} decoder is not supported."
            )
        added_tokens = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        vocabulary = {**settings["model"]["vocab"], **added_tokens}
        self._spelled = not (readable or settings["decoder"])
        suffix = settings["model"]["end_of_word_suffix"]
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_level_alphabet())
        }

        # The extra last entry is for out-of-vocabulary ids.
        self._pieces = np.full(max(vocabulary.values()) + 2, b"", object)
        for token, token_id in vocabulary.items():
            if self._spelled:
                self._pieces[token_id] = f" {token}".encode()
            elif token in added_tokens:
                self._pieces[token_id] = token.encode()
            else:
                token_text = (
                    token[: -len(suffix)] + " "
                    if suffix and token.endswith(suffix)
                    else token
                )
                self._pieces[token_id] = token_text.translate(char_to_byte).encode(
                    "latin-1"
                )

    def stream(self, batches: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the decoded text for each batch of ids. A character may span batches."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        strip_leading_space = self._spelled
        for ids in batches:
            data = b"".join(
                self._pieces[np.clip(ids, -1, len(self._pieces) - 1)].tolist()
            )
            yield utf8_decoder.decode(data[strip_leading_space:])
            strip_leading_space = strip_leading_space and not data
        yield utf8_decoder.decode(b"", final=True)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = list_offsets(id_lists).tolist()
        texts = []
        for start, end in zip(offsets, offsets[1:]):
            batches = (
                ids[i : min(i + IDS_PER_BATCH, end)]
                for i in range(start, end, IDS_PER_BATCH)
            )
            texts.append("".join(self.stream(batches)))
        return pa.array(texts, pa.string())


def encode_documents(
    docs: DataFrame, tokenizer: str, decoded: bool = False
) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into ``token_ids`` using the ``tokenizer`` file.

    No special tokens are added, and nothing is truncated or padded, whatever the text or word
    length. If ``decoded`` is set, the same pass adds that column, matching ``decode_documents``.

    Null or empty text yields no ids, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded
    independently, including duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer_json = read_tokenizer(tokenizer)
    spark = docs.sparkSession
    cache = broadcast(spark, ChunkCache(tokenizer_json, Encoder(tokenizer_json)))
    text = make_valid_utf8("text")
    if not decoded:
        ids = apply_arrow_kernel(
            lambda texts: cache.value.encode(texts), "array<int>", text
        )
        return docs.select("doc_id", ids.alias("token_ids"))
    decoder = broadcast(spark, Decoder(tokenizer_json))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = cache.value.encode(texts)
        return to_struct_array(token_ids=ids, decoded=decoder.value.decode(ids))

    round_trip = apply_arrow_kernel(
        encode_and_decode, "struct<token_ids: array<int>, decoded: string>", text
    )
    return docs.select("doc_id", round_trip.alias("both")).select("doc_id", "both.*")


def decode_documents(
    encoded: DataFrame, tokenizer: str, readable: bool = False
) -> DataFrame:
    """Decode rows (``doc_id``, ``token_ids``) into ``decoded``. See ``Decoder`` for the format.

    Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD. Other columns are ignored.
    """
    decoder = broadcast(
        encoded.sparkSession, Decoder(read_tokenizer(tokenizer), readable)
    )
    text = apply_arrow_kernel(
        lambda ids: decoder.value.decode(ids), "string", "token_ids"
    )
    return encoded.select("doc_id", text.alias("decoded"))
