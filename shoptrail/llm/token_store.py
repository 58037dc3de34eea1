"""File storage for training token ids, compressed per document with a shared dictionary.

A store is a folder on a file system that both Spark and Arrow can open::

    dictionary.zstd   the zstandard dictionary
    shards/*.bin      ``MAGIC``, the dictionary's SHA-256, then one zstandard frame per document,
                      containing its token ids as little-endian unsigned integers
    index/            Parquet: each document's file, byte offset, size and token offset
    manifest.json     the dictionary's hash, the token id dtype, and the ordered list of shards

The manifest is written last, so its presence marks the store as complete. Each task attempt writes
its own file, and only the attempt that Spark commits to the index is ever read.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)
from tokenizers import Tokenizer

from shoptrail.files import HadoopFileSystem
from shoptrail.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    flatten_lists,
    interleave,
    batch_slices,
)
from shoptrail.llm.chunks import ChunkCache, drops_whitespace, read_tokenizer
from shoptrail.llm.tasks import SLICE_BYTES, broadcast, slices
from shoptrail.operators.ranking import range_partition_and_sort

MAGIC = b"TOKZSTD1"
INDEX_SCHEMA = """doc_id bigint, shard bigint, file string, offset bigint, size bigint,
    start_in_shard bigint, n_tokens bigint"""

DICTIONARY_BYTES = 2**16
MAX_SAMPLE_DOCUMENTS = 2_000
MAX_SAMPLE_TEXT_BYTES = 4_096
COMPRESSION_LEVEL = 3
CHUNKS_PER_CALL = 128
SINGLE_WORD_PATTERN = r"^ ?(\pL+|[!-&(-/:-@]+)$"


class TokenView(NamedTuple):
    """Output ``columns`` as DDL, and a function to ``derive`` them from a batch of token ids."""

    columns: str
    derive: Callable[[pa.Array], Mapping[str, pa.Array]]


TOKEN_IDS_VIEW = TokenView("token_ids array<int>", lambda ids: {"token_ids": ids})


class TokenSerializer:
    """Tokenizes each text and serializes its token ids to bytes, followed by ``end_id``."""

    def __init__(self, tokenizer_json: str, end_id: int):
        encoder = _TokenizersEncoder(tokenizer_json)
        self.id_type = "<u2" if max(end_id, encoder.largest_id) < 2**16 else "<u4"
        self._end = np.array([end_id], self.id_type).tobytes()
        self._cache = ChunkCache(tokenizer_json, encoder)

    def __call__(self, texts: pa.Array) -> list[bytes]:
        ids, offsets = flatten_lists(self._cache.encode(texts))
        return [
            doc_tokens.tobytes() + self._end
            for doc_tokens in np.split(ids.astype(self.id_type), offsets[1:-1])
        ]


class _TokenizersEncoder:
    """Encodes batches of short chunks to token ids with the ``tokenizers`` library."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        config = json.loads(tokenizer_json)
        self.largest_id = max(vocabulary.values())
        self._added_ids = list(self._tokenizer.get_added_tokens_decoder())
        self._ends_word = np.zeros(self.largest_id + 1, bool)
        if drops_whitespace(config) and (
            suffix := config["model"].get("end_of_word_suffix")
        ):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def __call__(self, chunks: pa.Array) -> pa.Array:
        is_word = pc.match_substring_regex(chunks, SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        encoded_words = self._encode_words(
            chunks.filter(is_word).to_numpy(zero_copy_only=False)
        )
        if encoded_words is None:
            return self._encode_each(chunks.to_pylist())
        return interleave(
            is_word,
            encoded_words,
            self._encode_each(chunks.filter(~is_word).to_pylist()),
        )

    def _encode_words(self, words: np.ndarray) -> pa.Array | None:
        """Encode words as joined text, which is faster, then split at end-of-word tokens.

        Returns None if the word boundaries cannot be recovered from the tokens.
        """
        if not self._ends_word.any():
            return None
        ids = []
        for start in range(0, len(words), CHUNKS_PER_CALL):
            text = " ".join(words[start : start + CHUNKS_PER_CALL]).replace("  ", " ")
            ids += self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, np.int32)
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        is_aligned = (
            len(word_ends) == len(words) and not np.isin(ids, self._added_ids).any()
        )
        return to_list_array(ids, np.append(0, word_ends)) if is_aligned else None

    def _encode_each(self, chunks: list[str]) -> pa.Array:
        ids, counts = [], []
        for start in range(0, len(chunks), CHUNKS_PER_CALL):
            batch = chunks[start : start + CHUNKS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return to_list_array(
            np.array(ids, np.int32), sizes_to_offsets(np.array(counts, int))
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    sampled_documents: int = MAX_SAMPLE_DOCUMENTS,
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) into a new store, in ascending ``doc_id`` order.

    The dictionary is trained on at most ``sampled_documents`` short texts, since those benefit from
    it. They are sampled from the whole table, independently of row order and partitioning.
    Writes one shard per shuffle partition. Raises ``FileExistsError`` if ``folder`` is not empty.

    A null or empty text is stored as just ``end_id``; long texts are not truncated. Every row is
    written, including duplicates. Null ids sort last, and ties are broken by text hash. An empty
    table produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    hadoop_fs = HadoopFileSystem(spark, folder)
    folder = hadoop_fs.absolute(folder)
    if hadoop_fs.names(folder):
        raise FileExistsError(f"{folder} is not empty.")
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    serializer = TokenSerializer(read_tokenizer(tokenizer), end_id)
    dictionary = _train_dictionary(docs, serializer, sampled_documents)
    arrow_fs, path = FileSystem.from_uri(_to_arrow_uri(folder))
    arrow_fs.create_dir(f"{path}/shards")
    with arrow_fs.open_output_stream(
        f"{path}/dictionary.zstd", compression=None
    ) as stream:
        stream.write(dictionary)

    write_partition = partial(
        _write_shard, folder, dictionary, broadcast(spark, serializer)
    )
    sorted_docs = range_partition_and_sort(
        docs, [asc_nulls_last("doc_id"), xxhash64("text")]
    )
    texts = sorted_docs.select("doc_id", make_valid_utf8("text").alias("text"))
    texts.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(f"{folder}/index")

    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    shards = (
        index.groupBy("shard", "file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .collect()
    )
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "id_type": serializer.id_type,
        "end_id": end_id,
        "shards": [shard.asDict() for shard in sorted(shards)],
    }
    hadoop_fs.publish_text(f"{folder}/manifest.json", json.dumps(manifest, indent=1))


def read_token_store(
    spark: SparkSession,
    folder: str,
    predicate: str = "true",
    view: TokenView = TOKEN_IDS_VIEW,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` and ``token_ids``, in no guaranteed order.

    ``start`` is the total token count of all preceding documents. Frames are only read for
    documents matching ``predicate``, a SQL condition on ``doc_id``. A corrupt frame or mismatched
    dictionary raises an error. A custom ``view`` replaces the token ids with derived columns during
    the read, which avoids transferring the ids to Spark.
    """
    hadoop_fs = HadoopFileSystem(spark, folder)
    folder = hadoop_fs.absolute(folder)
    manifest = json.loads(hadoop_fs.read_text(f"{folder}/manifest.json"))
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index").where(predicate)
    # Index rows are tiny compared to their frames, so partition by shard count, not index size.
    partitioned = index.repartitionByRange(
        max(1, len(manifest["shards"])), "shard", "offset"
    )
    return partitioned.sortWithinPartitions("shard", "offset").mapInArrow(
        partial(_read_frames, folder, broadcast(spark, manifest), view),
        f"doc_id bigint, start bigint, {view.columns}",
    )


def _sample_training_texts(docs: DataFrame, sample_size: int) -> list[str]:
    """Return the ``sample_size`` short texts with the smallest hashes.

    The hash covers both id and text, because ids may not be unique.
    """
    short_docs = docs.where(octet_length("text") <= MAX_SAMPLE_TEXT_BYTES)
    hashed = short_docs.select(xxhash64("doc_id", "text").alias("draw"), "text")
    # Find the hash cutoff first; otherwise every task would send its own ``sample_size`` texts.
    smallest_hashes = hashed.select("draw").orderBy("draw").take(sample_size)
    if not smallest_hashes:
        return []
    sample = hashed.where(col("draw") <= smallest_hashes[-1].draw)
    return [row.text for row in sample.orderBy("draw").take(sample_size)]


def _train_dictionary(
    docs: DataFrame, serializer: TokenSerializer, sample_size: int
) -> bytes:
    texts = pa.array(_sample_training_texts(docs, sample_size), pa.string())
    samples = [sample for batch in slices(texts) for sample in serializer(batch)]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # With too few samples to train on, fall back to using them as a raw-content dictionary.
        return b"\0" * 8 + b"".join(samples)[:DICTIONARY_BYTES]


def _write_shard(
    folder: str,
    dictionary: bytes,
    serializer: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_name = f"{shard_id:06}-{uuid.uuid4().hex}.bin"
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    arrow_fs, path = FileSystem.from_uri(_to_arrow_uri(folder))
    with arrow_fs.open_output_stream(f"{path}/shards/{file_name}") as stream:
        byte_offset, token_offset = (
            stream.write(MAGIC + hashlib.sha256(dictionary).digest()),
            0,
        )
        for rows in itertools.chain.from_iterable(
            map(slices, itertools.chain([first_batch], batches))
        ):
            payloads = serializer.value(rows["text"])
            frame_sizes = np.array(
                [stream.write(compressor.compress(payload)) for payload in payloads]
            )
            token_counts = (
                np.array([*map(len, payloads)])
                // np.dtype(serializer.value.id_type).itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "shard": pa.repeat(shard_id, len(rows)),
                    "file": pa.repeat(file_name, len(rows)),
                    "offset": byte_offset + sizes_to_offsets(frame_sizes)[:-1],
                    "size": frame_sizes,
                    "start_in_shard": token_offset
                    + sizes_to_offsets(token_counts)[:-1],
                    "n_tokens": token_counts,
                }
            )
            byte_offset, token_offset = (
                byte_offset + frame_sizes.sum(),
                token_offset + token_counts.sum(),
            )


def _read_frames(
    folder: str, manifest: Broadcast, view: TokenView, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_fs, path = FileSystem.from_uri(_to_arrow_uri(folder))
    with arrow_fs.open_input_file(f"{path}/dictionary.zstd") as stream:
        dictionary = stream.read()
    digest = hashlib.sha256(dictionary)
    if digest.hexdigest() != manifest.value["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {folder} is not the one that its manifest names."
        )
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    shards = manifest.value["shards"]
    token_offsets = itertools.accumulate(
        (shard["n_tokens"] for shard in shards), initial=0
    )
    shard_starts = dict(zip((shard["file"] for shard in shards), token_offsets))

    for file_name, rows in _split_batches_by_file(batches):
        with arrow_fs.open_input_file(f"{path}/shards/{file_name}") as stream:
            if stream.read(len(MAGIC) + digest.digest_size) != MAGIC + digest.digest():
                raise ValueError(
                    f"The shard {file_name} was not written with this dictionary."
                )
            frames = map(
                stream.read_at, rows["size"].to_pylist(), rows["offset"].to_pylist()
            )
            arrays = [
                np.frombuffer(decompressor.decompress(frame), manifest.value["id_type"])
                for frame in frames
            ]
        ids = to_list_array(
            np.concatenate(arrays).astype(np.int32),
            sizes_to_offsets([*map(len, arrays)]),
        )
        doc_starts = shard_starts[file_name] + rows["start_in_shard"].to_numpy()
        yield pa.record_batch(
            {"doc_id": rows["doc_id"], "start": doc_starts, **view.derive(ids)}
        )


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split sorted index rows into single-file batches with a bounded token count."""
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        for shard_id in np.unique(shard_ids):
            rows = batch.filter(shard_ids == shard_id)
            for row_slice in batch_slices(rows["n_tokens"].to_numpy(), SLICE_BYTES):
                yield rows["file"][0].as_py(), rows[row_slice]


def _to_arrow_uri(folder: str) -> str:
    """Convert a Hadoop path to a URI that Arrow accepts."""
    return folder.removeprefix("file:").replace("s3a://", "s3://")
