"""Named queries that run the corpus operators on full tables. Each takes ``(spark, data_dir)``.

``data_dir`` contains the ``documents``, ``labels``, ``benchmark``, ``conversations`` and
``embeddings`` Parquet tables. See each operator's docstring for how it handles edge cases.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    sort_array,
)

from shoptrail.llm.arrays import flatten_lists
from shoptrail.llm.bpe import encode_documents
from shoptrail.llm.corpus import read_table
from shoptrail.llm.decontamination import find_contamination
from shoptrail.llm.hyperplanes import find_near_duplicate_vectors
from shoptrail.llm.licenses import FAMILY_PHRASES, scan_licenses
from shoptrail.llm.minhash import MinHash, find_near_duplicate_groups
from shoptrail.llm.passages import remove_repeated_passages
from shoptrail.llm.threads import thread_messages, build_transcripts
from shoptrail.llm.token_store import TokenView, read_token_store, write_token_store
from shoptrail.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from shoptrail.llm.winnowing import delete_repeated_lines
from shoptrail.session import new_temp_path

DEFAULT_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# Hold out one third of the ids from training so their labels can be used for evaluation.
HOLDOUT_FILTER = "crc32(string(doc_id)) % 3 <=> 1"


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long, previously seen passages from each document and report the removed spans."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).drop(
        "document"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the count and positions of licence family matches.

    The ``base`` columns cover only ``FAMILY_PHRASES``. ``score`` is the highest coverage of any
    template, or 0 if none match.
    """

    def join_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    family_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_PHRASES)
    )
    scanned = scan_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "base", family_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        join_labels("base").alias("base_labels"),
        join_labels("matches").alias("labels"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("score"),
    )


def minhash_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(threshold)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), tokenizer, decoded=True
    )
    decimal_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, toxic spans and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        expr(HOLDOUT_FILTER).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated runs, and repeated lines that are long, frequent or a document's only line."""
    cleaned = delete_repeated_lines(read_table(spark, data_dir, "documents")).drop(
        "document"
    )
    return cleaned.withColumn("n_lines_deleted", size("deleted_lines").cast("bigint"))


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's messages in reply order, with quoted text removed."""
    return build_transcripts(
        thread_messages(read_table(spark, data_dir, "conversations"))
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: str = DEFAULT_TOKENIZER,
) -> DataFrame:
    """Write a token store, then read back each document's location, token count and checksum."""
    store_dir = out_dir or new_temp_path(spark, "tokens")
    write_token_store(
        read_table(spark, data_dir, "documents"), store_dir, tokenizer, EOS_TOKEN_ID
    )
    return read_token_store(
        spark,
        store_dir,
        view=TokenView("n_tokens bigint, ids_crc32 bigint", _compute_token_checksums),
    )


def embedding_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Count each vector's links, assign it to a near-duplicate group and flag the one to keep."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~expr(HOLDOUT_FILTER))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def _compute_token_checksums(id_lists: pa.Array) -> dict[str, pa.Array]:
    """Return each list's length and the CRC-32 of its ids as little-endian 32-bit integers."""
    ids, offsets = flatten_lists(id_lists)
    checksums = map(zlib.crc32, np.split(ids.astype("<u4"), offsets[1:-1]))
    return {
        "n_tokens": pa.array(np.diff(offsets)),
        "ids_crc32": pa.array(checksums, pa.int64()),
    }
