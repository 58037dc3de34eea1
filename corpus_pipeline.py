"""Five-stage pipeline that converts raw documents to token IDs for training.

    spark-submit corpus_pipeline.py TABLES OUT

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents``, ``labels`` and ``benchmark``. All stages but the last preserve the input columns,
including extra ones. Null and empty texts pass through every stage and produce no tokens, texts are
never truncated, duplicate rows are removed in the third stage, and empty input yields empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from shoptrail.llm.bpe import encode_documents
from shoptrail.llm.corpus import configure_session, read_table, materialize
from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.minhash import drop_near_duplicates
from shoptrail.llm.queries import DEFAULT_TOKENIZER, train_toxicity_model
from shoptrail.llm.toxicity import drop_toxic
from shoptrail.llm.winnowing import delete_repeated_lines
from shoptrail.session import new_temp_path, start_session


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, recompute ``n_chars`` and drop documents that become blank."""
    configure_session(spark)
    is_unchanged = size("deleted_lines") == 0
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("document.n_chars")).otherwise(length("text"))
        document = document.withField("n_chars", n_chars)
    deduped_df = delete_repeated_lines(docs).where(
        is_unchanged | col("text").rlike(r"\S")
    )
    return deduped_df.select(document.alias("document")).select("document.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest ID in each cluster."""
    configure_session(spark)
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and SHA-256 hash of the decoded text."""
    configure_session(spark)
    return encode_documents(docs, DEFAULT_TOKENIZER, decoded=True).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output to ``out_dir`` under the stage name."""
    base_path = out_dir or new_temp_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{base_path}/{name}.parquet")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(start_session(), *sys.argv[1:])
