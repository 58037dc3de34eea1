"""Read corpus tables, materialize intermediate tables, and join results back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, xxhash64

from shoptrail.files import HadoopFileSystem
from shoptrail.operators.joins import lookup
from shoptrail.operators.skew import SALT_COLUMN, find_hot_keys
from shoptrail.session import configure, new_temp_path, shared_folder

# Identifies a document even if ids are null or duplicated. Identical rows count as one document.
DOCUMENT_KEY = ["doc_id", "text_hash"]

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 2**20


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure a session for long texts, preserving any existing Arrow batch size limit."""
    if configure(spark).conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session and read the named Parquet table from ``data_dir``."""
    return configure_session(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def keyed(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``DOCUMENT_KEY``, ``text``, the whole row as ``document``, and any extra columns."""
    text_hash = xxhash64("text").alias("text_hash")
    document = struct("*").alias("document")
    return docs.select("doc_id", text_hash, "text", document, *extra_columns)


def document_order() -> list[Column]:
    """Return sort keys that order by id, nulls last, and break ties by text hash."""
    return [isnull("doc_id").alias("unnamed"), *map(col, DOCUMENT_KEY)]


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join the ``keyed`` documents to ``results`` on ``DOCUMENT_KEY``.

    Results grow with the corpus, so they are never broadcast and the plan is the same at any scale.
    A shuffle hash join with the results as the build side avoids sorting the texts.
    """
    (hot_keys,) = find_hot_keys(docs.select("doc_id"), ["doc_id"])
    build_side = hot_keys.copy(results).hint("shuffle_hash")
    return lookup(
        hot_keys.spread(keyed(docs)), build_side, [*DOCUMENT_KEY, SALT_COLUMN]
    ).drop(SALT_COLUMN)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it runs once and survives executor loss."""
    spark = df.sparkSession
    path = path or new_temp_path(spark, "findings")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class ScratchDirectory:
    """Temporary directory for an operator's intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession):
        parent = f"{shared_folder(spark)}/shoptrail"
        self._folder = HadoopFileSystem(spark, parent).reserve(parent, "scratch-")
        self._tables = 0

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()

    def keep(self, df: DataFrame) -> DataFrame:
        self._tables += 1
        return materialize(df, f"{self._folder.path}/{self._tables}")
