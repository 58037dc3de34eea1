"""Loading, numbering and sampling the lines of CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, ceil, col, count, least, lit, row_number, when

from shoptrail.functions.draws import uniform_draw
from shoptrail.functions.numbers import coalesce_zero
from shoptrail.functions.parsing import parse_typed_fields
from shoptrail.operators.joins import lookup_small_table
from shoptrail.operators.running import running_aggregate
from shoptrail.schemas import EVENT_COLUMNS, TableSpec
from shoptrail.session import checkpoint_to_shared_folder
from shoptrail.sources.exports import ExportReader, with_parsed_fields
from shoptrail.warehouse import Warehouse

EXPORTED_EVENTS = TableSpec("exported_events", {"file_name": "string", **EVENT_COLUMNS})
QUARANTINED_LINES = TableSpec(
    "quarantined_lines", {"file_name": "string", "line_text": "string"}
)
REJECTED_FILES = TableSpec(
    "refused_files", dict.fromkeys(["file_name", "path", "missing_column"], "string")
)

TIME_SUFFIX = " UTC"
CHUNK_LINES = 10_000


def load_exports(paths: Sequence[str], target: Warehouse) -> None:
    """Overwrite the tables of exported events, malformed lines and files with a missing column.

    An invalid timestamp or number nulls only that field. Missing files are skipped with a warning.
    """
    reader = ExportReader(target.spark, paths)
    target.table(EXPORTED_EVENTS).replace(
        reader.records().withColumns(parse_typed_fields(TIME_SUFFIX))
    )
    target.table(QUARANTINED_LINES).replace(reader.malformed_lines().hint("rebalance"))
    rejected_files = target.spark.createDataFrame(reader.refused, REJECTED_FILES.ddl)
    target.table(REJECTED_FILES).replace(rejected_files.hint("rebalance"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with typed event columns, all null unless the line has nine fields."""
    passthrough_cols = [name for name in lines.columns if name != "line_text"]
    is_well_formed = col("malformed_line").isNull()
    event_cols = [when(is_well_formed, col(name)).alias(name) for name in EVENT_COLUMNS]
    return (
        with_parsed_fields(lines)
        .select(*passthrough_cols, *event_cols)
        .withColumns(parse_typed_fields(TIME_SUFFIX))
    )


def number_data_lines(lines: DataFrame) -> DataFrame:
    """Number lines from a table the same way ``ExportReader.numbered_lines`` does for files.

    Headers are dropped, and ``line_no`` runs from 1 to ``file_lines``. The lines are shuffled only
    if the stored line numbers have gaps.
    """
    data_lines = lines.where(col("line_no") > 0)
    agg_exprs = count("*").alias("file_lines"), F.max("line_no").alias("last")
    file_stats = checkpoint_to_shared_folder(
        data_lines.groupBy("file_name").agg(*agg_exprs)
    )
    if not file_stats.where(col("last") > col("file_lines")).isEmpty():
        unit_counts = data_lines.withColumn("_before", lit(1))
        running_counts = running_aggregate(
            unit_counts, ["file_name"], "line_no", "_before", F.sum
        )
        data_lines = running_counts.withColumn(
            "line_no", coalesce_zero("_before") + 1
        ).drop("_before")
    return lookup_small_table(data_lines, file_stats.drop("last"), ["file_name"])


def sample_chunks(
    numbered_lines: DataFrame,
    downsample_factor: int = 10,
    chunk_size: int = CHUNK_LINES,
    seed: int = 42,
) -> DataFrame:
    """Sample an exact fraction of each chunk of consecutive lines and add ``chunk_no``.

    The sample size is rounded half to even. ``chunk_size`` bounds each window partition.
    """
    sort_key = uniform_draw(seed, "file_name", "line_no")
    chunk_window = Window.partitionBy("file_name", "chunk_no").orderBy(
        sort_key, "line_no"
    )
    remaining_lines = col("file_lines") - (col("chunk_no") - 1) * chunk_size
    sample_size = bround(least(remaining_lines, lit(chunk_size)) / downsample_factor)
    # A full chunk gives the upper bound, and Spark can apply a constant limit before the shuffle.
    max_sample_size = round(chunk_size / downsample_factor)
    return (
        numbered_lines.withColumn("chunk_no", ceil(col("line_no") / chunk_size))
        .withColumn("_turn", row_number().over(chunk_window))
        .where((col("_turn") <= max_sample_size) & (col("_turn") <= sample_size))
        .drop("_turn")
    )
