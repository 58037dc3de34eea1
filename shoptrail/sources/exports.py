"""Reader for the shop's monthly CSV exports.

An export is a CSV file, or a directory of CSV part files ordered by name. Every file starts with a
header, which is used to locate the eight event columns; other columns are ignored. An export's name
is the last component of its path.
"""

from __future__ import annotations

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    from_csv,
    inline_outer,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    spark_partition_id,
    struct,
    substring_index,
    to_csv,
    transform,
    url_decode,
    when,
    xxhash64,
)

from shoptrail.files import HadoopFileSystem
from shoptrail.functions.numbers import coalesce_zero
from shoptrail.operators.joins import lookup_small_table
from shoptrail.operators.running import preceding_rows_window
from shoptrail.schemas import EVENT_COLUMNS, ddl
from shoptrail.session import checkpoint_to_shared_folder

log = logging.getLogger(__name__)

# The canonical export header.
EXPORT_FIELDS = (
    "event_time",
    "event_type",
    "product_id",
    "shelf_no",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed_line",
}
_NO_TRIM_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_MIN_SPLITS = "spark.sql.files.minPartitionNum"

Header = tuple[str, ...]


class ExportReader:
    """Reads the exports at ``paths``, skipping missing ones with a warning.

    Files are grouped by header. A file missing an event column is skipped and recorded in
    ``refused`` as (export name, file path, missing columns). Exports are large, so they are
    rescanned as needed and never cached, copied or shuffled.
    """

    def __init__(self, spark: SparkSession, paths: Sequence[str]):
        self._spark = spark
        self._locations: dict[str, str] = {}
        self._files_by_header: dict[Header, list[str]] = defaultdict(list)
        self.refused: list[tuple[str, str, str]] = []
        for path in paths:
            fs = HadoopFileSystem(spark, path)
            if not fs.exists(path):
                log.warning("Skipping the export %s: it does not exist.", path)
                continue
            location = fs.absolute(path)
            name = location.rpartition("/")[2]
            if name not in self._locations:
                self._read_headers(fs, name, location)
            if self._locations.setdefault(name, location) != location:
                raise ValueError(f"Two exports are named {name}.")

    def records(self) -> DataFrame:
        """Return ``file_name`` and the event columns for rows with the header's field count."""

        def read(header: Header) -> DataFrame:
            reader = (
                self._spark.read.format("csv")
                .schema(_build_schema(header))
                .options(**CSV_OPTIONS)
            )
            # Disable column pruning, or Spark would count only the fields that a query selects.
            df = self._load(reader.options(header=True, columnPruning=False), header)
            return df.where("malformed_line IS NULL").select(
                self._file_name(), *EVENT_COLUMNS
            )

        return self._for_each_header(read)

    def malformed_lines(self) -> DataFrame:
        """Return non-blank malformed lines as ``file_name`` and ``line_text``."""
        text = col("line_text")
        # Only lines with quotes or the wrong number of commas need to be parsed.
        comma_count = octet_length(text) - octet_length(replace(text, lit(",")))

        def read(header: Header) -> DataFrame:
            needs_parsing = text.contains('"') | (comma_count != len(header) - 1)
            candidates = self._text(header).where(
                needs_parsing & text.rlike(r"[^\x00- ]")
            )
            malformed = with_parsed_fields(candidates, header).where(
                "malformed_line IS NOT NULL"
            )
            return malformed.select(self._file_name(), text)

        return self._for_each_header(read)

    def numbered_lines(self) -> DataFrame:
        """Return all data lines, including blanks, as ``file_name``, ``line_no`` and ``line_text``.

        Fields are normalized to ``EXPORT_FIELDS`` order. ``line_no`` runs from 1 to the export's
        ``file_lines``, so a rejected file raises an error. The first pass counts the lines in each
        file split; the second numbers each split independently. Run both inside ``steady_splits``.
        """
        for _, path, missing in self.refused:
            raise ValueError(f"The header of {path} lacks {missing}.")

        def read(header: Header) -> DataFrame:
            return self._text(header).select(
                "*",
                col("_metadata.file_block_start").alias("start"),
                xxhash64("_metadata").alias("split"),
                lit(self._headers.index(header)).alias("layout"),
            )

        lines = self._for_each_header(read).withColumns(
            {"task": spark_partition_id(), "id": monotonically_increasing_id()}
        )
        is_data = coalesce(
            col("id") >= col("first_id"),
            raise_error("The file splits changed; run again."),
        )
        line_no = col("lines_before") + col("id") - col("first_id") + 1
        joined_df = lookup_small_table(
            lines, self._splits(lines), ["task", "split"]
        ).where(is_data)
        reorder_exprs = [
            when(col("layout") == header_index, _to_canonical_order(header))
            for header_index, header in enumerate(self._headers)
            if _build_schema(header) != _build_schema(EXPORT_FIELDS)
        ]
        text = coalesce(*reorder_exprs, "line_text").alias("line_text")
        return joined_df.select(
            "file_name", line_no.alias("line_no"), text, "file_lines"
        )

    def _read_headers(self, fs: HadoopFileSystem, name: str, location: str) -> None:
        uris = self._spark.read.text(
            _escape_glob(location), recursiveFileLookup=True
        ).inputFiles()
        paths = sorted(map(unquote, uris))
        with ThreadPoolExecutor() as pool:
            first_lines = list(pool.map(fs.first_line, paths))
        for path, line in zip(paths, first_lines):
            if line is None:
                continue
            header = tuple(next(csv.reader([line.removeprefix("\ufeff")])))
            if missing := ", ".join(
                column for column in EVENT_COLUMNS if column not in header
            ):
                log.warning("Refusing %s: its header lacks %s.", path, missing)
                self.refused.append((name, path, missing))
            else:
                self._files_by_header[header].append(path)

    @property
    def _headers(self) -> list[Header]:
        return list(self._files_by_header) or [EXPORT_FIELDS]

    def _for_each_header(self, read: Callable[[Header], DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, map(read, self._headers))

    def _splits(self, lines: DataFrame) -> DataFrame:
        """Return the ID of each split's first data line and its line offset within the export."""
        header_rows = (col("start") == 0).cast("int")
        sizes = lines.groupBy("task", "split", "path", "start").agg(
            (count("*") - header_rows).alias("size"),
            (F.min("id") + header_rows).alias("first_id"),
        )
        splits = sizes.select(
            "*", self._file_name(), struct("path", "start").alias("place")
        )
        line_offset = coalesce_zero(
            F.sum("size").over(preceding_rows_window(["file_name"], "place"))
        )
        total_lines = F.sum("size").over(Window.partitionBy("file_name"))
        counts = line_offset.alias("lines_before"), total_lines.alias("file_lines")
        return checkpoint_to_shared_folder(
            splits.select("task", "split", "first_id", "file_name", *counts)
        )

    def _text(self, header: Header) -> DataFrame:
        return self._load(
            self._spark.read.format("text").schema("line_text string"), header
        )

    def _load(self, reader: DataFrameReader, header: Header) -> DataFrame:
        df = reader.load(
            [_escape_glob(path) for path in self._files_by_header.get(header, [])]
        )
        return df.withColumn("path", col("_metadata.file_path"))

    def _file_name(self) -> Column:
        """Derive the export name from the ``path`` of an export file or one of its part files."""
        locations = list(self._locations.values())
        # Paths are reported as URIs, where "+" is a literal and must not be decoded as a space.
        path = url_decode(replace("path", lit("+"), lit("%2B")))
        depths = sorted({location.count("/") + 1 for location in locations}) or [0]
        *parents, deepest = [substring_index(path, "/", depth) for depth in depths]
        export = coalesce(
            *[when(parent.isin(locations), parent) for parent in parents], deepest
        )
        return substring_index(export, "/", -1).alias("file_name")


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file splits stable within the context. By default they vary with the available cores."""
    is_unset = spark.conf.get(_MIN_SPLITS, None) is None
    if is_unset:
        spark.conf.set(_MIN_SPLITS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_MIN_SPLITS)


def with_parsed_fields(lines: DataFrame, header: Header = EXPORT_FIELDS) -> DataFrame:
    """Parse ``line_text`` into columns; ``malformed_line`` is null if they match the header."""
    record = from_csv("line_text", _build_schema(header), CSV_OPTIONS)
    # The generator blocks filter pushdown and column pruning, so each line is parsed once, in full.
    return lines.select("*", inline_outer(array(record)))


def _build_schema(header: Header) -> str:
    """Build an all-string schema, so that only a wrong field count makes a line malformed."""
    names = [
        (
            name
            if name in EVENT_COLUMNS and header.index(name) == index
            else f"unused_{index}"
        )
        for index, name in enumerate(header)
    ]
    return ddl(dict.fromkeys([*names, "malformed_line"], "string"))


def _to_canonical_order(header: Header) -> Column:
    """Reorder ``line_text`` to match the canonical header; malformed lines become blank."""

    def serialize(record: Column) -> Column:
        fields = [
            record[name] if name in EVENT_COLUMNS else lit("-")
            for name in EXPORT_FIELDS
        ]
        text = to_csv(struct(*fields), {**CSV_OPTIONS, **_NO_TRIM_OPTIONS})
        return when(record["malformed_line"].isNull(), text).otherwise("")

    return transform(
        array(from_csv("line_text", _build_schema(header), CSV_OPTIONS)), serialize
    )[0]


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)
