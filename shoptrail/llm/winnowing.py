"""Deleting repeated runs of lines by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Everything here is built-in Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    expr,
    flatten,
    sequence,
    size,
    sort_array,
)

from shoptrail.llm.corpus import (
    DOCUMENT_KEY,
    ScratchDirectory,
    document_order,
    keyed,
    materialize,
    join_document_results,
)
from shoptrail.llm.repeats import (
    HOT_KEY_THRESHOLD,
    find_later_occurrences,
    find_duplicates,
)
from shoptrail.operators.joins import lookup

HASHED_LINES_SQL = r"""
    filter(
        transform(
            transform(split(text, '\n'), line -> btrim(line, ' \t\r')),
            (line, number) -> struct(
                xxhash64(line) AS hash, number AS number, length(line) AS chars)),
        line -> line.hash != xxhash64(''))"""

# The outer transform binds the split text to a variable, so it is split once, not once per line.
REMAINING_TEXT_SQL = r"""
    IF(deleted_lines IS NULL, text, transform(
        array(split(text, '\n')),
        lines -> array_join(
            transform(array_except(sequence(0, size(lines) - 1), deleted_lines), n -> lines[n]),
            '\n'))[0])"""


@dataclass(frozen=True)
class SingleLinePolicy:
    """Thresholds for deduplicating individual lines.

    A line qualifies if it is long, frequent, or the only line in its document. Other lines are
    short and rare, and unrelated documents can share those by chance (a heading, for example).
    """

    long_chars: int = 100
    frequent_places: int = HOT_KEY_THRESHOLD


def delete_repeated_lines(docs: DataFrame) -> DataFrame:
    """Delete duplicate runs of two or more lines, and single lines per ``SingleLinePolicy``."""
    return delete_repeated_runs(docs, singles=SingleLinePolicy())


def delete_repeated_runs(
    docs: DataFrame,
    gram_lines: int = 1,
    window: int = 2,
    singles: SingleLinePolicy | None = None,
) -> DataFrame:
    """Delete every run of lines that occurred earlier in ``docs`` (``doc_id``, ``text``).

    Returns one row per input row, with its ``doc_id``, the remaining ``text``, the zero-based
    ``deleted_lines``, and the original row as ``document``.

    A fingerprint is the minimum of ``window`` consecutive hashes of ``gram_lines`` lines each, so
    duplicate runs of at least ``gram_lines + window - 1`` lines always share one. Exactly those
    runs are deleted, plus any duplicate lines that qualify under ``singles``, which applies to
    documents of any length. "Earlier" means a smaller ID, or an earlier start in the same
    document. Lines are trimmed before comparison. Blank lines are ignored when matching, but are
    deleted along with a run that encloses them.

    Null and empty texts are returned unchanged, and long texts are not truncated. Null IDs sort
    last, and texts that share an ID are ordered by hash. Duplicate rows are treated as one
    document, not as repeats of each other. Other columns are only passed through in ``document``.
    """
    if min(gram_lines, window) < 1:
        raise ValueError("gram_lines and window must be at least 1.")
    run_length = gram_lines + window - 1
    with ScratchDirectory(docs.sparkSession) as scratch:
        hashed = keyed(docs, expr(HASHED_LINES_SQL).alias("lines"))
        fields = (
            "lines.hash AS hashes",
            "lines.number AS numbers",
            "lines.chars AS chars",
        )
        all_lines = scratch.keep(hashed.selectExpr(*DOCUMENT_KEY, *fields))
        lines = all_lines.where(size("hashes") >= run_length)
        matches = find_duplicates(
            scratch.keep(compute_fingerprints(lines, gram_lines, window)), "fingerprint"
        )
        runs = scratch.keep(_extend_matches(matches, lines, run_length, window))
        duplicates = find_later_occurrences(
            runs, "run", *document_order(), "first_line"
        ).drop("run")
        if singles:
            duplicates = duplicates.unionByName(
                _find_repeated_single_lines(all_lines, singles)
            )
        line_numbers = flatten(collect_set(sequence("first_line", "last_line")))
        sorted_line_numbers = sort_array(array_distinct(line_numbers)).alias(
            "deleted_lines"
        )
        deletions = materialize(
            duplicates.groupBy(*DOCUMENT_KEY).agg(sorted_line_numbers)
        )
    return join_document_results(docs, deletions).selectExpr(
        "doc_id",
        f"{REMAINING_TEXT_SQL} AS text",
        "coalesce(deleted_lines, array()) AS deleted_lines",
        "document",
    )


def compute_fingerprints(lines: DataFrame, gram_lines: int, window: int) -> DataFrame:
    """Return the ``fingerprint`` and ``position`` of each window's minimum hash, per document."""
    gram_sql = f"""struct(
        xxhash64(slice(hashes, position + 1, {gram_lines})) AS fingerprint, position AS position)"""
    minima_sql = f"""transform(
        sequence(0, size(hashes) - {gram_lines + window - 1}),
        start -> array_min(
            transform(sequence(start, start + {window - 1}), position -> {gram_sql})).position)"""
    return lines.selectExpr(
        *DOCUMENT_KEY,
        f"inline(transform(array_distinct({minima_sql}), position -> {gram_sql}))",
    )


def _find_repeated_single_lines(
    lines: DataFrame, singles: SingleLinePolicy
) -> DataFrame:
    """Return later occurrences of the lines that qualify under ``singles``, as one-line runs."""
    exploded = lines.selectExpr(
        *DOCUMENT_KEY,
        f"""inline(transform(hashes, (hash, position) -> struct(
            hash AS hash,
            numbers[position] AS number,
            (chars[position] >= {singles.long_chars} OR size(hashes) = 1) AS outright)))""",
    )
    return (
        find_later_occurrences(
            exploded, "hash", *document_order(), "number", counted=True
        )
        .where(col("outright") | (col("places") >= singles.frequent_places))
        .selectExpr(*DOCUMENT_KEY, "number AS first_line", "number AS last_line")
    )


def _extend_matches(
    matches: DataFrame, lines: DataFrame, run_length: int, window: int
) -> DataFrame:
    """Extend each match backwards and forwards into every candidate ``run`` that contains it.

    Grouping the runs by their lines compares all occurrences of a fingerprint without a pairwise
    self-join. A longer duplicate is the union of its constituent runs.
    """
    positions = matches.groupBy(*DOCUMENT_KEY).agg(
        collect_set("position").alias("positions")
    )
    starts_sql = f"""array_distinct(flatten(transform(positions, position -> sequence(
        greatest(position - {window - 1}, 0), least(position, size(hashes) - {run_length})))))"""
    return lookup(positions, lines, DOCUMENT_KEY).selectExpr(
        *DOCUMENT_KEY,
        f"""inline(transform({starts_sql}, start -> struct(
            slice(hashes, start + 1, {run_length}) AS run,
            numbers[start] AS first_line,
            numbers[start + {run_length - 1}] AS last_line)))""",
    )
