"""Small synthetic corpora and shared test helpers. All words, texts and ids here are made up."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import arrow_table, data_dir, make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """id root digest document text_hash rank words lines items hits kept score spans value
    _salt leader number position token_ids deleted_lines n_hit shard""".split()

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed: Hashable, count: int) -> list[str]:
    """Generate deterministic random words. Different seeds have no phrases in common."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abdegiklmnorstuéß", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def text(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def make_edge_case_rows(first_id: int = 9_000) -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, a duplicate row and a duplicate id."""
    duplicate_row = (
        first_id + 5,
        "\n".join(text(generate_words(("twice", line), 20)) for line in range(4)),
    )
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \n\t\r\n "),
        (
            first_id + 3,
            "\n".join(
                text(generate_words(("long", line), 8)) for line in range(20_000)
            ),
        ),
        (first_id + 4, "x" * 300_000),
        duplicate_row,
        duplicate_row,
        (first_id + 6, text(generate_words("one text", 30))),
        (first_id + 6, text(generate_words("another text", 30))),
        (None, text(generate_words("no id", 30))),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    extra_columns = [
        lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, "with.dot"]
    ]
    return make_df(spark, schema, rows).repartition(3).select("*", *extra_columns)


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset, converting arrays and structs to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, df.select(*columns or "*").collect()))


def read_table_rows(name: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    table = pq.read_table(
        Path(data_dir(scale), f"{name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def write_table(folder: Path, name: str, schema: str, rows: Iterable[tuple]) -> str:
    pq.write_table(arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)


def alphanumeric_words(doc_text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (doc_text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null id in each node's connected component. Edges index into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
