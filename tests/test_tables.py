"""Table writes are atomic and idempotent, and never modify files they did not create."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from shoptrail.period import Days
from shoptrail.schemas import TableSpec
from shoptrail.sinks import tables
from shoptrail.sinks.tables import BatchId, TableNotFound, WriteConflict
from shoptrail.warehouse import Warehouse
from tests.support import assert_same_rows, at, make_df

KEYED = TableSpec("keyed", {"key": "string", "value": "bigint"}, keys=("key",))
SUMMED = TableSpec("summed", KEYED.columns, KEYED.keys, merged_by={"value": "sum"})
PLAIN = TableSpec("plain", KEYED.columns)
DATED = TableSpec("dated", {"time": "timestamp", "value": "bigint"}, dated_by="time")

SECONDS_PER_DAY = 86_400
SECOND_DAY = Days(date(2024, 8, 2), date(2024, 8, 2))


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, KEYED, values)


def list_files(path: str) -> set[Path]:
    return set(Path(path).rglob("*"))


def test_missing_table_raises_and_new_table_is_empty(warehouse):
    with pytest.raises(TableNotFound):
        warehouse.read(KEYED)
    empty_df = warehouse.table(KEYED).create().read()
    assert empty_df.isEmpty() and dict(empty_df.dtypes) == KEYED.columns


def test_upsert_keeps_latest_row_per_key_including_nulls(warehouse, rows):
    table = warehouse.table(KEYED)
    table.upsert(rows(("a", 1), ("b", 1), (None, 1), ("", 1)))
    table.upsert(rows(("a", 2), (None, 2)))
    table.upsert(rows(("a", None), ("c", 3)))
    assert_same_rows(
        warehouse.read(KEYED), [("a", None), ("b", 1), (None, 2), ("", 1), ("c", 3)]
    )


def test_merged_rows_are_aggregated_on_all_read_paths(warehouse, rows):
    rows(("a", 1), ("b", None), (None, 1)).write.parquet(
        f"{warehouse.root}/summed.parquet"
    )
    table = warehouse.table(SUMMED)
    table.merge(rows(("a", 2), ("b", None), (None, None), ("c", 4)))
    expected = [("a", 3), ("b", None), (None, 1), ("c", 4)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(
        table.read_keys(rows(("a", 0), ("a", 0), (None, 0))), [("a", 3), (None, 1)]
    )
    assert_same_rows(warehouse.sql("SELECT * FROM summed"), expected)


@pytest.mark.parametrize(
    "spec, write, expected",
    [
        (SUMMED, "merge", [("all", 6), ("0", 6), ("1", 9)]),
        (KEYED, "upsert", [("all", 1), ("0", 4), ("1", 5)]),
    ],
)
def test_writes_are_incremental_and_compacted_by_rewrite(
    warehouse, rows, spec, write, expected
):
    table = warehouse.table(spec).create()
    for batch in range(6):
        getattr(table, write)(rows(("all", 1), (str(batch % 2), batch)))
    for expected_dir_count in (6, 1):
        assert_same_rows(table.read(), expected)
        assert (
            len({Path(path).parent for path in table.read().inputFiles()})
            == expected_dir_count
        )
        table.rewrite(lambda df: df)


def test_batches_are_idempotent_per_writer_after_rewrite(warehouse, rows):
    warehouse.table(SUMMED).create().merge(rows(("a", 1)), BatchId("one", 4))
    reopened = warehouse.table(SUMMED)
    reopened.rewrite(lambda df: df)
    for writer, batch in [("one", 4), ("one", 3), ("two", 0), ("one", 5)]:
        reopened.merge(rows(("a", 1)), BatchId(writer, batch))
    assert_same_rows(reopened.read(), [("a", 3)])


@pytest.mark.parametrize(
    "spec, write", [(KEYED, "upsert"), (SUMMED, "merge"), (KEYED, "replace")]
)
def test_failed_write_leaves_rows_and_files_unchanged(
    spark, warehouse, rows, spec, write
):
    table = warehouse.table(spec)
    table.replace(rows(("a", 1)))
    files_before = list_files(table.path)
    value = when(col("id") < 900, col("id")).otherwise(raise_error("disk on fire"))
    failing_df = spark.range(1000, numPartitions=1).select(
        col("id").cast("string"), value
    )
    with pytest.raises(Exception, match="disk on fire"):
        getattr(table, write)(failing_df.toDF(*KEYED.columns))
    assert list_files(table.path) == files_before
    assert_same_rows(warehouse.read(spec), [("a", 1)])


def test_reads_ignore_uncommitted_files(warehouse, rows):
    table = warehouse.table(PLAIN)
    table.append(rows(("a", 1)))
    rows(("ghost", 2)).write.parquet(f"{table.path}/part=0000000002-killed")
    table.append(rows(("b", 3)))
    assert_same_rows(warehouse.read(PLAIN), [("a", 1), ("b", 3)])
    unused_names = [Path(path).name for path in table.unused_paths()]
    assert unused_names == ["0000000001.json", "part=0000000002-killed"]


def test_stale_reader_finds_latest_version_after_old_versions_are_deleted(
    warehouse, rows
):
    reader = warehouse.table(PLAIN).create()
    writer = warehouse.table(PLAIN)
    for value in range(2):
        writer.append(rows(("a", value)))
    for path in writer.unused_paths():
        Path(path).unlink()
    assert_same_rows(reader.read(), [("a", 0), ("a", 1)])


def test_reads_are_snapshot_isolated(warehouse, rows):
    snapshot_df = warehouse.publish(PLAIN, rows(("old", 1)))
    assert_same_rows(warehouse.publish(PLAIN, rows(("new", 2))), [("new", 2)])
    assert_same_rows(snapshot_df, [("old", 1)])


def test_rewrite_conflicts_with_concurrent_append(warehouse, rows):
    def transform_with_concurrent_append(df):
        warehouse.table(PLAIN).append(rows(("b", 2)))
        return df.withColumn("value", col("value") * 10)

    warehouse.publish(PLAIN, rows(("a", 1)))
    with pytest.raises(WriteConflict):
        warehouse.table(PLAIN).rewrite(transform_with_concurrent_append)
    assert_same_rows(warehouse.read(PLAIN), [("a", 1), ("b", 2)])


def test_rewrite_conflicts_with_concurrent_overwrite(warehouse, rows):
    def transform_with_concurrent_overwrite(df):
        warehouse.publish(PLAIN, rows(("winner", 2)))
        return df

    warehouse.publish(PLAIN, rows(("a", 1)))
    with pytest.raises(WriteConflict):
        warehouse.table(PLAIN).rewrite(transform_with_concurrent_overwrite)
    assert_same_rows(warehouse.read(PLAIN), [("winner", 2)])


def test_read_and_replace_touch_only_selected_date_partitions(spark, warehouse):
    table = warehouse.table(DATED)
    table.append(
        make_df(spark, DATED, [(at(0), 1), (at(SECONDS_PER_DAY), 2), (None, 3)])
    )
    table.append(
        make_df(spark, DATED, [(at(SECONDS_PER_DAY), 4), (at(2 * SECONDS_PER_DAY), 5)])
    )
    assert all(
        "event_date=2024-08-02" in path for path in table.read(SECOND_DAY).inputFiles()
    )
    assert_same_rows(table.read(SECOND_DAY).select("value"), [(2,), (4,)])

    table.replace(
        make_df(spark, DATED, [(at(SECONDS_PER_DAY), 6), (at(0), 99)]), days=SECOND_DAY
    )
    assert_same_rows(table.read().select("value"), [(1,), (3,), (5,), (6,)])
    table.replace(make_df(spark, DATED, []), days=SECOND_DAY)
    assert_same_rows(table.read().select("value"), [(1,), (3,), (5,)])


def test_working_copy_does_not_modify_source(
    spark, tmp_path, warehouse, rows, monkeypatch
):
    monkeypatch.setattr(tables, "READER_GRACE_SECONDS", 0)
    source = Warehouse(spark, str(tmp_path / "a source"))
    rows(("a", 1), ("b", 2)).write.parquet(f"{source.root}/keyed.parquet")
    files_before = list_files(source.root)
    warehouse.working_copy(KEYED, source).upsert(rows(("a", 5)))
    working_copy = warehouse.working_copy(KEYED, source)
    working_copy.rewrite(lambda df: df)
    assert list_files(source.root) == files_before
    assert_same_rows(
        Warehouse(spark).working_copy(KEYED, warehouse).read(), [("a", 5), ("b", 2)]
    )


def test_writer_deletes_only_its_own_superseded_directories(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(tables, "READER_GRACE_SECONDS", 0)
    warehouse.publish(PLAIN, rows(("earlier run", 0)))
    table = warehouse.table(PLAIN)
    for value in range(3):
        table.replace(rows(("this run", value)))
    remaining_parts = sorted(
        part_dir.name[:15] for part_dir in Path(table.path).glob("part=*")
    )
    assert remaining_parts == ["part=0000000001", "part=0000000004"]


def test_rejects_writes_incompatible_with_table_spec(warehouse, rows):
    with pytest.raises(ValueError, match="has keys"):
        warehouse.table(KEYED).append(rows())
    with pytest.raises(ValueError, match="has no keys"):
        warehouse.table(PLAIN).upsert(rows())
    with pytest.raises(ValueError, match="merge them"):
        warehouse.table(SUMMED).upsert(rows())
    with pytest.raises(ValueError, match="how its rows are merged"):
        warehouse.table(KEYED).merge(rows())
    with pytest.raises(ValueError, match="table of days"):
        warehouse.table(PLAIN).replace(rows(), days=SECOND_DAY)
