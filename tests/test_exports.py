"""Tests for reading, sampling and replaying CSV exports, on synthetic valid and malformed lines."""

import gzip
import json
import math
import re
from collections import Counter
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col, lit, rand

from shoptrail.ingest import exports
from shoptrail.ingest.chain import exports_to_revenue
from shoptrail.ingest.replay import (
    ReplayConfig,
    RowWindow,
    replay_exports,
    replay_messages,
)
from shoptrail.plans.defaults import PERIOD
from shoptrail.plans.ingestion import export_chunk_sample
from shoptrail.sinks.topic import publish_to_folder
from shoptrail.sources.exports import EXPORT_FIELDS, ExportReader
from tests.support import (
    UUID,
    assert_same_rows,
    data_dir,
    get_physical_plan,
    collect_rows,
    sql_rows,
)

HEADER = ",".join(EXPORT_FIELDS)
EVENT_TIME = datetime(2019, 11, 1, 8)
RUN_DATE = date(2025, 1, 1)


def line(
    product_id: int = 1, kind: str = "view", brand: str = "b", price: str = "2.5"
) -> str:
    return f"{EVENT_TIME} UTC,{kind},{product_id},shelf,a.b,{brand},{price},7,s"


def export(path, lines, header: str = HEADER, newline: str = "\n") -> str:
    content = newline.join([header, *lines, ""]).encode()
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def make_export_lines(spark, num_lines: int):
    return spark.range(1, num_lines + 1).select(
        lit("big.csv").alias("file_name"),
        col("id").alias("line_no"),
        lit(line()).alias("line_text"),
        lit(num_lines).alias("file_lines"),
    )


def test_load_parses_valid_lines_and_quarantines_malformed_lines(
    tmp_path, warehouse, caplog
):
    malformed = ["a,b,c", line() + ",extra", line().replace("a.b,b", '"a.b,b"')]
    lines = [
        line(1, brand='" x, ""y"" \\"'),
        "",
        " ",
        *malformed,
        line(2, brand="", price="n/a"),
    ]
    paths = [export(tmp_path / "oct 1+ä%.csv", lines), str(tmp_path / "missing.csv")]
    exports.load_exports(
        [*paths, export(tmp_path / "nov.csv.gz", [line(3)] * 2)], warehouse
    )

    events = warehouse.read(exports.EXPORTED_EVENTS)
    assert_same_rows(
        events.select("file_name", "event_time", "product_id", "brand", "price"),
        [
            ("oct 1+ä%.csv", EVENT_TIME, 1, ' x, "y" \\', 2.5),
            ("oct 1+ä%.csv", EVENT_TIME, 2, None, None),
            *[("nov.csv.gz", EVENT_TIME, 3, "b", 2.5)] * 2,
        ],
    )
    quarantine = warehouse.read(exports.QUARANTINED_LINES)
    assert_same_rows(quarantine, [("oct 1+ä%.csv", text) for text in malformed])
    assert "missing.csv" in caplog.text


def test_jobs_produce_empty_results_when_all_exports_are_missing(tmp_path, warehouse):
    paths = [str(tmp_path / "missing.csv")]
    exports.load_exports(paths, warehouse)
    assert warehouse.read(exports.EXPORTED_EVENTS).isEmpty()
    assert exports_to_revenue(
        paths, ReplayConfig(RUN_DATE), PERIOD, warehouse
    ).isEmpty()


def test_load_and_replay_resolve_columns_by_name(spark, tmp_path, warehouse):
    values = dict(
        zip(EXPORT_FIELDS, line().split(",")), brand='" x, ""y"" \\"', event_type=""
    )
    values |= {"aisle": "1", '"a, b"': "2"}
    headers = {
        "usual.csv": EXPORT_FIELDS,
        "renamed[1].csv": [name.replace("shelf_no", "aisle") for name in EXPORT_FIELDS],
        "reversed.csv.gz": ['"a, b"', *reversed(EXPORT_FIELDS)],
        "slim.csv": [name for name in EXPORT_FIELDS if name != "shelf_no"],
    }
    paths = [
        export(
            tmp_path / name,
            ["short", ",".join(map(values.get, header))],
            ",".join(header),
        )
        for name, header in headers.items()
    ]
    exports.load_exports(paths, warehouse)
    fields = (None, 1, "a.b", ' x, "y" \\', 2.5, 7, "s")
    loaded = warehouse.read(exports.EXPORTED_EVENTS)
    assert_same_rows(loaded, [(name, EVENT_TIME, *fields) for name in headers])
    assert_same_rows(
        warehouse.read(exports.QUARANTINED_LINES), [(name, "short") for name in headers]
    )

    config = ReplayConfig(RUN_DATE, [RowWindow(0, 1, 0)], fraction=1.0, unit_rows=2)
    sent = replay_exports(paths, config, lambda messages: None, warehouse).collect()
    actual = [
        (row.file_name, row.line_no, *[*json.loads(row.payload).values()][2:])
        for row in sent
    ]
    assert_same_rows(actual, [(name, 2, *fields) for name in headers])
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_file_with_missing_column_is_rejected_on_load_and_fails_replay(
    tmp_path, warehouse
):
    invalid_path = export(
        tmp_path / "lacking.csv", [line()], HEADER.replace("price", "Price")
    )
    paths = [invalid_path, export(tmp_path / "whole.csv", [line()])]
    exports.load_exports(paths, warehouse)
    assert collect_rows(warehouse.read(exports.REJECTED_FILES).drop("path")) == [
        ("lacking.csv", "price")
    ]
    assert collect_rows(
        warehouse.read(exports.EXPORTED_EVENTS).select("file_name")
    ) == [("whole.csv",)]
    with pytest.raises(ValueError, match="header of .*lacking.csv lacks price"):
        replay_exports(paths, ReplayConfig(RUN_DATE), print, warehouse)


def test_lines_are_numbered_across_splits_and_part_files(spark, tmp_path, set_conf):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    texts = [line(line_no) if line_no % 9 else "" for line_no in range(1, 201)]
    export(tmp_path / "parts" / "b.csv", texts[120:])
    export(tmp_path / "parts" / "a.csv", texts[:120])
    single_file = export(tmp_path / "deeper" / "whole.csv", texts, newline="\r\n")
    lines = ExportReader(spark, [single_file, str(tmp_path / "parts")]).numbered_lines()
    numbered = [(line_no, text, 200) for line_no, text in enumerate(texts, start=1)]
    assert_same_rows(
        lines, [(name, *row) for name in ("whole.csv", "parts") for row in numbered]
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(lines)

    set_conf({"spark.sql.files.maxPartitionBytes": "900"})
    with pytest.raises(Exception, match="splits changed"):
        replay_messages(lines, ReplayConfig(RUN_DATE)).collect()


@pytest.mark.parametrize("rest, drawn", [(4, 0), (5, 0), (15, 2), (25, 2), (26, 3)])
def test_chunk_sample_size_is_ten_percent_rounded_half_to_even(spark, rest, drawn):
    sample = exports.sample_chunks(make_export_lines(spark, 20_000 + rest))
    chunk_counts = Counter(row.chunk_no for row in sample.collect())
    assert chunk_counts == Counter({1: 1000, 2: 1000, 3: drawn})
    assert re.search("WindowGroupLimit .* Partial", get_physical_plan(sample))


def test_chunk_sample_is_uniform_and_depends_only_on_seed(spark):
    def sample_line_nos(lines, seed):
        sample = exports.sample_chunks(lines, seed=seed)
        return {row.line_no for row in sample.collect()}

    lines = make_export_lines(spark, 30_000)
    sampled = sample_line_nos(lines, 42)
    assert (
        sampled
        == sample_line_nos(lines.orderBy(rand(1)).repartition(5), 42)
        != sample_line_nos(lines, 43)
    )
    for count in (
        sum(n % 2 for n in sampled),
        sum((n - 1) % 10_000 < 5_000 for n in sampled),
    ):
        assert abs(count - 1500) < 2 * math.sqrt(3000)


def test_export_sample_is_subset_of_source_lines(spark):
    folder = data_dir("sf0.01")
    source_sql = (
        "SELECT line_id, file_name, 1, line_text FROM export_lines WHERE line_no > 0"
    )
    source_rows = sql_rows(folder, source_sql)
    sample = collect_rows(export_chunk_sample(spark, folder))
    assert len(set(sample)) == len(sample) and set(sample) <= set(source_rows)
    counts = Counter(row[1] for row in source_rows)
    assert Counter(row[1] for row in sample) == {
        name: round(n / 10) for name, n in counts.items()
    }


def test_replay_samples_ten_percent_per_window_and_preserves_weekday(spark):
    messages = replay_messages(make_export_lines(spark, 50_000), ReplayConfig(RUN_DATE))
    sent = collect_rows(
        messages.select("window_no", "line_no", "event_time", "event_id")
    )
    assert len({row[3] for row in sent}) == len(sent)
    windows = {
        1: (1, 10_000, 1743),
        2: (10_001, 30_000, 1799),
        3: (20_001, 50_000, 1855),
    }
    for window_no, (first, last, shift_days) in windows.items():
        _, line_nos, times, _ = zip(*(row for row in sent if row[0] == window_no))
        size = last - first + 1
        assert first <= min(line_nos) and max(line_nos) <= last
        assert abs(len(set(line_nos)) - size / 10) < 1.5 * math.sqrt(size)
        assert (
            set(times) == {EVENT_TIME + timedelta(shift_days)} and shift_days % 7 == 0
        )


def test_replay_published_messages_match_recorded_messages(spark, tmp_path, warehouse):
    lines = [
        line(1, price="free"),
        "short",
        line(3).replace(" UTC", ""),
        line(4),
        line(5),
    ]
    config = ReplayConfig(
        date(2019, 12, 13), [RowWindow(0, 2, 1)], fraction=1.0, unit_rows=2
    )
    publish = partial(publish_to_folder, folder=str(tmp_path / "topic"))
    sent = replay_exports(
        [export(tmp_path / "a.csv", lines)], config, publish, warehouse
    )

    published = spark.read.text(str(tmp_path / "topic"), recursiveFileLookup=True)
    assert_same_rows(published, sent.select("payload"))
    first, fourth = sent.orderBy("line_no").collect()
    assert (first.line_no, fourth.line_no) == (1, 4) and re.fullmatch(
        UUID, first.event_id
    )
    assert json.loads(first.payload) == {
        "event_id": first.event_id,
        "event_time": "2019-11-09 08:00:00",
        "event_type": "view",
        "product_id": 1,
        "category_code": "a.b",
        "brand": "b",
        "price": None,
        "user_id": 7,
        "user_session": "s",
    }


def test_exports_to_revenue_is_idempotent(tmp_path, warehouse):
    prices = ["1", "20", "30000000.5", "", "0.0005"]
    paths = [
        export(
            tmp_path / "a.csv", [line(kind="purchase", price=price) for price in prices]
        )
    ]
    for _ in range(2):
        assert_same_rows(
            exports_to_revenue(
                paths, ReplayConfig(RUN_DATE, fraction=1.0), PERIOD, warehouse
            ),
            [
                (datetime(2024, 8, 1), 1, 1, 100.0, 1.0),
                (datetime(2024, 10, 1), 2, 2, 100.0, 30000020.5),
                (datetime(2024, 11, 1), 3, 3, 100.0, 30000000.5005),
            ],
        )
