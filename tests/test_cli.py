"""End-to-end CLI tests that run commands in the order a new deployment would."""

import pytest

from shoptrail.analytics.rollup import DAILY_ROLLUP
from shoptrail.cli import main
from shoptrail.ingest.exports import EXPORTED_EVENTS
from shoptrail.plans import catalog
from shoptrail.schemas import CART_SCORES, PREDICTIONS, RAW_EVENTS, SESSION_COUNTERS
from shoptrail.sinks.database import Database
from shoptrail.sources.exports import EXPORT_FIELDS
from shoptrail.warehouse import Warehouse
from tests.support import assert_same_rows, data_dir, make_event, make_df, sql_rows


@pytest.fixture
def run(warehouse):
    def run_command(command: str, *args: object) -> None:
        main([command, "--tables", warehouse.root, *map(str, args)])

    return run_command


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == sorted(catalog())
    assert all(line.endswith(".") for line in lines)


def test_query_rejects_unsupported_option(spark, awkward_dir):
    with pytest.raises(SystemExit, match="takes no categories"):
        main(["query", "roc_auc", "--tables", awkward_dir, "--category", "garden"])


def test_exports_to_stream_scoring_and_dashboard(run, tmp_path, warehouse, capsys):
    export_sql = """SELECT string_agg(line_text, chr(10) ORDER BY line_no)
               FROM export_lines GROUP BY file_name"""
    exports = [tmp_path / "first.csv", tmp_path / "second.csv"]
    for path, (text,) in zip(exports, sql_rows(data_dir("sf0.01"), export_sql)):
        path.write_text(text, encoding="utf-8")
    topic_args = ["--topic-folder", tmp_path / "topic"]
    model_args = ["--model", tmp_path / "model"]

    run("replay", exports[0], *topic_args, "--fraction", 1, "--run-date", "2025-01-01")
    run("process", *topic_args, "--once")
    run("compact")
    carts_before = warehouse.events().where("event_type = 'cart'").count()
    assert carts_before > 0 and warehouse.read(PREDICTIONS).isEmpty()

    run("train", *model_args, "--rounds", 2)
    run("query", "scoring_counters_rebuild", "--out", warehouse.root)
    run(
        "replay",
        exports[1],
        *topic_args,
        "--window",
        0,
        1,
        7,
        "--run-date",
        "2025-01-01",
    )
    run("process", *topic_args, *model_args, "--once", "--counters", "--rollup")
    events = warehouse.events()
    new_carts = events.where("event_type = 'cart'").count() - carts_before
    assert 0 < new_carts == warehouse.read(CART_SCORES).count()
    session_counts = events.groupBy("user_session").count().dropna()
    assert_same_rows(warehouse.read(SESSION_COUNTERS), session_counts)
    rollup_total = warehouse.read(DAILY_ROLLUP).selectExpr("sum(events)")
    assert_same_rows(rollup_total, events.selectExpr("count(event_time)"))

    run(
        "dashboard",
        "--out",
        tmp_path / "panels",
        "--period",
        "2024-07-01",
        "2025-01-01",
    )
    assert len(list((tmp_path / "panels").iterdir())) == 10
    panel = Warehouse(warehouse.spark, tmp_path / "panels").sql("FROM live_prediction")
    assert panel.first().log_length == new_carts
    run("repack")
    assert len(warehouse.read(CART_SCORES).inputFiles()) == 1
    assert_same_rows(warehouse.read(SESSION_COUNTERS), session_counts)
    run("query", "live_prediction")
    assert f"{new_carts}|" in capsys.readouterr().out


def test_jdbc_load_and_dashboard_write_back(
    spark, run, tmp_path, warehouse, database_url, capsys
):
    database = Database(spark, database_url)
    jdbc_args = ["--jdbc-url", database_url]
    events = [
        make_event("view"),
        make_event("purchase", brand="ä", price=5.0),
        make_event(None, None),
    ]
    for batch in (events[:1], events[1:], []):
        database.write(RAW_EVENTS, make_df(spark, RAW_EVENTS, batch))
        run("load-database", *jdbc_args)
    run("sql", "SELECT concat(count(*), ' events') FROM raw_events")
    assert "3 events" in capsys.readouterr().out

    run(
        "dashboard",
        "--out",
        tmp_path / "panels",
        "--period",
        "2024-07-01",
        "2025-01-01",
        *jdbc_args,
    )
    panel = spark.read.jdbc(database_url, "panel_conversion_rate")
    assert_same_rows(panel, [(2, 1, 50.0)])


def test_load_report_recovery_drill_and_compaction(
    spark, run, tmp_path, warehouse, capsys
):
    export = tmp_path / "export.csv"
    export.write_text(
        f"{','.join(EXPORT_FIELDS)}\n2019-11-01 08:00:00 UTC,purchase,1,,,,2.5,7,s\n"
    )
    run("load-exports", export)
    assert warehouse.read(EXPORTED_EVENTS).count() == 1

    date_args = ["--run-date", "2025-01-01", "--period", "2024-07-01", "2025-01-01"]
    run("exports-to-revenue", export, *date_args)
    assert "2024-08-01 00:00:00" in capsys.readouterr().out

    scratch_dir = str(tmp_path / "drill")
    report_path = str(tmp_path / "report")
    topic_args = ["--topic-folder", f"{warehouse.root}/topic"]
    main(
        [
            "drill",
            "--tables",
            scratch_dir,
            *topic_args,
            "--crash-after",
            "0",
            "--save",
            report_path,
        ]
    )
    assert_same_rows(spark.read.parquet(report_path), [(7, 1, 2.5, 0)])

    run("compact")
    run("unused")
    assert capsys.readouterr().out.count("raw_events/part=") == 1
