"""Run the shop's clickstream jobs. Times are UTC; folders can be on any file system of Spark's."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from shoptrail import commands
from shoptrail.plans import catalog
from shoptrail.session import start_session
from shoptrail.sources.streams import DEFAULT_TOPIC

Command = Callable[[SparkSession, Namespace], None]


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    if options.command is None:
        for name, query in sorted(catalog().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig()
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    options.command(start_session(dict(options.conf)), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shoptrail", description=__doc__)
    jobs = parser.add_subparsers(required=True, metavar="COMMAND")
    jobs.add_parser("list", help="List the named queries.").set_defaults(command=None)

    def add(
        command: Command, *groups: Callable[[ArgumentParser], object]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        job = jobs.add_parser(name, help=purpose, description=purpose)
        job.set_defaults(command=command)
        job.add_argument("--tables", required=True, help="the folder of tables")
        _add_key_value_arg(job, "--conf", "a Spark setting")
        for add_group in groups:
            add_group(job)
        return job

    job = add(
        commands.query, _add_period, _add_days, _add_categories, _add_store, _add_output
    )
    _add_database(job)
    job.add_argument(
        "name", choices=sorted(catalog()), metavar="NAME", help="see the list command"
    )
    job.add_argument("--out", help="the folder for tables that the query stores")
    job.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the time to stamp features with"
    )
    job.add_argument(
        "--cutoff", type=datetime.fromisoformat, help="where a backtest's past ends"
    )
    job.add_argument(
        "--batch-size", type=int, help="the most files in a batch of a stream"
    )

    add(commands.sql, _add_output).add_argument(
        "statement", help="a query in Spark SQL"
    )

    add(commands.load_exports, _add_files)
    job = add(commands.load_database)
    _add_database(job, required=True)
    job.add_argument(
        "--source-table", default="raw_events", help="the database's fact table"
    )
    add(commands.replay, _add_files, _add_replay, _add_topic).set_defaults(fraction=0.1)
    job = add(commands.exports_to_revenue, _add_files, _add_replay, _add_period)
    job.set_defaults(fraction=1.0)

    job = add(commands.process, _add_stream, _add_database, _add_store)
    job.add_argument(
        "--model", help="the saved model's folder; without it no cart is scored"
    )
    job.add_argument(
        "--lookup-url", help="score with the counters in this key-value store"
    )
    job.add_argument("--checkpoint", help="by default inside the folder of tables")
    job.add_argument(
        "--interval", default="60 seconds", help="the time between batches"
    )
    job.add_argument(
        "--once", action="store_true", help="stop once the topic is drained"
    )
    job.add_argument(
        "--counters", action="store_true", help="keep the scoring counters current"
    )
    job.add_argument(
        "--rollup", action="store_true", help="keep the daily rollup current"
    )

    job = add(commands.drill, _add_stream, _add_output)
    job.add_argument(
        "--crash-after", type=int, default=1, help="a batch, counted from 0"
    )

    job = add(commands.train, _add_period)
    job.add_argument("--model", required=True, help="the folder to save the model in")
    job.add_argument(
        "--tuned", help="take the settings that model_tuning saved in this folder"
    )
    job.add_argument("--rounds", type=int, help="the number of trees")

    job = add(commands.dashboard, _add_period, _add_categories, _add_database)
    job.add_argument("--out", required=True, help="the folder for the panel tables")

    add(commands.compact, _add_days)
    job = add(commands.repack)
    job.add_argument(
        "names", nargs="*", metavar="TABLE", help="else all undated streamed tables"
    )
    add(commands.unused)
    return parser


def _add_key_value_arg(job: ArgumentParser, flag: str, meaning: str) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    job.add_argument(
        flag, type=pair, action="append", default=[], metavar="KEY=VALUE", help=meaning
    )


def _add_output(job: ArgumentParser) -> None:
    job.add_argument("--show", type=int, default=20, help="how many rows to print")
    job.add_argument("--save", help="a new folder to write the rows to instead")


def _add_files(job: ArgumentParser) -> None:
    job.add_argument("files", nargs="+", help="CSV files, or folders of CSV parts")


def _add_period(job: ArgumentParser) -> None:
    job.add_argument(
        "--period", nargs=2, type=datetime.fromisoformat, metavar=("FROM", "TO")
    )


def _add_days(job: ArgumentParser) -> None:
    job.add_argument(
        "--days", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )


def _add_categories(job: ArgumentParser) -> None:
    job.add_argument(
        "--category", action="append", help="a top-level category; can be repeated"
    )


def _add_replay(job: ArgumentParser) -> None:
    window = ("SKIP", "LENGTH", "OFFSET_DAYS")
    job.add_argument("--window", nargs=3, type=int, action="append", metavar=window)
    job.add_argument(
        "--unit-rows", type=int, help="the lines per unit of SKIP and LENGTH"
    )
    job.add_argument("--fraction", type=float, help="the share of lines to send")
    job.add_argument("--run-date", type=date.fromisoformat, help="today by default")


def _add_topic(job: ArgumentParser, readable: bool = False) -> None:
    job.add_argument("--topic", default=DEFAULT_TOPIC, help="the Kafka topic")
    place = job.add_mutually_exclusive_group(required=True)
    place.add_argument("--kafka", metavar="SERVERS", help="Kafka's bootstrap servers")
    place.add_argument("--topic-folder", help="a folder of JSON lines")
    if readable:
        place.add_argument("--topic-table", help="Parquet files of topic messages")


def _add_stream(job: ArgumentParser) -> None:
    _add_topic(job, readable=True)
    job.add_argument(
        "--batch-size", type=int, help="the most Kafka messages or files per batch"
    )


def _add_database(job: ArgumentParser, required: bool = False) -> None:
    job.add_argument("--jdbc-url", required=required, help="a relational database")
    _add_key_value_arg(job, "--jdbc-option", "one of Spark's JDBC options")


def _add_store(job: ArgumentParser) -> None:
    job.add_argument(
        "--redis-url", help="a key-value store that also gets counters and scores"
    )
