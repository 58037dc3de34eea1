"""End-to-end pipeline from CSV exports to a revenue report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoptrail.analytics.panels import monthly_conversion
from shoptrail.analytics.rollup import as_measures
from shoptrail.ingest.replay import ReplayConfig, replay_messages
from shoptrail.period import Period
from shoptrail.schemas import RAW_EVENTS
from shoptrail.sinks.topic import publish_to_folder
from shoptrail.sources.exports import ExportReader
from shoptrail.sources.streams import json_lines_stream
from shoptrail.streaming.events import fact_append
from shoptrail.warehouse import Warehouse


def exports_to_revenue(
    paths: Sequence[str], config: ReplayConfig, period: Period, target: Warehouse
) -> DataFrame:
    """Replay exports through a topic directory into the fact table and return a monthly report.

    An interrupted run can be restarted on the same ``target``: a completed replay isn't
    republished, and the stream resumes from its checkpoint.
    """
    spark = target.spark
    topic_dir = f"{target.root}/topic"
    messages = replay_messages(ExportReader(spark, paths).numbered_lines(), config)
    publish_to_folder(messages, topic_dir, "replay")
    job = fact_append(
        json_lines_stream(spark, topic_dir), target.table(RAW_EVENTS).create()
    )
    job.catch_up(target.checkpoint("fact_append"))
    return monthly_conversion(as_measures(target.events(period)))
