"""Validation of topic messages and routing to the accepted or quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from shoptrail.ingest.loads import LoadLog
from shoptrail.ingest.messages import NUMBER_FIELDS, decode, to_events
from shoptrail.schemas import RAW_EVENTS, TOPIC_MESSAGES, TableSpec
from shoptrail.session import cached
from shoptrail.sinks.tables import Table

ACCEPTED_MESSAGES = TableSpec(
    "accepted_messages",
    {"message_id": "bigint", "event_id": "string", **RAW_EVENTS.columns},
)
QUARANTINED_MESSAGES = TableSpec(
    "quarantined_messages", {**TOPIC_MESSAGES.columns, "reason": "string"}
)


def with_reason(messages: DataFrame) -> DataFrame:
    """Add typed event columns and ``reason``, the first error or null. Only ``event_time`` is required."""
    presence_flags = {f"_has_{name}": col(name).isNotNull() for name in NUMBER_FIELDS}
    reason = when(~col("is_object"), "bad_json").when(
        col("event_time").isNull(), "bad_time"
    )
    for name, flag_col in zip(NUMBER_FIELDS, presence_flags):
        reason = reason.when(col(flag_col) & col(name).isNull(), "bad_number")
    return (
        to_events(decode(messages).withColumns(presence_flags))
        .withColumn("reason", reason)
        .drop(*presence_flags)
    )


def route_messages(messages: DataFrame, accepted: Table, quarantine: Table) -> None:
    """Append each message to either ``accepted`` or ``quarantine``, skipping any already loaded."""
    accepted_log = LoadLog(accepted)
    quarantine_log = LoadLog(quarantine)
    # The quarantine table is written last, so its committed offsets are complete for both tables.
    new_messages = quarantine_log.unseen(messages)
    is_invalid = col("reason").isNotNull()
    # Parse once for both tables, and cache raw payloads only for quarantined rows.
    validated = with_reason(new_messages).withColumn(
        "payload", when(is_invalid, col("payload"))
    )
    with cached(validated):
        valid_messages = accepted_log.unseen(validated.where(~is_invalid))
        accepted.append(valid_messages, accepted_log.begin(valid_messages))
        quarantine.append(
            validated.where(is_invalid).hint("rebalance"),
            quarantine_log.begin(validated),
        )
