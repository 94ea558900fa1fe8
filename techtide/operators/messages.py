"""Encode and decode events as topic messages, keyed by repository with a UTF-8 JSON value."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, to_json, try_validate_utf8, when
from pyspark.sql.types import TimestampType

from techtide.functions.columns import prevent_inlining, null_if_empty
from techtide.functions.strict_json import parse_object
from techtide.functions.times import format_iso_time, parse_time
from techtide.schemas import EVENT, EVENT_FIELDS

OK = "ok"

# Columns that sort a topic's messages in arrival order.
MESSAGE_ORDER = ("appended_at", "msg_partition", "msg_offset")


def encode(events: DataFrame) -> DataFrame:
    """Serialize events as messages, keeping null fields. An empty repo name gives a null key."""
    if isinstance(events.schema["collected_at"].dataType, TimestampType):
        events = events.withColumn("collected_at", format_iso_time("collected_at"))
    value = to_json(struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
    return events.select(
        null_if_empty("repo_name").cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    )


def _with_event(messages: DataFrame) -> DataFrame:
    payload = try_validate_utf8(col("msg_value").cast("string"))
    return messages.withColumn("event", prevent_inlining(parse_object(payload, EVENT)))


def decode(messages: DataFrame) -> DataFrame:
    """Add the seven parsed event fields, dropping messages whose value is not a JSON object."""
    parsed = _with_event(messages).where(col("event").isNotNull())
    return parsed.select(*messages.columns, "event.*")


def validate(messages: DataFrame) -> DataFrame:
    """Add the event fields and a ``status`` with each message's first validation error, or OK."""
    status = (
        when(isnull("event"), "unreadable")
        .when(isnull("event.event_id"), "no_id")
        .when(isnull("event.repo_name"), "no_repo")
        .when(isnull(parse_time("event.created_at")), "bad_time")
        .otherwise(OK)
    )
    return _with_event(messages).select(
        *messages.columns, status.alias("status"), "event.*"
    )
