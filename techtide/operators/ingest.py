"""Parse feed pages and their nested events into flat, deduplicated events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from techtide.functions.columns import empty_if_null
from techtide.functions.strict_json import parse_object_array
from techtide.operators.ordering import first_per_key
from techtide.schemas import FEED_EVENT
from techtide.settings import CREATE, EVENT_TYPES, PULL_REQUEST, PUSH

FIRST_ERROR_STATUS = 400

# Sort keys that order normalized events by arrival.
ARRIVAL_ORDER = ("collected_at", "receipt_id")


def parse_page_body() -> Column:
    """Parse a feed page into events; null if the request failed or the body is not a JSON array."""
    succeeded = col("http_status") < FIRST_ERROR_STATUS
    return when(succeeded, parse_object_array("body", FEED_EVENT))


def explode_page_events(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per event, with a ``receipt_id`` of page id and position."""
    exploded = pages.select(
        "page_id",
        "fetched_at",
        posexplode(parse_page_body()).alias("position", "event"),
    )
    return exploded.select(
        struct("page_id", "position").alias("receipt_id"),
        col("fetched_at").alias("polled_at"),
        "event.*",
    )


def has_id() -> Column:
    """Check whether a feed event has an id that is neither null nor empty."""
    return empty_if_null("id") != ""


def has_type(event_types: Sequence[str] = EVENT_TYPES) -> Column:
    """Check whether a feed event's type is in ``event_types`` (case- and whitespace-sensitive)."""
    return col("type").isNotNull() & col("type").isin(*event_types)


def filter_accepted_events(
    raw_events: DataFrame, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Keep the raw events that have an id and an accepted type."""
    return raw_events.where(has_id() & has_type(event_types))


def text_parts() -> Column:
    """Return a feed event's text fields as ordered ``(source_field, text)`` structs.

    The repository name comes first, and ``text`` may be null. Payload fields that belong to
    another event type are ignored.
    """

    def make_part(source_field: str, text: Column) -> Column:
        return struct(lit(source_field).alias("source_field"), text.alias("text"))

    event_type = col("type")
    payload = col("payload")
    commit_parts = transform(
        payload["commits"], lambda commit: make_part("commit", commit["message"])
    )
    pr_parts = [
        make_part(field, payload["pull_request"][field]) for field in ("title", "body")
    ]
    payload_parts = (
        when(event_type == PUSH, commit_parts)
        .when(
            event_type == CREATE,
            array(make_part("description", payload["description"])),
        )
        .when(event_type == PULL_REQUEST, array(*pr_parts))
    )
    repo_parts = array(make_part("repo_name", col("repo.name")))
    return concat(repo_parts, coalesce(payload_parts, array()))


def normalize(raw_events: DataFrame) -> DataFrame:
    """Flatten raw events into ``receipt_id`` and the seven event fields."""
    texts = array_remove(text_parts()["text"], "")
    return raw_events.select(
        "receipt_id",
        col("id").alias("event_id"),
        col("type").alias("event_type"),
        empty_if_null("repo.name").alias("repo_name"),
        empty_if_null("actor.login").alias("actor_login"),
        "created_at",
        col("polled_at").alias("collected_at"),
        array_join(texts, " ").alias("text_content"),
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate normalized events by id, keeping the first to arrive."""
    return first_per_key(events, ["event_id"], ARRIVAL_ORDER).drop("receipt_id")
