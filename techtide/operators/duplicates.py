"""Deduplicate stored events and topic messages by event id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, min_by, struct

from techtide.functions.columns import zero_if_null
from techtide.functions.times import parse_time
from techtide.operators.messages import MESSAGE_ORDER, decode
from techtide.operators.sketches import profile_key
from techtide.schemas import EVENT_FIELDS

_NON_KEY_FIELDS = [field for field in EVENT_FIELDS if field != "event_id"]

# Above this average number of rows per id, map-side aggregation makes tasks noticeably smaller.
_LOW_DUPLICATION_RATIO = 1.25


def _drop_missing_ids(events: DataFrame) -> DataFrame:
    return events.where(col("event_id") != "")


def _earliest_copy(fields: Sequence[str] = _NON_KEY_FIELDS) -> Column:
    """Aggregate to the earliest collected record, breaking ties by ``fields`` (nulls last)."""
    sort_columns = {"collected": parse_time("collected_at")} | {
        name: col(name) for name in fields
    }
    sort_keys = []
    for name, column in sort_columns.items():
        sort_keys += [column.isNull().alias(f"lacks_{name}"), column.alias(name)]
    return F.min(struct(*sort_keys)).alias("copy")


def _copy_fields() -> list[str]:
    return ["event_id", *(f"copy.{name}" for name in _NON_KEY_FIELDS)]


def earliest_copies(events: DataFrame) -> DataFrame:
    """Return the earliest record for each event id, dropping events without an id."""
    return (
        _drop_missing_ids(events)
        .groupBy("event_id")
        .agg(_earliest_copy())
        .select(_copy_fields())
    )


def _aggregate_duplicates(events: DataFrame) -> DataFrame:
    """Aggregate to one row per id and text, then to one row per id.

    Both steps use map-side aggregation, so an id can have any number of duplicates and text
    versions. Events already partitioned by id need no shuffle, and both steps share one sort.
    """
    non_text_fields = [name for name in _NON_KEY_FIELDS if name != "text_content"]
    # The text is the last struct field, so it is the final tiebreaker.
    full_record = struct(
        "copy.*", isnull("text_content").alias("lacks_text"), "text_content"
    )
    return (
        events.groupBy("event_id", "text_content")
        .agg(_earliest_copy(non_text_fields), count("*").alias("copies"))
        .groupBy("event_id")
        .agg(
            F.min(full_record).alias("copy"),
            zero_if_null(F.sum("copies")).alias("copies"),
            count("*").alias("text_versions"),
        )
        .select(*_copy_fields(), "copies", "text_versions")
    )


def deduplicate(events: DataFrame) -> DataFrame:
    """Deduplicate like :func:`earliest_copies`, adding ``copies`` and ``text_versions`` counts.

    Map-side aggregation saves nothing when duplicates are rare, so those rows are shuffled once,
    by id. Hot keys and heavily duplicated tables are aggregated before the shuffle. This function
    eagerly profiles the id column; the estimate selects the plan and never affects the result.
    """
    events = _drop_missing_ids(events)
    id_profile = profile_key(events, "event_id")
    if id_profile.other_rows > _LOW_DUPLICATION_RATIO * id_profile.other_keys:
        return _aggregate_duplicates(events)
    is_hot_key = col("event_id").isin(id_profile.hot_keys)
    non_skewed = events.where(~is_hot_key).repartition("event_id")
    return _aggregate_duplicates(non_skewed).unionByName(
        _aggregate_duplicates(events.where(is_hot_key))
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Return the event from the first message per id, with the message count as ``topic_copies``."""
    return (
        _drop_missing_ids(decode(messages))
        .groupBy("event_id")
        .agg(
            min_by(struct(*_NON_KEY_FIELDS), struct(*MESSAGE_ORDER)).alias("copy"),
            count("*").alias("topic_copies"),
        )
        .select(*_copy_fields(), "topic_copies")
    )
