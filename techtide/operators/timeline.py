"""The activity timeline: one JSON snapshot for each batch that had mentions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    forall,
    from_json,
    isnotnull,
    map_contains_key,
    map_values,
    rint,
    struct,
    timestamp_micros,
    to_json,
    when,
)

from techtide.functions.columns import prevent_inlining, collect_sorted_map
from techtide.functions.strict_json import parse_object, parse_value
from techtide.functions.times import (
    elapsed,
    format_iso_time,
    to_micros,
    parse_time,
    utc_day,
)
from techtide.operators.ordering import top_rows, with_previous_row
from techtide.settings import SECOND, TIMELINE_SIZE, TRIGGER

_ENTRY_FIELDS = """
    timestamp STRING,
    batch_id BIGINT,
    ai_event_count BIGINT,
    top_keywords_in_batch MAP<STRING, BIGINT>
"""


def snapshots(keyword_counts: DataFrame, snapshot_time: Column) -> DataFrame:
    """Aggregate per-keyword mention counts into one snapshot per batch at ``snapshot_time``."""
    return (
        keyword_counts.groupBy("batch_id")
        .agg(
            F.sum("mentions").alias("ai_event_count"),
            collect_sorted_map("keyword", "mentions").alias("top_keywords_in_batch"),
        )
        .withColumn("snapshot_time", snapshot_time)
    )


def batch_snapshots(mentions: DataFrame, trigger: timedelta = TRIGGER) -> DataFrame:
    """Build snapshots from stored mentions, timestamped with the end of each batch."""
    counts = mentions.groupBy("batch_id", "keyword").agg(F.count("*").alias("mentions"))
    return snapshots(
        counts, timestamp_micros((col("batch_id") + 1) * to_micros(trigger))
    )


def get_latest_entries(entries: DataFrame, limit: int = TIMELINE_SIZE) -> DataFrame:
    """Return the ``limit`` most recently written entries."""
    return entries.orderBy(desc("entry_id")).limit(limit)


def encode_entries(new_snapshots: DataFrame) -> DataFrame:
    """Serialize snapshots as JSON timeline entries, keyed by batch ID."""
    entry = struct(
        format_iso_time("snapshot_time").alias("timestamp"),
        "batch_id",
        "ai_event_count",
        "top_keywords_in_batch",
    )
    return new_snapshots.select(
        col("batch_id").alias("entry_id"), to_json(entry).alias("entry_json")
    )


def decode_entries(entries: DataFrame) -> DataFrame:
    """Add parsed snapshot columns, keeping only JSON objects with a valid timestamp."""
    return (
        entries.withColumn(
            "entry", prevent_inlining(parse_object("entry_json", _ENTRY_FIELDS))
        )
        .select(*entries.columns, "entry.*")
        .withColumn("snapshot_time", prevent_inlining(parse_time("timestamp")))
        .where(isnotnull("snapshot_time"))
        .drop("timestamp")
    )


def activity_series(entries: DataFrame, limit: int = TIMELINE_SIZE) -> DataFrame:
    """Return the valid entries among the latest ``limit``, ranked chronologically in ``place``.

    A missing count defaults to 0. An integer may be written as ``3``, ``3.0`` or ``"3"``; entries
    with any other count are dropped.
    """
    fields = parse_value("entry_json", "MAP<STRING, STRING>")
    raw_count = col("fields")["ai_event_count"]
    numeric_count = from_json("entry_json", "ai_event_count DOUBLE")["ai_event_count"]
    count = (
        when(~map_contains_key("fields", "ai_event_count"), 0)
        .when(raw_count.rlike(r"\A-?\d+\z"), raw_count.try_cast("long"))
        .when(numeric_count == rint(numeric_count), numeric_count.try_cast("long"))
    )
    points = (
        decode_entries(get_latest_entries(entries, limit))
        .withColumn("fields", prevent_inlining(fields))
        .select("entry_id", "snapshot_time", count.alias("ai_event_count"), "batch_id")
        .where(isnotnull("ai_event_count"))
    )
    return top_rows(
        points, ["snapshot_time", "entry_id"], limit, ascending=True
    ).select("entry_id", "place", "snapshot_time", "ai_event_count", "batch_id")


def keyword_history(entries: DataFrame) -> DataFrame:
    """Compute daily statistics per keyword from entries whose keyword counts are all integers."""
    counts = col("top_keywords_in_batch")
    return (
        decode_entries(entries)
        .where(forall(map_values(counts), isnotnull))
        .select(
            utc_day("snapshot_time").alias("snapshot_day"),
            explode(counts).alias("keyword", "count"),
        )
        .groupBy("snapshot_day", "keyword")
        .agg(
            F.count("*").alias("snapshots"),
            F.sum("count").alias("mentions"),
            F.max("count").alias("peak"),
        )
    )


def audit_runs(entries: DataFrame) -> DataFrame:
    """Compute daily job health metrics by comparing each snapshot with the previous one.

    A lower batch ID indicates a restart without the checkpoint. A repeated ID indicates a replayed
    batch, which an increment-based sink would double-count. Entries without a valid timestamp or
    batch ID are excluded.
    """
    decoded = decode_entries(entries).where(isnotnull("batch_id"))
    lagged = with_previous_row(
        decoded.select("entry_id", "snapshot_time", "batch_id"), "entry_id"
    )
    gap_seconds = elapsed("previous.snapshot_time", "snapshot_time", SECOND)
    return lagged.groupBy(utc_day("snapshot_time").alias("snapshot_day")).agg(
        F.count("*").alias("snapshots"),
        count_if(col("batch_id") < col("previous.batch_id")).alias("restarts"),
        count_if(col("batch_id") == col("previous.batch_id")).alias("replayed_batches"),
        count_if(gap_seconds < 0).alias("clock_steps_back"),
        F.max(gap_seconds).alias("longest_pause_seconds"),
    )
