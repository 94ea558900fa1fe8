"""Ingestion queries for feed pages, the event archive, the topic and the event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, from_json

from techtide.functions.times import parse_time
from techtide.jobs.collect import collect_pages, validate_and_route_messages
from techtide.jobs.event_table import EventTable
from techtide.operators import audits
from techtide.operators.duplicates import deduplicate
from techtide.operators.ingest import filter_accepted_events, normalize
from techtide.operators.messages import decode, encode
from techtide.plans.inputs import stored_events
from techtide.schemas import EVENT_FIELDS
from techtide.settings import DAY, HOUR, MINUTE
from techtide.sources.scratch import scratch_folder
from techtide.sources.tables import read_table, repartition_if_small, table_path
from techtide.sources.topics import FolderTopic
from techtide.streaming.collector import Collector
from techtide.streaming.replay import replay_deliveries, split_by_time

DEDUP_TTLS = (MINUTE, 10 * MINUTE, HOUR, 6 * HOUR, DAY)


def collect_pages_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one keyed JSON message per new event in the feed pages, and read the topic back."""
    topic = FolderTopic(scratch_folder(spark, "topic"))
    collect_pages(
        spark, table_path(data_dir, "feed_pages"), topic, scratch_folder(spark, "ids")
    )
    return (
        decode(topic.read(spark))
        .withColumn("collected_at", parse_time("collected_at"))
        .select(col("msg_key").cast("string"), *EVENT_FIELDS)
    )


def collect_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polled events through a collector that is stopped and restarted halfway."""
    collector = Collector(spark, scratch_folder(spark, "collector"), memory=None)
    replay_deliveries(
        collector, split_by_time(read_table(spark, data_dir, "raw_events"), "polled_at")
    )
    return collector.read()


def stream_dedup_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each event is published by a collector with a one-hour deduplication TTL."""
    collector = Collector(spark, scratch_folder(spark, "collector"))
    replay_deliveries(
        collector, split_by_time(read_table(spark, data_dir, "raw_events"), "polled_at")
    )
    return collector.read().groupBy("event_id").agg(count("*").alias("published"))


def normalize_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each accepted archive record into an event with its searchable text."""
    return normalize(filter_accepted_events(read_table(spark, data_dir, "raw_events")))


def feed_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each poll succeeded and how many new events it returned."""
    return audits.audit_pages(
        repartition_if_small(read_table(spark, data_dir, "feed_pages"))
    )


def daily_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily failed polls, minimum remaining rate limit and signs of too-slow polling."""
    return audits.feed_health(read_table(spark, data_dir, "feed_pages"))


def id_memory_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates the collector could miss with TTLs from one minute to one day."""
    return audits.compare_dedup_ttls(
        read_table(spark, data_dir, "raw_events"), DEDUP_TTLS
    )


def admission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polled events per day and type by outcome: published, duplicate or rejected."""
    return audits.audit_admission(read_table(spark, data_dir, "raw_events"))


def encode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all stored events and return the resulting message keys and values."""
    topic = FolderTopic(scratch_folder(spark, "topic"))
    topic.publish(encode(stored_events(spark, data_dir)))
    key = col("msg_key").cast("string")
    value = col("msg_value").cast("string")
    event_id = from_json(value, "event_id STRING")["event_id"]
    return topic.read(spark).select(event_id.alias("event_id"), key, value)


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and route messages to the event table or quarantine, and return rows from both."""
    messages = repartition_if_small(read_table(spark, data_dir, "topic_messages"))
    decoded = validate_and_route_messages(messages, scratch_folder(spark, "decoded"))
    return decoded.select("msg_partition", "msg_offset", "status", *EVENT_FIELDS)


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost messages and key skew per topic partition."""
    return audits.audit_offsets(read_table(spark, data_dir, "topic_messages"))


def dedup_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored events and report the number of copies and text variants per ID."""
    return deduplicate(read_table(spark, data_dir, "event_records"))


def merge_topic_into_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize an event table from the stored events and upsert the topic messages into it."""
    table = EventTable(spark, scratch_folder(spark, "events"))
    table.start_from(read_table(spark, data_dir, "event_records"))
    table.merge(read_table(spark, data_dir, "topic_messages"))
    return table.read()
