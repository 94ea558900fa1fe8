"""Queries that populate the serving store and read dashboard data from it."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, lit, map_entries

from techtide.functions.columns import format_key_value_pairs
from techtide.jobs.dashboard import refresh_dashboard, view_dashboard
from techtide.jobs.end_to_end import run_all_stages
from techtide.jobs.export import export_metrics
from techtide.operators import timeline
from techtide.operators.batches import running_counts
from techtide.operators.dashboard import panel_rows, store_consistency_stats
from techtide.operators.scores import audit_scores, compute_scores, score_changes
from techtide.operators.windows import Windowing
from techtide.plans.inputs import batched_mentions, stored_mentions
from techtide.serving.key_value import FileKeyValueStore, read_metrics
from techtide.serving.store import KeyValueStore, ServingStore
from techtide.serving.window_log import WindowLog
from techtide.settings import LATENESS, RANKING_SIZE, TIMELINE_SIZE
from techtide.sources.scratch import scratch_folder
from techtide.sources.tables import (
    read_keywords,
    read_table,
    repartition_if_small,
    table_path,
)
from techtide.sources.topics import FolderTopic, Topic
from techtide.streaming.mention_job import MentionJob
from techtide.streaming.replay import (
    NO_PAUSE,
    stream_backlog,
    crash_after_batch,
    replay_daily_batches,
    process_all_available,
)

# (ranking size, timeline size) for each dashboard view.
VIEWS = {"standard": (RANKING_SIZE, TIMELINE_SIZE), "custom": (25, 100)}


def mention_stream_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job over the topic backlog and return the stored scores."""
    store = ServingStore(spark, scratch_folder(spark, "store"))
    job = MentionJob(store, read_keywords(spark, data_dir))
    job.catch_up(stream_backlog(spark, data_dir, "topic_messages"))
    return store.metrics().scores


def mention_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the streaming job right after it writes a batch, restart it, and return its counts."""
    store = ServingStore(spark, scratch_folder(spark, "store"))
    job = MentionJob(store, read_keywords(spark, data_dir), Windowing(lateness=None))
    messages = stream_backlog(spark, data_dir, "topic_messages", batches=3)
    crash_after_batch(job, messages, batch_id=1)
    job.catch_up(messages)
    return job.read().select(
        "window_start", "matched_keyword", "repo_name", "event_count"
    )


def _resolve_key_value_store(
    spark: SparkSession, server: KeyValueStore | None
) -> KeyValueStore:
    return server or FileKeyValueStore(spark, scratch_folder(spark, "key-value"))


def live_topic_to_live_store(
    spark: SparkSession,
    data_dir: str,
    topic: Topic | None = None,
    server: KeyValueStore | None = None,
    trigger: timedelta = NO_PAUSE,
) -> DataFrame:
    """Publish messages to a topic, aggregate the stream, and return the key-value store's scores.

    Pass a ``KafkaTopic``, a ``RedisStore`` and the production ``trigger`` to use real servers. By
    default the topic and store are file-backed, and micro-batches run back to back.
    """
    topic = topic or FolderTopic(scratch_folder(spark, "topic"))
    server = _resolve_key_value_store(spark, server)
    store = ServingStore(spark, scratch_folder(spark, "store"))
    # Stored messages are not in event-time order, so disable the watermark to avoid dropping any.
    job = MentionJob(
        store, read_keywords(spark, data_dir), Windowing(lateness=None), server
    )
    query = job.start(topic.subscribe(spark), trigger=trigger)
    try:
        query.processAllAvailable()
        topic.publish(
            repartition_if_small(read_table(spark, data_dir, "topic_messages"))
        )
        process_all_available(query)
    finally:
        query.stop()
    return server.read().scores


def publish_batches_whole(
    spark: SparkSession,
    data_dir: str,
    server: KeyValueStore | None = None,
    trigger: timedelta = NO_PAUSE,
) -> DataFrame:
    """Sync a seeded store to a key-value store and return consistency stats per daily batch."""
    server = _resolve_key_value_store(spark, server)
    store = ServingStore(spark, scratch_folder(spark, "store"))
    store.start_from(read_metrics(spark, data_dir))
    store.publish_to(server)

    def read_stats(epoch_day: int) -> DataFrame:
        batch_day = date_from_unix_date(lit(epoch_day)).alias("batch_day")
        return store_consistency_stats(*server.read()).select(batch_day, "*")

    stats_by_state = {server.state(): read_stats(0).limit(0)}
    job = MentionJob(
        store, read_keywords(spark, data_dir), Windowing(lateness=None), server
    )
    for epoch_day in replay_daily_batches(
        job, read_table(spark, data_dir, "topic_messages"), trigger
    ):
        if (state := server.state()) not in stats_by_state:
            stats_by_state[state] = read_stats(epoch_day)
    return reduce(DataFrame.union, stats_by_state.values())


def serve_dashboard_panels(
    spark: SparkSession, data_dir: str, server: KeyValueStore | None = None
) -> DataFrame:
    """Populate a key-value store and fetch the panels for two views of different sizes."""
    server = _resolve_key_value_store(spark, server)
    server.replace(read_metrics(spark, data_dir))
    views = (
        panel_rows(*view_dashboard(server, *sizes)).select(
            lit(name).alias("view_name"), "*"
        )
        for name, sizes in VIEWS.items()
    )
    return reduce(DataFrame.union, views)


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feed pages through the topic and streaming job; return both rankings and the total."""
    pages_path = table_path(data_dir, "feed_pages")
    keywords = read_keywords(spark, data_dir)
    report = run_all_stages(
        spark, pages_path, scratch_folder(spark, "stages"), keywords
    )
    panels = panel_rows(*report).where("panel != 'timeline'")
    return panels.select("panel", "place", "label", col("amount").alias("mentions"))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report tables for the stored metrics and return the headline metrics."""
    return refresh_dashboard(spark, data_dir, scratch_folder(spark, "report")).headline


def merge_into_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert mention counts from stored events into the initial scores and return the changes."""
    store = ServingStore(spark, scratch_folder(spark, "store"))
    store.start_from(read_metrics(spark, data_dir))
    initial_scores = store.metrics().scores
    store.merge_scores(
        compute_scores(stored_mentions(spark, data_dir)), delivery="event_records"
    )
    return score_changes(initial_scores, store.metrics().scores)


def export_serving_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all metrics, export them as absolute values, and read the scores back."""
    server = FileKeyValueStore(spark, scratch_folder(spark, "key-value"))
    export_metrics(stored_mentions(spark, data_dir), server)
    return server.read().scores


def compact_serving_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the running counts of all batches, compact the log, and return the current values."""
    log = WindowLog(spark, scratch_folder(spark, "window-log"))
    log.append(running_counts(batched_mentions(spark, data_dir)))
    log.compact(LATENESS)
    return log.current().select(
        "window_start",
        "matched_keyword",
        "event_count",
        col("batch_id").alias("last_batch_id"),
        "versions",
        "is_closed",
    )


def timeline_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a snapshot for each of the latest 1,000 batches with mentions, and read them back."""
    store = ServingStore(spark, scratch_folder(spark, "store"))
    snapshots = timeline.batch_snapshots(batched_mentions(spark, data_dir))
    store.replace_timeline(timeline.encode_entries(snapshots))
    keywords = format_key_value_pairs(map_entries("top_keywords_in_batch"))
    return timeline.decode_entries(store.metrics().timeline).select(
        "batch_id",
        "snapshot_time",
        "ai_event_count",
        keywords.alias("top_keywords_in_batch"),
    )


def activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the latest stored snapshots into the time series for the activity chart."""
    return timeline.activity_series(read_table(spark, data_dir, "timeline_entries"))


def timeline_keyword_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct daily metrics per keyword from all stored snapshots."""
    return timeline.keyword_history(
        repartition_if_small(read_table(spark, data_dir, "timeline_entries"))
    )


def timeline_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report restarts, replayed batches and the longest outage per day from stored snapshots."""
    return timeline.audit_runs(
        repartition_if_small(read_table(spark, data_dir, "timeline_entries"))
    )


def stored_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile both stored rankings against the stored total and report any differences."""
    return audit_scores(read_table(spark, data_dir, "stored_scores"))
