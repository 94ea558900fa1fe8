"""Queries that replay stored events and messages through the streaming jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from techtide.functions.times import parse_time
from techtide.operators.mentions import (
    explode_mentions,
    find_mentions,
    matched_events,
    searched_events,
)
from techtide.operators.messages import decode
from techtide.operators.windows import Windowing
from techtide.settings import MINUTE
from techtide.sources.scratch import scratch_folder
from techtide.sources.tables import read_keywords, read_table
from techtide.streaming.closed_windows import ClosedWindows
from techtide.streaming.csv_fallback import CsvFallback
from techtide.streaming.distinct_events import DistinctEvents
from techtide.streaming.first_use import FirstUseAlerts
from techtide.streaming.late_mentions import QuarantinedCounts, repair_report
from techtide.streaming.leaderboard import Leaderboard
from techtide.streaming.replay import (
    stream_backlog,
    replay_deliveries,
    replay_daily_batches,
    split,
    split_by_time,
)
from techtide.streaming.repositories import (
    RepoSessions,
    StarsAfterPush,
    TrendingRepositories,
)
from techtide.streaming.windows import WindowCounts

REPLAY_BATCHES = 2
RESTART_TIME = datetime(2026, 3, 9, tzinfo=UTC)

# Backlogs are not in event-time order, so disable the watermark to avoid dropping rows as late.
_NO_WATERMARK = Windowing(lateness=None)


def _event_mentions(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    events = stream_backlog(spark, data_dir, "event_records", batches)
    return find_mentions(events, read_keywords(spark, data_dir))


def _topic_matches(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    messages = stream_backlog(spark, data_dir, "topic_messages", batches)
    return matched_events(decode(messages), read_keywords(spark, data_dir))


def csv_fallback_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream window results to CSV files and read back their latest versions."""
    job = CsvFallback(spark, scratch_folder(spark, "csv"), _NO_WATERMARK)
    job.catch_up(explode_mentions(_topic_matches(spark, data_dir)))
    return job.read()


def stream_late_cutoff(
    spark: SparkSession, data_dir: str, restart_time: datetime = RESTART_TIME
) -> DataFrame:
    """Count mentions per minute with a two-minute watermark that must persist across a restart."""
    keywords = read_keywords(spark, data_dir)
    events = read_table(spark, data_dir, "event_records")
    job = WindowCounts(spark, scratch_folder(spark, "windows"))
    input_splits = split(events, parse_time("collected_at") < restart_time)
    replay_deliveries(job, input_splits, lambda stream: find_mentions(stream, keywords))
    return job.read().select("window_start", "matched_keyword", "event_count")


def repair_late_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily streaming counts before and after reprocessing quarantined late mentions."""
    job = QuarantinedCounts(
        spark, scratch_folder(spark, "counts"), read_keywords(spark, data_dir)
    )
    list(replay_daily_batches(job, read_table(spark, data_dir, "topic_messages")))
    counts_before_repair = job.read()
    job.repair()
    return repair_report(counts_before_repair, job.quarantine(), job.read())


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final counts and top keyword of each one-minute window closed by the watermark."""
    job = ClosedWindows(spark, scratch_folder(spark, "closed"))
    job.catch_up(explode_mentions(_topic_matches(spark, data_dir, batches=1)))
    return job.read()


def stream_sliding_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three keywords in ten-minute windows sliding every five minutes."""
    windowing = Windowing(length=10 * MINUTE, slide=5 * MINUTE, lateness=None)
    job = Leaderboard(spark, scratch_folder(spark, "leaders"), windowing)
    job.catch_up(_event_mentions(spark, data_dir))
    return job.read()


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct events and mentions per minute, deduplicating redelivered messages."""
    job = DistinctEvents(spark, scratch_folder(spark, "distinct"), _NO_WATERMARK)
    job.catch_up(_topic_matches(spark, data_dir))
    return job.read()


def stream_first_use_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per repository and keyword, restarting the stream halfway through."""
    keywords = read_keywords(spark, data_dir)
    job = FirstUseAlerts(spark, scratch_folder(spark, "alerts"))
    input_splits = split_by_time(
        read_table(spark, data_dir, "topic_messages"), "appended_at"
    )
    replay_deliveries(
        job, input_splits, lambda stream: find_mentions(decode(stream), keywords)
    )
    return job.read()


def stream_repo_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each repository's activity, ending a session after a gap of over 30 minutes."""
    job = RepoSessions(spark, scratch_folder(spark, "sessions"))
    job.catch_up(_event_mentions(spark, data_dir))
    return job.read()


def stream_stars_after_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find star events that occur within ten minutes after a push with a mention."""
    job = StarsAfterPush(spark, scratch_folder(spark, "stars"))
    events = stream_backlog(spark, data_dir, "event_records", REPLAY_BATCHES)
    job.catch_up(searched_events(events, read_keywords(spark, data_dir)))
    return job.read()


def stream_trending_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score repositories by exponentially decayed mention counts with a one-day half-life."""
    job = TrendingRepositories(spark, scratch_folder(spark, "trending"))
    job.catch_up(_event_mentions(spark, data_dir, batches=3))
    return job.read()
