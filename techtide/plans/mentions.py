"""Queries that extract mentions from stored events and count them per window and per batch."""

from pyspark.sql import DataFrame, SparkSession

from techtide.jobs.backfill import backfill_mentions, read_mention_table
from techtide.jobs.offline import replay_files
from techtide.operators import batches, windows
from techtide.operators.mentions import cleaned_events, mention_facts
from techtide.plans.inputs import batched_mentions, stored_events, stored_mentions
from techtide.settings import DAY, HOUR, MINUTE, SECOND
from techtide.sources.json_files import land_files
from techtide.sources.scratch import scratch_folder, temporary_folder
from techtide.sources.tables import read_keywords, read_table, repartition_if_small

LATENESS_LIMITS = (30 * SECOND, 2 * MINUTE, 10 * MINUTE, HOUR, DAY)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events with parsed timestamps and text normalized for matching."""
    return cleaned_events(stored_events(spark, data_dir)).select(
        "event_id", "event_time", "text_clean", "repo_clean", "combined_text"
    )


def keyword_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the central fact table, with one row per event and matched keyword."""
    return mention_facts(stored_mentions(spark, data_dir))


def backfill_mention_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the mention table for every day in the event archive and read it back."""
    path = scratch_folder(spark, "mentions")
    raw_events = repartition_if_small(read_table(spark, data_dir, "raw_events"))
    backfill_mentions(raw_events, read_keywords(spark, data_dir), path)
    return read_mention_table(spark, path)


def window_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions and list their repositories per minute and keyword."""
    return windows.count_with_repositories(stored_mentions(spark, data_dir))


def window_repository_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per minute, keyword and repository, avoiding large repository arrays."""
    counts = windows.count_windows(
        stored_mentions(spark, data_dir), windows.BY_KEYWORD_AND_REPO
    )
    return counts.drop("own_count", "last_time")


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions and repositories per keyword in five-minute windows sliding every minute."""
    windowing = windows.Windowing(length=5 * MINUTE, slide=MINUTE)
    return windows.count_sliding(stored_mentions(spark, data_dir), windowing)


def replay_files_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the replay files to a landing directory and count mentions per minute and keyword."""
    with temporary_folder(spark, "landed") as landing_dir:
        land_files(
            repartition_if_small(read_table(spark, data_dir, "replay_files")),
            landing_dir,
        )
        keywords = read_keywords(spark, data_dir)
        return replay_files(
            spark, landing_dir, scratch_folder(spark, "windows"), keywords
        )


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each 30-second batch's increments per keyword, per repository and in total."""
    return batches.metrics_per_batch(batched_mentions(spark, data_dir))


def update_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's update-mode output: running counts of changed (window, keyword) pairs."""
    return batches.running_counts(batched_mentions(spark, data_dir)).select(
        "batch_id", "window_start", "matched_keyword", "added", "event_count"
    )


def running_count_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overcount per keyword caused by summing running counts across batches."""
    return batches.measure_overcount(
        batches.running_counts(batched_mentions(spark, data_dir))
    )


def legacy_additive_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all three serving scores as reported by a store that sums running counts."""
    return batches.additive_scores(batched_mentions(spark, data_dir))


def late_mention_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions accepted and dropped by a two-minute watermark, per minute and keyword."""
    return batches.audit_lateness(batched_mentions(spark, data_dir))


def lateness_limit_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of mentions dropped under watermark delays from 30 seconds to a day."""
    return batches.compare_lateness_limits(
        batched_mentions(spark, data_dir), LATENESS_LIMITS
    )
