"""Build dashboard report tables from the serving metrics."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from techtide.operators.dashboard import (
    headline_panel,
    keyword_panel,
    repository_panel,
    total_panel,
)
from techtide.operators.timeline import activity_series
from techtide.serving.key_value import open_key_value_store
from techtide.serving.store import KeyValueStore
from techtide.settings import RANKING_SIZE, TIMELINE_SIZE
from techtide.sources.table_group import TableGroup

_SCHEMAS = {
    "headline": (
        "total_events BIGINT, top_keywords STRING, top_repositories STRING, top_technology STRING, "
        "timeline_points BIGINT, latest_count BIGINT, latest_label STRING, last_update STRING, "
        "is_empty BOOLEAN"
    ),
    "keywords": "place INT, keyword STRING, mentions BIGINT",
    "repositories": "place INT, repository STRING, mentions BIGINT, url STRING",
    "timeline": (
        "entry_id BIGINT, place INT, snapshot_time TIMESTAMP, ai_event_count BIGINT, "
        "batch_id BIGINT"
    ),
}


class Report(NamedTuple):
    """The tables produced by a single dashboard refresh."""

    headline: DataFrame
    keywords: DataFrame
    repositories: DataFrame
    timeline: DataFrame


def view_dashboard(
    store: KeyValueStore,
    ranking_size: int = RANKING_SIZE,
    timeline_size: int = TIMELINE_SIZE,
) -> Report:
    """Build read-only panels from one store snapshot, fetching only the data they display."""
    scores, entries = store.leaders(ranking_size, timeline_size)
    panels = [
        keyword_panel(scores, ranking_size),
        repository_panel(scores, ranking_size),
        activity_series(entries, timeline_size),
    ]
    return Report(headline_panel(total_panel(scores), *panels), *panels)


def refresh_dashboard(
    spark: SparkSession,
    store_path: str,
    report_path: str,
    ranking_size: int = RANKING_SIZE,
    timeline_size: int = TIMELINE_SIZE,
) -> Report:
    """Write all report tables from one store snapshot and commit them atomically."""
    scores, entries = open_key_value_store(spark, store_path).leaders(
        ranking_size, timeline_size
    )
    txn = TableGroup(spark, report_path, _SCHEMAS).begin()
    keywords = txn.replace("keywords", keyword_panel(scores, ranking_size))
    repositories = txn.replace("repositories", repository_panel(scores, ranking_size))
    timeline = txn.replace("timeline", activity_series(entries, timeline_size))
    headline = headline_panel(total_panel(scores), keywords, repositories, timeline)
    txn.replace("headline", headline)
    txn.commit()
    return read_report(spark, report_path)


def read_report(spark: SparkSession, report_path: str) -> Report:
    """Read the report tables from the latest refresh."""
    snapshot = TableGroup(spark, report_path, _SCHEMAS).snapshot()
    return Report(*map(snapshot.read, Report._fields))
