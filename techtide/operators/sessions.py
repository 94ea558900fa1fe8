"""Sessionize each repository's mentions using an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    flatten,
)

from techtide.functions.times import period_number, shift_time
from techtide.settings import MINUTE

SESSION_GAP = 30 * MINUTE


def find_sessions(mentions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each repository's mentions into sessions, splitting on inactivity longer than ``gap``.

    Mentions are pre-aggregated into tumbling windows of length ``gap``, which cannot contain a
    session boundary. Only one row per active window is sorted, even for high-volume repositories.
    """
    partial_sessions = mentions.groupBy(
        "repo_name", period_number("event_time", gap)
    ).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        count("*").alias("mentions"),
        collect_set("keyword").alias("keywords"),
    )
    return merge_sessions(partial_sessions, gap)


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge a repository's sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy("repo_name").orderBy("first_time")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_time") > shift_time(previous_end, gap)
    return (
        sessions.withColumn("after_pause", is_new_session)
        .withColumn("session", count_if("after_pause").over(window))
        .groupBy("repo_name", "session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("mentions").alias("mentions"),
            array_distinct(flatten(collect_set("keywords"))).alias("keywords"),
        )
        .drop("session")
    )
