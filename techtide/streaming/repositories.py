"""Streaming jobs that track per-repository activity.

These jobs store mergeable partial aggregates in tables instead of streaming state, so they handle
arbitrarily late events and memory usage does not grow with history.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, size

from techtide.operators.decay import HALF_LIFE, current_scores, partial_decayed_scores
from techtide.operators.joins import filter_by_batch_keys
from techtide.operators.sessions import SESSION_GAP, find_sessions, merge_sessions
from techtide.operators.stars import (
    LOOKBACK,
    attribute_stars_to_pushes,
    stars_and_pushes,
)
from techtide.sources.partitions import BatchTable
from techtide.streaming.job import AppendOnlyJob


class RepoSessions(AppendOnlyJob):
    """Sessionizes a stream of mentions by repository. A late mention may merge two sessions."""

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = SESSION_GAP):
        schema = (
            "repo_name STRING, first_time TIMESTAMP, last_time TIMESTAMP, mentions BIGINT, "
            "keywords ARRAY<STRING>"
        )
        super().__init__(spark, path, schema, f"gap {gap}")
        self._gap = gap

    def store(self, mentions: DataFrame, batch_id: int) -> None:
        self.output.append(batch_id, find_sessions(mentions, self._gap))

    def read(self) -> DataFrame:
        """Return the merged sessions, with the distinct keyword count in ``keywords``."""
        return merge_sessions(super().read(), self._gap).withColumn(
            "keywords", size("keywords")
        )


class TrendingRepositories(AppendOnlyJob):
    """Scores repositories from a stream of mentions using exponential time decay."""

    def __init__(
        self, spark: SparkSession, path: str, half_life: timedelta = HALF_LIFE
    ):
        schema = "repo_name STRING, score DOUBLE, mentions BIGINT, last_time TIMESTAMP"
        super().__init__(spark, path, schema, f"half-life {half_life}")
        self._half_life = half_life

    def store(self, mentions: DataFrame, batch_id: int) -> None:
        self.output.append(batch_id, partial_decayed_scores(mentions, self._half_life))

    def read(self) -> DataFrame:
        """Return each repository's score as of the latest mention in the stream."""
        return current_scores(super().read(), self._half_life)


class StarsAfterPush(AppendOnlyJob):
    """Attributes stars to earlier pushes in keyword-searched events, in any arrival order."""

    def __init__(self, spark: SparkSession, path: str, look_back: timedelta = LOOKBACK):
        common_fields = "event_id STRING, repo_name STRING, pushes BIGINT"
        attribution_schema = (
            f"{common_fields}, star_time TIMESTAMP, last_push_time TIMESTAMP"
        )
        activity_schema = f"{common_fields}, event_time TIMESTAMP, slot BIGINT"
        super().__init__(spark, path, attribution_schema, f"look-back {look_back}")
        self._activity = BatchTable(spark, f"{path}/_work/activity", activity_schema)
        self._look_back = look_back

    def store(self, events: DataFrame, batch_id: int) -> None:
        """Recompute attribution only for the repositories and time buckets the batch can affect."""
        new_activity = self._activity.append(
            batch_id, stars_and_pushes(events, self._look_back)
        )
        if new_activity is None:
            return
        affected_slots = explode(sequence(col("slot") - 1, col("slot") + 1)).alias(
            "slot"
        )
        keys_df = new_activity.select(affected_slots, "repo_name")
        activity = filter_by_batch_keys(
            self._activity.read().drop("batch"), keys_df, keys_df.columns
        )
        self.output.append(
            batch_id, attribute_stars_to_pushes(activity, self._look_back)
        )

    def read(self) -> DataFrame:
        """Return the stars that followed a push, with the push count and latest push time.

        A star's push count never decreases, so the version with the highest count is the latest.
        """
        max_exprs = (F.max(name).alias(name) for name in ("pushes", "last_push_time"))
        return (
            self.output.read()
            .groupBy("event_id", "repo_name", "star_time")
            .agg(*max_exprs)
        )
