"""Alerts for each repository's first mention of a technology."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by, struct

from techtide.operators.messages import MESSAGE_ORDER
from techtide.streaming.job import AppendOnlyJob
from techtide.streaming.state import track_groups

_SCHEMA = (
    "repo_name STRING, keyword STRING, event_id STRING, actor_login STRING, "
    "event_time TIMESTAMP, appended_at TIMESTAMP"
)


class FirstUseAlerts(AppendOnlyJob):
    """Emits one alert per repository and keyword from mentions with a broker timestamp and offset.

    The first message to arrive triggers the alert, even if a later one has an earlier event time.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _SCHEMA)

    def transform(self, mentions: DataFrame) -> DataFrame:
        details = struct("event_id", "actor_login", "event_time", "appended_at")
        first_mention = min_by(details, struct(*MESSAGE_ORDER)).alias("first")
        alerts = track_groups(mentions, ["repo_name", "keyword"], first_mention).where(
            "is_new"
        )
        return alerts.select("repo_name", "keyword", "first.*")
