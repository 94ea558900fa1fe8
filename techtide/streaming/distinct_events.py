"""Count distinct events in a stream with at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from techtide.operators.mentions import explode_keywords_with_null
from techtide.operators.windows import MINUTE_WINDOWS, Windowing
from techtide.streaming.job import AppendOnlyJob
from techtide.streaming.state import track_groups

_SCHEMA = "window_start TIMESTAMP, ai_events BIGINT, distinct_mentions BIGINT"


class DistinctEvents(AppendOnlyJob):
    """Counts distinct events and mentions per window from a stream of matched events.

    Redelivered events are ignored, and an updated event contributes only its new keywords.
    """

    def __init__(
        self, spark: SparkSession, path: str, windowing: Windowing = MINUTE_WINDOWS
    ):
        super().__init__(spark, path, _SCHEMA, windowing)
        self._windowing = windowing

    def transform(self, events: DataFrame) -> DataFrame:
        exploded_df = self._windowing.assign(events).withColumn(
            "keyword", explode_keywords_with_null()
        )
        return track_groups(exploded_df, ["window", "event_id", "keyword"]).where(
            "is_new"
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        counts = df.groupBy(self._windowing.bounds()[0]).agg(
            count_if(isnull("keyword")).alias("ai_events"),
            count("keyword").alias("distinct_mentions"),
        )
        self.output.append(batch_id, counts)

    def read(self) -> DataFrame:
        """Return the current counts for each window."""
        sum_exprs = (
            F.sum(name).alias(name) for name in ("ai_events", "distinct_mentions")
        )
        return self.output.read().groupBy("window_start").agg(*sum_exprs)
