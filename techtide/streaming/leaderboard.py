"""Streaming top-N keyword ranking per window."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from techtide.operators.ordering import top_per_group
from techtide.operators.windows import WINDOW_BOUNDS, BY_KEYWORD, Windowing
from techtide.streaming.windows import WindowIncrements, VersionedWindows

_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, place INT, matched_keyword STRING, "
    "event_count BIGINT"
)


class Leaderboard(VersionedWindows):
    """Ranks keywords by mention count, re-ranking the windows that each batch updates."""

    def __init__(
        self, spark: SparkSession, path: str, windowing: Windowing, size: int = 3
    ):
        increments = WindowIncrements(BY_KEYWORD, windowing)
        super().__init__(spark, path, increments, _SCHEMA, f"top {size} in {windowing}")
        self._size = size

    def present(self, running_counts: DataFrame) -> DataFrame:
        return top_per_group(
            running_counts, WINDOW_BOUNDS, ["event_count", *BY_KEYWORD], self._size
        )

    def read(self) -> DataFrame:
        """Return the latest ranking for each window."""
        latest_batch = F.max("batch").over(Window.partitionBy(*WINDOW_BOUNDS))
        versions = self.output.read().withColumn("newest", latest_batch)
        return versions.where("batch = newest").drop("batch", "newest")
