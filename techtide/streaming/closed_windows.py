"""Append-only output of finalized window counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct
from pyspark.sql.streaming import DataStreamWriter

from techtide.operators.windows import MINUTE_WINDOWS, Windowing
from techtide.sources.folders import Folder
from techtide.streaming.job import StreamJob

_SCHEMA = "window_start TIMESTAMP, matched_keyword STRING, event_count BIGINT, is_leader BOOLEAN"


class ClosedWindows(StreamJob):
    """Counts mentions and appends each window to ``path/closed`` once the watermark passes it."""

    def __init__(
        self, spark: SparkSession, path: str, windowing: Windowing = MINUTE_WINDOWS
    ):
        if windowing.lateness is None:
            raise ValueError("Without a lateness limit no window ever closes.")
        super().__init__(spark, path)
        self._windowing = windowing
        self._output = Folder(spark, f"{path}/closed")

    def writer(self, mentions: DataFrame) -> DataStreamWriter:
        ranking = sort_array(collect_list(struct("count", "keyword")), asc=False)
        closed_df = (
            self._windowing.assign(mentions)
            .groupBy("window", "keyword")
            .count()
            .groupBy("window")
            .agg(ranking.alias("ranking"))
            .select("window", posexplode("ranking").alias("position", "entry"))
            .select(
                self._windowing.bounds()[0],
                col("entry.keyword").alias("matched_keyword"),
                col("entry.count").alias("event_count"),
                (col("position") == 0).alias("is_leader"),
            )
        )
        return closed_df.writeStream.format("parquet").option("path", self._output.path)

    def read(self) -> DataFrame:
        """Read the closed windows; ``is_leader`` marks the most mentioned keyword in each."""
        self._output.create()
        return self.spark.read.schema(_SCHEMA).parquet(self._output.path)
