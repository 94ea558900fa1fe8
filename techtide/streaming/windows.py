"""Windowed counts over a stream of mentions, stored as per-batch increments."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from techtide.operators.joins import filter_by_batch_keys
from techtide.operators.windows import (
    BY_KEYWORD,
    MINUTE_WINDOWS,
    Windowing,
    count_windows,
    counts_schema,
    sum_counts,
)
from techtide.sources.partitions import PARQUET, BatchTable
from techtide.streaming.job import AppendOnlyJob


@dataclass(frozen=True)
class WindowIncrements:
    """Computes each batch's incremental counts per window and ``keys``.

    With a watermark, the aggregation runs in the streaming query so that Spark drops late mentions
    and evicts closed windows. Grouping by ``current_timestamp()``, which is fixed within a batch,
    keeps each batch's counts separate. Without a watermark, state could never be evicted, so each
    batch is aggregated statelessly.
    """

    keys: Sequence[str]
    windowing: Windowing

    def of_stream(self, mentions: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        if self.windowing.lateness is None:
            return mentions.select("event_time", "keyword", "repo_name")
        with_batch_time = mentions.withColumn("batch_time", current_timestamp())
        return count_windows(
            with_batch_time, [*self.keys, "batch_time"], self.windowing
        )

    def of_batch(self, batch_df: DataFrame) -> DataFrame:
        """Return the counts for one micro-batch produced by :meth:`of_stream`."""
        if self.windowing.lateness is None:
            return count_windows(batch_df, self.keys, self.windowing)
        return batch_df


class WindowCounts(AppendOnlyJob):
    """Appends each batch's counts per window and ``keys`` to the output table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        windowing: Windowing = MINUTE_WINDOWS,
        keys: Sequence[str] = BY_KEYWORD,
    ):
        super().__init__(spark, path, counts_schema(keys), windowing)
        self._increments = WindowIncrements(keys, windowing)

    def transform(self, mentions: DataFrame) -> DataFrame:
        return self._increments.of_stream(mentions)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.append(batch_id, self._increments.of_batch(batch_df))

    def read(self) -> DataFrame:
        """Return the current counts for each window."""
        return sum_counts(self.output.read(), self._increments.keys)


class VersionedWindows(AppendOnlyJob):
    """Appends a new version of each window a batch updates, computed from its running counts."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        increments: WindowIncrements,
        schema: str,
        settings: object,
        file_format: Mapping[str, str] = PARQUET,
    ):
        super().__init__(spark, path, schema, settings, file_format)
        self._increments = increments
        self._counts = BatchTable(
            spark, f"{path}/_work/counts", counts_schema(increments.keys)
        )

    def present(self, running_counts: DataFrame) -> DataFrame:
        """Build the output rows from the complete running counts of the updated windows."""
        return running_counts

    def transform(self, mentions: DataFrame) -> DataFrame:
        return self._increments.of_stream(mentions)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = self._counts.append(
            batch_id, self._increments.of_batch(batch_df)
        )
        if batch_counts is not None:
            counts = filter_by_batch_keys(
                self._counts.read(), batch_counts, ["window_start"]
            )
            self.output.append(
                batch_id, self.present(sum_counts(counts, self._increments.keys))
            )
