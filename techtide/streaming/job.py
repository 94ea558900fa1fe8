"""Base classes for streaming jobs that resume from a checkpoint and write batches exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from techtide.functions.times import to_interval_string
from techtide.settings import TRIGGER
from techtide.sources.folders import Folder
from techtide.sources.partitions import PARQUET, BatchTable
from techtide.streaming.state import state_on_disk

_OWNER_FILE = "_stream"


class StreamJob(ABC):
    """A streaming query that writes its output, and by default its checkpoint, under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the query over ``stream`` and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results written so far."""

    def start(
        self,
        stream: DataFrame,
        *,
        trigger: timedelta | None = TRIGGER,
        checkpoint: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the job. With ``trigger=None``, process the available data and stop."""
        writer = self.writer(stream)
        if trigger is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=to_interval_string(trigger))
        with state_on_disk(self.spark):
            return writer.start(
                checkpointLocation=checkpoint or f"{self.path}/_checkpoint"
            )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all currently available data, blocking until the query terminates."""
        self.start(stream, trigger=None).awaitTermination()


class CommittingJob(StreamJob):
    """A job that commits each micro-batch atomically and skips batches already committed.

    ``settings`` is the configuration that the stored rows depend on, such as the window duration.
    The job fails if its output directory was written with different settings.

    Each callback in ``listeners`` receives the batch ID after the batch is stored and before Spark
    commits it to the checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str, settings: object = None):
        super().__init__(spark, path)
        self._settings = str(settings)
        self.listeners: list[Callable[[int], None]] = []

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def has_stored(self, batch_id: int) -> bool:
        """Return whether the batch's output has already been committed."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one transformed micro-batch. ``batch_df`` must be fully consumed exactly once."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._commit)
        )

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self._claim_folder()
        if self.has_stored(batch_id):
            # Replayed after a crash: skip the write, but consume the batch so the state advances.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_id)
        for listener in self.listeners:
            listener(batch_id)

    def _claim_folder(self) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        folder = Folder(self.spark, self.path)
        stream_id = f"{query_id} ({self._settings})"
        if not folder.contains(_OWNER_FILE):
            folder.publish_text(_OWNER_FILE, stream_id)
        elif (owner_id := folder.read_text(_OWNER_FILE)) != stream_id:
            raise RuntimeError(
                f"{self.path} was written under another checkpoint or with other settings: by "
                f"{owner_id}, not {stream_id}. Resume as before or use a new folder; batch numbers "
                "and counts would not line up."
            )


class AppendOnlyJob(CommittingJob):
    """A job that writes to a single append-only table with one partition per batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        settings: object = None,
        file_format: Mapping[str, str] = PARQUET,
    ):
        super().__init__(spark, path, settings)
        self.output = BatchTable(spark, path, schema, file_format)

    def has_stored(self, batch_id: int) -> bool:
        return self.output.has(batch_id)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.append(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.output.read().drop("batch")
