"""Message topics backed by Kafka or by a directory of files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from techtide.schemas import MESSAGE
from techtide.settings import TOPIC
from techtide.sources.folders import Folder
from techtide.sources.tables import stream_parquet


class Topic(Protocol):
    """A topic whose messages are rows with binary ``msg_key`` and ``msg_value`` columns.

    Consumed messages also include ``msg_partition``, ``msg_offset`` and ``appended_at``.
    """

    def publish(self, messages: DataFrame) -> None:
        """Append messages to the topic."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as one Parquet file per partition. New subscribers start at the beginning."""

    path: str
    files_per_batch: int | None = None

    def publish(self, messages: DataFrame) -> None:
        messages.select("msg_key", "msg_value").write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        Folder(spark, self.path).create()
        return _from_files(spark.read.schema(MESSAGE).parquet(self.path))

    def subscribe(self, spark: SparkSession) -> DataFrame:
        Folder(spark, self.path).create()
        return _from_files(
            stream_parquet(spark, self.path, MESSAGE, self.files_per_batch)
        )


def _from_files(df: DataFrame) -> DataFrame:
    return df.select(
        col("_metadata.row_index").alias("msg_offset"),
        xxhash64("_metadata.file_name").alias("msg_partition"),
        col("_metadata.file_modification_time").alias("appended_at"),
        "msg_key",
        "msg_value",
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka`` package on the classpath.

    By default, new subscribers start at the latest offsets and do not fail on data loss.
    ``options`` overrides or extends the connector options, e.g. ``maxOffsetsPerTrigger`` to limit
    batch size. Options prefixed with ``kafka.`` are passed to both the consumer and the producer.
    """

    servers: str
    name: str = TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        options = {"topic": self.name, "kafka.retries": "5", "kafka.linger.ms": "200"}
        records.write.save(
            format="kafka", mode="append", **options | self._client_options()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        options = self._source_options() | {"startingOffsets": "earliest"}
        return _from_kafka(spark.read.load(format="kafka", **options))

    def subscribe(self, spark: SparkSession) -> DataFrame:
        options = self._source_options() | {"startingOffsets": "latest", **self.options}
        return _from_kafka(spark.readStream.load(format="kafka", **options))

    def _client_options(self) -> dict[str, str]:
        overrides = {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        return {"kafka.bootstrap.servers": self.servers} | overrides

    def _source_options(self) -> dict[str, str]:
        return self._client_options() | {
            "subscribe": self.name,
            "failOnDataLoss": "false",
            # Messages are keyed by repository, so split large partitions to limit hot-key skew.
            "maxRecordsPerPartition": "1000000",
        }


def _from_kafka(records: DataFrame) -> DataFrame:
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("long").alias("msg_partition"),
        col("timestamp").alias("appended_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def open_topic(location: str) -> Topic:
    """Return a Kafka topic for a Kafka URL, or a file-backed topic for any other location.

    Kafka URLs have the form ``kafka://host:port[,...][/name][?option=value&...]``.
    """
    if not location.startswith("kafka://"):
        return FolderTopic(location)
    url = urlsplit(location)
    return KafkaTopic(
        url.netloc, url.path.lstrip("/") or TOPIC, dict(parse_qsl(url.query))
    )
