"""Access to the key-value store, backed by either Redis or a directory."""

from pyspark.sql import DataFrame, SparkSession

from techtide.operators.scores import Metrics, top_scores
from techtide.operators.timeline import get_latest_entries
from techtide.serving.redis_store import RedisStore
from techtide.serving.store import (
    BATCHES_PER_COMPACTION,
    KeyValueStore,
    ServingStore,
    append_snapshot,
    commit_appends,
)
from techtide.sources.folders import Folder
from techtide.sources.tables import read_table

REDIS_SCHEMES = ("redis://", "rediss://")


class FileKeyValueStore(ServingStore):
    """A file-backed serving store that implements the key-value store interface.

    Dump tables (``stored_scores``, ``timeline_entries``) in the directory take precedence on read.
    """

    def state(self) -> str | None:
        return self.tables.snapshot().notes.get("state")

    def add(self, increments: Metrics, state: str) -> None:
        transaction = self.tables.begin()
        if transaction.notes.get("state") != state:
            transaction.append("scores", increments.scores)
            append_snapshot(transaction, increments.timeline)
            commit_appends(transaction, state)
            if (transaction.version + 1) % BATCHES_PER_COMPACTION == 0:
                self.compact()

    def leaders(self, ranking_size: int, timeline_size: int) -> Metrics:
        scores, entries = self.read()
        return Metrics(
            top_scores(scores, ranking_size), get_latest_entries(entries, timeline_size)
        )

    def read(self) -> Metrics:
        spark, path = self.tables.spark, self.tables.path

        def read_dump(table: str, fallback: DataFrame) -> DataFrame:
            dump_exists = Folder(spark, path).contains(f"{table}.parquet")
            return read_table(spark, path, table) if dump_exists else fallback

        scores, timeline = self.metrics()
        return Metrics(
            read_dump("stored_scores", scores), read_dump("timeline_entries", timeline)
        )


def open_key_value_store(spark: SparkSession, location: str) -> KeyValueStore:
    """Open a Redis store for a ``redis://`` or ``rediss://`` URL, otherwise a file-backed store."""
    if location.startswith(REDIS_SCHEMES):
        return RedisStore.at(spark, location)
    return FileKeyValueStore(spark, location)


def read_metrics(spark: SparkSession, location: str) -> Metrics:
    """Read metrics from a serving store, a dump or Redis. Missing data is treated as empty."""
    return open_key_value_store(spark, location).read()
