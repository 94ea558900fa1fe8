"""Per-minute mention counts, with quarantine and repair of late-arriving data."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from techtide.functions.columns import zero_if_null
from techtide.functions.times import period_start, shift_time, utc_day
from techtide.operators.mentions import find_mentions
from techtide.operators.messages import decode
from techtide.settings import DEFAULT_KEYWORDS, LATENESS, WINDOW
from techtide.sources.table_group import TableGroup
from techtide.streaming.job import CommittingJob

_KEY = ["window_start", "keyword"]
_SCHEMAS = {
    "counts": "window_start TIMESTAMP, keyword STRING, event_count BIGINT",
    "quarantine": (
        "msg_partition BIGINT, msg_offset BIGINT, keyword STRING, event_time TIMESTAMP, "
        "window_start TIMESTAMP, cut_off TIMESTAMP"
    ),
}


class QuarantinedCounts(CommittingJob):
    """Counts mentions in topic messages per minute and keyword, and quarantines late mentions.

    A mention is late if its window ended at least ``lateness`` before the maximum event time of
    previous batches. A Spark watermark would drop it silently, so the cutoff is tracked in the
    commit metadata instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keywords: Sequence[str] = DEFAULT_KEYWORDS,
        lateness: timedelta = LATENESS,
    ):
        super().__init__(spark, path)
        self._tables = TableGroup(spark, path, _SCHEMAS)
        self._keywords = keywords
        self._lateness = lateness

    def transform(self, messages: DataFrame) -> DataFrame:
        mentions = find_mentions(decode(messages), self._keywords)
        window_start = period_start("event_time", WINDOW).alias("window_start")
        return mentions.select(
            "msg_partition", "msg_offset", "keyword", "event_time", window_start
        )

    def has_stored(self, batch_id: int) -> bool:
        return self._tables.snapshot().notes.get("batch_id", -1) >= batch_id

    def store(self, mentions: DataFrame, batch_id: int) -> None:
        txn = self._tables.begin()
        previous_max_micros = lit(txn.notes.get("latest_micros")).cast("long")
        cutoff = shift_time(timestamp_micros(previous_max_micros), -self._lateness)
        is_late = coalesce(shift_time("window_start", WINDOW) <= cutoff, lit(False))
        max_micros = greatest(F.max(unix_micros("event_time")), previous_max_micros)
        mentions.persist()
        try:
            txn.append("counts", _count(mentions.where(~is_late)))
            txn.append(
                "quarantine", mentions.where(is_late).withColumn("cut_off", cutoff)
            )
            txn.commit(
                batch_id=batch_id, latest_micros=mentions.agg(max_micros).first()[0]
            )
        finally:
            mentions.unpersist()

    def repair(self) -> None:
        """Add the mentions quarantined since the last repair to their window counts.

        The output directory supports a single writer, so run this while the stream is stopped.
        """
        txn = self._tables.begin()
        pending_mentions = txn.read(
            "quarantine", after=txn.notes.get("repaired_version", 0)
        )
        if txn.append("counts", _count(pending_mentions)) is not None:
            txn.commit(repaired_version=txn.version)

    def read(self) -> DataFrame:
        """Return a snapshot of the current counts, unaffected by later commits."""
        counts = self._tables.read("counts")
        return counts.groupBy(_KEY).agg(F.sum("event_count").alias("event_count"))

    def quarantine(self) -> DataFrame:
        """Return all late mentions, repaired or not, with their partition, offset and cutoff."""
        return self._tables.read("quarantine")


def _count(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy(_KEY).agg(count("*").alias("event_count"))


def repair_report(
    before: DataFrame, quarantine: DataFrame, after: DataFrame
) -> DataFrame:
    """Summarize the pre-repair, recovered and post-repair counts per event day and keyword."""
    live, late, final = (
        counts.withColumnRenamed("event_count", name)
        for counts, name in [
            (before, "live"),
            (_count(quarantine), "late"),
            (after, "final"),
        ]
    )
    return (
        live.unionByName(late, allowMissingColumns=True)
        .unionByName(final, allowMissingColumns=True)
        .groupBy(utc_day("window_start").alias("event_day"), "keyword")
        .agg(
            zero_if_null(F.sum("live")).alias("live_count"),
            zero_if_null(F.sum("late")).alias("recovered"),
            count("late").alias("repaired_windows"),
            zero_if_null(F.sum("final")).alias("final_count"),
        )
    )
