"""Streaming collector job that deduplicates polled events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit

from techtide.functions.times import to_interval_string
from techtide.operators.ingest import (
    filter_accepted_events,
    deduplicate_events,
    normalize,
)
from techtide.operators.messages import encode
from techtide.schemas import COLLECTED_EVENT
from techtide.settings import EVENT_TYPES, DEDUP_TTL
from techtide.sources.topics import Topic
from techtide.streaming.job import AppendOnlyJob
from techtide.streaming.state import track_groups


class Collector(AppendOnlyJob):
    """Appends the first accepted record per event ID to the output table and an optional topic.

    ``memory`` is the deduplication TTL, measured in polling time. An ID stays in state for at least
    that long after it was last seen and is evicted as the watermark advances, which bounds state
    size. With ``memory=None``, IDs never expire. Only IDs found in state are filtered out, so late
    events are never dropped for being late. Table writes are exactly-once; topic writes are
    at-least-once, as a batch is resent if the job fails between publishing and committing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        memory: timedelta | None = DEDUP_TTL,
        topic: Topic | None = None,
        event_types: Sequence[str] = EVENT_TYPES,
    ):
        super().__init__(spark, path, COLLECTED_EVENT)
        self._memory = memory
        self._topic = topic
        self._event_types = event_types

    def transform(self, polled_events: DataFrame) -> DataFrame:
        """Return all accepted events, unioned with marker rows for IDs already in state."""
        events = normalize(filter_accepted_events(polled_events, self._event_types))
        tracked_events, keys = events, ["event_id"]
        if self._memory is not None:
            # Duplicates at most one TTL apart share at least one of these sliding windows.
            window = F.window(
                "collected_at",
                to_interval_string(2 * self._memory),
                to_interval_string(self._memory),
            )
            tracked_events = events.withWatermark(
                "collected_at", to_interval_string(self._memory)
            )
            keys = ["event_id", window]
        seen_ids = track_groups(tracked_events, keys).where("NOT is_new")
        markers = seen_ids.select("event_id", lit(True).alias("remembered"))
        return events.unionByName(markers, allowMissingColumns=True)

    def store(self, df: DataFrame, batch_id: int) -> None:
        # Markers have a null arrival time and sort first, so previously seen events are dropped.
        staged = self.output.draft(
            batch_id, deduplicate_events(df).where(isnull("remembered"))
        )
        if staged.partitions and self._topic is not None:
            self._topic.publish(encode(self.output.preview(staged)))
        staged.publish()
