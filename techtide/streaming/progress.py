"""Per-batch progress logging for streaming queries."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from threading import Event

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

_log = logging.getLogger(__name__)

# Listener events are delivered asynchronously, shortly after a batch completes.
_TERMINATION_TIMEOUT_SECONDS = 10


class _ProgressListener(StreamingQueryListener):
    def __init__(self, trigger: timedelta | None):
        self.ended = Event()
        self._trigger = trigger

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        _log.info("Stream %s started", event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        state_operators = event.progress.stateOperators
        duration = timedelta(milliseconds=progress.batchDuration)
        _log.info(
            "Batch %d read %d rows in %.1f s and left %d in its state",
            progress.batchId,
            progress.numInputRows,
            duration.total_seconds(),
            sum(operator.numRowsTotal for operator in state_operators),
        )
        if dropped := sum(
            operator.numRowsDroppedByWatermark for operator in state_operators
        ):
            _log.warning(
                "Batch %d had %d groups too late for its state",
                progress.batchId,
                dropped,
            )
        if self._trigger is not None and duration > self._trigger:
            _log.warning(
                "Batch %d took longer than the trigger interval", progress.batchId
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self.ended.set()


@contextmanager
def logged_progress(
    spark: SparkSession, trigger: timedelta | None = None
) -> Iterator[None]:
    """Log per-batch progress for the streaming query that runs in this context.

    Warn when the watermark drops late rows or a batch exceeds the ``trigger`` interval, since
    Spark does not fail the query in either case.
    """
    listener = _ProgressListener(trigger)
    spark.streams.addListener(listener)
    try:
        yield
        listener.ended.wait(_TERMINATION_TIMEOUT_SECONDS)
    finally:
        spark.streams.removeListener(listener)
