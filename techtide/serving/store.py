"""Serving store for scores, the timeline and window counts, which are committed atomically.

Each batch appends only its increments, so write cost is independent of history size. Increments
are aggregated on read.
"""

from functools import partial
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from techtide.operators.scores import Metrics, sum_scores
from techtide.operators.timeline import get_latest_entries
from techtide.operators.windows import BY_KEYWORD_AND_REPO, counts_schema, sum_counts
from techtide.schemas import SCORE, TIMELINE_ENTRY
from techtide.settings import TIMELINE_METRIC
from techtide.sources.table_group import Change, Snapshot, TableGroup

_SCHEMAS = {
    "scores": SCORE,
    TIMELINE_METRIC: TIMELINE_ENTRY,
    "windows": f"{counts_schema(BY_KEYWORD_AND_REPO)}, own_count BIGINT",
}
_EMPTY = "empty"

# One hour at the default trigger interval.
BATCHES_PER_COMPACTION = 120


class KeyValueStore(Protocol):
    """A replica of the metrics for dashboards. All writes are atomic.

    Each write records a ``state`` token, which lets a writer check whether it was applied.
    """

    def state(self) -> str | None:
        """Return the state token of the last write."""

    def replace(self, metrics: Metrics, state: str = "") -> None:
        """Overwrite all four metrics."""

    def add(self, increments: Metrics, state: str) -> None:
        """Add one batch's scores and timeline entry, unless the store is already at ``state``."""

    def leaders(self, ranking_size: int, timeline_size: int) -> Metrics:
        """Return a consistent snapshot of the total, top members and latest timeline entries."""

    def read(self) -> Metrics:
        """Return all stored metrics."""


class ServingStore:
    """A serving store backed by one directory. Reads are empty until the first write."""

    def __init__(self, spark: SparkSession, path: str):
        self.tables = TableGroup(spark, path, _SCHEMAS)

    def metrics(self) -> Metrics:
        """Return the scores and the latest 1,000 timeline entries from a single snapshot."""
        return _read_snapshot_metrics(self.tables.snapshot())

    def window_counts(self) -> DataFrame:
        """Return mention counts per window, keyword and repository."""
        return sum_counts(self.tables.read("windows"), BY_KEYWORD_AND_REPO)

    def start_from(self, metrics: Metrics) -> None:
        """Seed a new store with initial scores and a timeline. No-op for an existing store."""
        if self.tables.version() == 0:
            self.replace(metrics)

    def replace(self, metrics: Metrics, state: str = "") -> None:
        """Overwrite the scores and the timeline."""
        txn = self.tables.begin()
        txn.replace("scores", metrics.scores)
        _replace_timeline(txn, metrics.timeline)
        txn.commit(state=state or uuid4().hex, adds_to=None)

    def replace_timeline(self, entries: DataFrame) -> None:
        """Overwrite the timeline with the latest of the given entries."""
        txn = self.tables.begin()
        _replace_timeline(txn, entries)
        txn.commit(state=uuid4().hex, adds_to=None)

    def merge_scores(self, scores: DataFrame, delivery: str) -> None:
        """Increment existing scores and insert new members. Idempotent per ``delivery``."""
        txn = self.tables.begin()
        merged_deliveries = txn.notes.get("deliveries", [])
        if delivery not in merged_deliveries:
            txn.append("scores", sum_scores(scores))
            commit_appends(txn, deliveries=[*merged_deliveries, delivery])

    def compact(self) -> None:
        """Write aggregated scores and the trimmed timeline so reads can skip older batches."""
        txn = self.tables.begin()
        scores, entries = _read_snapshot_metrics(txn)
        txn.replace("scores", scores)
        txn.replace(TIMELINE_METRIC, entries)
        txn.commit(adds_to=None)

    def publish_to(self, replica: KeyValueStore) -> None:
        """Sync a key-value store with this one, applying only the last commit when possible."""
        snapshot = self.tables.snapshot()
        replica_state = replica.state()
        state = snapshot.notes.get("state", _EMPTY)
        if replica_state is not None and replica_state == snapshot.notes.get("adds_to"):
            read_increments = partial(snapshot.read, after=snapshot.version - 1)
            replica.add(
                Metrics(read_increments("scores"), read_increments(TIMELINE_METRIC)),
                state,
            )
        elif replica_state != state:
            replica.replace(_read_snapshot_metrics(snapshot), state)


def append_snapshot(txn: Change, entry: DataFrame) -> None:
    """Append this commit's single timeline entry, using the commit version as its ID."""
    entry_id = lit(txn.version + 1).cast("long")
    txn.append(TIMELINE_METRIC, entry.withColumn("entry_id", entry_id))


def commit_appends(txn: Change, state: str = "", **notes: object) -> None:
    """Commit appended scores and entries, recording the previous state token as ``adds_to``."""
    txn.commit(
        state=state or uuid4().hex, adds_to=txn.notes.get("state", _EMPTY), **notes
    )


def _read_snapshot_metrics(snapshot: Snapshot) -> Metrics:
    entries = get_latest_entries(snapshot.read(TIMELINE_METRIC))
    return Metrics(sum_scores(snapshot.read("scores")), entries)


def _replace_timeline(txn: Change, entries: DataFrame) -> None:
    """Overwrite the timeline, shifting entry IDs to end at 0 so they sort before later commits."""
    entry_id = col("entry_id") - F.max("entry_id").over(Window.partitionBy(lit(0)))
    txn.replace(
        TIMELINE_METRIC, get_latest_entries(entries).withColumn("entry_id", entry_id)
    )
