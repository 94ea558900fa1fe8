"""Atomic multi-table commits using commit markers.

Each table is a plain :class:`BatchTable`. A commit publishes its batch partitions, then writes a
versioned marker that records which batches are visible. Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from techtide.sources.folders import Folder
from techtide.sources.partitions import BatchTable, StagedPartitions


class TableGroup:
    """Tables that share a directory and a commit log. Unwritten tables read as empty."""

    def __init__(self, spark: SparkSession, path: str, schemas: Mapping[str, str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.markers = Folder(spark, f"{self.path}/_commits")
        self.tables = {
            name: BatchTable(spark, f"{self.path}/{name}", schema)
            for name, schema in schemas.items()
        }

    def version(self) -> int:
        """Return the latest commit version, using binary search since versions are contiguous."""

        def is_missing(version: int) -> bool:
            return not self.markers.contains(f"{version}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of all tables as of the latest commit."""
        return Snapshot(self)

    def read(self, table: str) -> DataFrame:
        """Read one table as of the latest commit."""
        return self.snapshot().read(table)

    def begin(self) -> "Change":
        """Begin a transaction. Its writes are not visible until it is committed."""
        return Change(self)


class Snapshot:
    """A view of a table group at one ``version``, with its commit metadata in ``notes``."""

    def __init__(self, group: TableGroup):
        self._group = group
        self.version = group.version()
        marker = (
            json.loads(group.markers.read_text(f"{self.version}.json"))
            if self.version
            else {}
        )
        self.notes: dict = marker.get("notes", {})
        # First and last visible batch for each table. A first batch of 0 means no lower bound.
        self._batches: dict[str, list[int]] = marker.get("batches", {})

    def read(self, table: str, after: int = 0) -> DataFrame:
        """Read a table, optionally limited to rows written ``after`` an earlier version."""
        first, last = self._batches.get(table, (1, 0))
        batch_table = self._group.tables[table]
        if first == after == 0:
            return batch_table.read().where(f"batch <= {last}").drop("batch")
        return batch_table.read_batches(max(first, after + 1), last)


class Change(Snapshot):
    """A transaction that atomically commits at most one write per table."""

    def __init__(self, group: TableGroup):
        super().__init__(group)
        self._number = self.version + 1
        self._drafts: dict[str, StagedPartitions] = {}
        self._new_batches: dict[str, list[int]] = {}

    def append(self, table: str, df: DataFrame) -> DataFrame | None:
        """Stage an append. Return the staged rows, readable until commit, or None if empty."""
        staged = self._group.tables[table].draft(self._number, df)
        if not staged.partitions:
            staged.discard()
            return None
        return self._include(table, staged, self._batches.get(table, [0])[0])

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Stage a full table overwrite. Return the staged rows, readable until commit."""
        staged = self._group.tables[table].draft(self._number, df)
        return self._include(table, staged, self._number)

    def _include(
        self, table: str, staged: StagedPartitions, first_batch: int
    ) -> DataFrame:
        self._drafts[table], self._new_batches[table] = staged, [
            first_batch,
            self._number,
        ]
        return self._group.tables[table].preview(staged)

    def commit(self, **notes: object) -> None:
        """Publish staged writes and merge ``notes`` into the metadata. No-op if both are empty."""
        if not self._drafts and not notes:
            return
        markers = self._group.markers
        marker_name = f"{self._number}.json"
        if markers.contains(marker_name):
            raise FileExistsError(f"Another writer has changed {self._group.path}.")
        for name, table in self._group.tables.items():
            if name in self._drafts:
                self._drafts[name].publish([f"batch={self._number}"])
            elif table.has(self._number):
                # Clear a partition orphaned by a writer that crashed before writing its marker.
                table.append(self._number, self.read(name).limit(0))
        content = {
            "batches": self._batches | self._new_batches,
            "notes": self.notes | notes,
        }
        markers.publish_text(marker_name, json.dumps(content))
