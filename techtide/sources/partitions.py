"""Hive-style partitioned tables, readable by any tool and written one full partition at a time."""

from collections.abc import Iterable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import StructType

from techtide.sources.folders import Folder

# File format options shared by Spark's reader and writer.
PARQUET = {"format": "parquet"}


class StagedPartitions:
    """Partitions held in a hidden staging directory under their table until published."""

    def __init__(
        self,
        df: DataFrame,
        path: str,
        column: str,
        file_format: Mapping[str, str] = PARQUET,
    ):
        self._table = Folder(df.sparkSession, path)
        self._name = self._table.new_name("_draft")
        self.folder = self._table.subfolder(self._name)
        df.write.save(self.folder.path, partitionBy=column, **file_format)
        self.partitions = [
            name for name in self.folder.names() if name.startswith(f"{column}=")
        ]

    def publish(self, superseded: Iterable[str] = ()) -> None:
        """Move staged partitions into the table, replacing matching and ``superseded`` partitions.

        Replaced partitions are archived under ``_replaced`` to allow rollback.
        """
        archive = self._table.subfolder(f"_replaced/{uuid4().hex}")
        for name in sorted({*self.partitions, *superseded}):
            if self._table.contains(name):
                self._table.move(name, archive)
            if name in self.partitions:
                self.folder.move(name, self._table)
        self.discard()

    def discard(self) -> None:
        """Delete the staging directory and any unpublished partitions."""
        self._table.discard(self._name)


class BatchTable:
    """A table with one ``batch=<number>`` partition per non-empty batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: Mapping[str, str] = PARQUET,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._format = file_format

    def has(self, batch_id: int) -> bool:
        """Return whether the table has a partition for the given batch."""
        return self._folder.contains(f"batch={batch_id}")

    def draft(self, batch_id: int, df: DataFrame) -> StagedPartitions:
        """Select the table's columns from ``df`` and stage them without publishing."""
        columns = StructType.fromDDL(self._schema).names
        batch_df = df.select(*columns, lit(batch_id).alias("batch"))
        return StagedPartitions(batch_df, self._folder.path, "batch", self._format)

    def preview(self, staged: StagedPartitions) -> DataFrame:
        """Read staged rows. The result is only valid until they are published."""
        return self._load(
            [f"{staged.folder.path}/{name}" for name in staged.partitions]
        )

    def append(self, batch_id: int, df: DataFrame) -> DataFrame | None:
        """Write a batch, overwriting any earlier attempt. Return its rows, or None if empty."""
        self.draft(batch_id, df).publish([f"batch={batch_id}"])
        return self.read_batches(batch_id, batch_id) if self.has(batch_id) else None

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch`` partition column."""
        return self._load(
            [self._folder.path] if self._folder.exists() else [], ", batch BIGINT"
        )

    def read_batches(self, first: int, last: int) -> DataFrame:
        """Read an inclusive range of batches without listing other partitions."""
        batch_ids = filter(self.has, range(first, last + 1))
        return self._load(
            [f"{self._folder.path}/batch={batch_id}" for batch_id in batch_ids]
        )

    def _load(self, paths: list[str], extra_columns_ddl: str = "") -> DataFrame:
        schema = self._schema + extra_columns_ddl
        if not paths:
            # limit(0) lets the optimizer treat this as an empty relation.
            columns = inline(lit(None).cast(f"ARRAY<STRUCT<{schema}>>"))
            return self._spark.range(0).select(columns).limit(0)
        return self._spark.read.load(paths, schema=schema, **self._format)
