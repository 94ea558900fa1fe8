"""Test helper for feeding synthetic micro-batches to streaming jobs."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from techtide.schemas import EVENT
from techtide.sources.tables import stream_parquet
from tests.builders import make_arrow_table


class FileStreamSource:
    """A Parquet streaming source that reads one file per micro-batch, in insertion order."""

    def __init__(self, spark: SparkSession, base_dir: Path, schema: str = EVENT):
        self._spark = spark
        self._folder = base_dir / "inbox"
        self._schema = schema
        self._folder.mkdir()
        self._clock = int(time.time()) - 1000

    def add(self, *batches: list[dict]) -> DataFrame:
        """Write one file per batch and return a streaming DataFrame over all files added so far."""
        for records in batches:
            self._clock += 1
            path = self._folder / f"{self._clock}.parquet"
            pq.write_table(make_arrow_table(records, self._schema), path)
            os.utime(path, (self._clock, self._clock))
        return stream_parquet(
            self._spark, str(self._folder), self._schema, files_per_batch=1
        )
