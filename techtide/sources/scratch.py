"""Working space in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from techtide.sources.folders import Folder


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, deleted at interpreter exit."""
    return tempfile.TemporaryDirectory(prefix="techtide-", ignore_cleanup_errors=True)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{_local_temp_dir().name}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path for results that the caller reads later."""
    return f"{_scratch_root(spark)}/{purpose}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch path that is deleted when the context exits."""
    root = Folder(spark, _scratch_root(spark))
    name = root.new_name(purpose)
    try:
        yield f"{root.path}/{name}"
    finally:
        root.discard(name)


def materialize(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``frame`` to a table under ``folder`` or the scratch directory and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, a table also gives
    the optimizer accurate size statistics, so it is only broadcast when it really is small.
    """
    spark = frame.sparkSession
    path = f"{folder or _scratch_root(spark)}/step-{uuid4().hex}"
    return write_table(frame, path)


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the table already exists."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
