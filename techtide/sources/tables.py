"""Batch and streaming readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from techtide.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether a table has too few files and splits to use all cores. Reads no rows."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        len(df.inputFiles()) <= parallelism // 2
        and df.rdd.getNumPartitions() <= parallelism
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table before expensive per-row work. Large tables are never shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if is_underpartitioned(df) else df


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table from ``data_dir``. By default, the backlog is read in one micro-batch."""
    # The file stream source rejects a single file path but accepts a glob that matches it.
    pattern = table_path(data_dir, f"{{{name}}}")
    return stream_parquet(spark, pattern, TABLES[name], files_per_batch)


def keyword_list(vocabulary: DataFrame) -> tuple[str, ...]:
    """Return the distinct keywords in a vocabulary table, ordered by ``list_position``."""
    rows = sorted(vocabulary.select("list_position", "keyword").collect())
    return tuple(dict.fromkeys(row["keyword"] for row in rows))


def read_keywords(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Read the ordered keywords from the vocabulary table in ``data_dir``."""
    return keyword_list(read_table(spark, data_dir, "vocabulary"))
