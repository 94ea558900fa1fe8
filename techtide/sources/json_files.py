"""Read and write events as JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    ltrim,
    xxhash64,
)

from techtide.functions.columns import empty_if_null
from techtide.functions.strict_json import parse_object, parse_object_array
from techtide.schemas import EVENT, FEED_EVENT

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def land_files(df: DataFrame, output_dir: str) -> None:
    """Write each row's ``content`` to a separate file in a new directory."""
    df.select(empty_if_null("content")).write.option("maxRecordsPerFile", 1).text(
        output_dir
    )


def read_event_files(
    spark: SparkSession, path: str, *, streaming: bool = False
) -> DataFrame:
    """Read flat events from files that each contain one JSON array, on one or more lines.

    A byte-order mark is allowed. Files that are not well-formed arrays are skipped.
    """
    files = (spark.readStream if streaming else spark.read).text(path, wholetext=True)
    content = ltrim("value", lit(_BYTE_ORDER_MARK))
    return files.select(inline(parse_object_array(content, EVENT)))


def read_page_files(
    spark: SparkSession, path: str, *, streaming: bool = False
) -> DataFrame:
    """Read one feed response body per file, using its modification time as ``fetched_at``."""
    files = (spark.readStream if streaming else spark.read).text(path, wholetext=True)
    return files.select(
        xxhash64("_metadata.file_path").alias("page_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(200).alias("http_status"),
        lit(None).cast("int").alias("rate_remaining"),
        col("value").alias("body"),
    )


def read_feed_archive(
    spark: SparkSession, path: str, *, streaming: bool = False
) -> DataFrame:
    """Read nested events from a JSON Lines archive into the polled event schema.

    Malformed lines are skipped. ``polled_at`` is the file modification time and ``receipt_id`` is
    a hash of the line, so deduplication is deterministic across runs.
    """
    lines = (spark.readStream if streaming else spark.read).text(path)
    return lines.select(
        xxhash64("value").alias("receipt_id"),
        col("_metadata.file_modification_time").alias("polled_at"),
        inline(array_compact(array(parse_object("value", FEED_EVENT)))),
    )
