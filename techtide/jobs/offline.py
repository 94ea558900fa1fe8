"""Batch mention counts from saved files, for when the live feed is unavailable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from techtide.operators.mentions import find_mentions
from techtide.operators.windows import (
    MINUTE_WINDOWS,
    Windowing,
    count_with_repositories,
)
from techtide.settings import DEFAULT_KEYWORDS
from techtide.sources.json_files import read_event_files
from techtide.sources.scratch import write_table


def replay_files(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    windowing: Windowing = MINUTE_WINDOWS,
) -> DataFrame:
    """Write windowed counts for a directory of JSON array files to a new table and return them."""
    mentions = find_mentions(read_event_files(spark, input_path), keywords)
    return write_table(count_with_repositories(mentions, windowing), table_path)
