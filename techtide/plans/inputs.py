"""Input DataFrames shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from techtide.operators.batches import with_batch_id
from techtide.operators.mentions import find_mentions, searched_events
from techtide.sources.tables import read_keywords, read_table, repartition_if_small


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flattened events, repartitioning small inputs for expensive per-row work."""
    return repartition_if_small(read_table(spark, data_dir, "event_records"))


def stored_events_with_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid stored events with their matched keywords."""
    return searched_events(
        stored_events(spark, data_dir), read_keywords(spark, data_dir)
    )


def stored_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract keyword mentions from the stored events."""
    return find_mentions(stored_events(spark, data_dir), read_keywords(spark, data_dir))


def batched_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored mentions, assigned to 30-second batches by collection time."""
    return with_batch_id(stored_mentions(spark, data_dir))
