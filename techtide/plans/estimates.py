"""Approximate queries that use sketches where exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from techtide.operators import sketches
from techtide.operators.mentions import find_mentions
from techtide.plans.inputs import stored_events, stored_mentions
from techtide.sources.scratch import scratch_folder, write_table
from techtide.sources.tables import read_keywords, read_table


def approx_keyword_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven-day distinct repositories and accounts per keyword from daily sketches."""
    daily_sketches = sketches.daily_summaries(stored_mentions(spark, data_dir))
    return sketches.rolling_reach(
        write_table(daily_sketches, scratch_folder(spark, "summaries"))
    )


def approx_heavy_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter repositories (0.5% of all mentions) without counting every repository."""
    return sketches.find_heavy_hitters(stored_mentions(spark, data_dir))


def approx_collection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the lag between event creation and collection."""
    return sketches.collection_lag(read_table(spark, data_dir, "event_records"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of accounts shared by each pair of technologies."""
    keywords = read_keywords(spark, data_dir)
    mentions = find_mentions(stored_events(spark, data_dir), keywords)
    return sketches.audience_overlap(mentions, keywords)
