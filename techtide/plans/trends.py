"""Queries for technology growth, adoption and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from techtide.operators import combinations, trends, uptake
from techtide.operators.mentions import find_mentions, searched_events
from techtide.plans.inputs import (
    stored_events,
    stored_mentions,
    stored_events_with_keywords,
)
from techtide.sources.tables import read_keywords


def weekly_keyword_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week growth per technology, in mentions and relative to all activity."""
    keywords = read_keywords(spark, data_dir)
    return trends.weekly_growth(
        searched_events(stored_events(spark, data_dir), keywords), keywords
    )


def keyword_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly spikes in a technology's mentions relative to the preceding day."""
    return trends.detect_bursts(stored_mentions(spark, data_dir))


def hourly_keyword_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chart-ready hourly series per technology, with moving average and running total."""
    keywords = read_keywords(spark, data_dir)
    return trends.hourly_series(
        find_mentions(stored_events(spark, data_dir), keywords), keywords
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare AI activity with overall activity by weekday and hour."""
    return trends.weekday_hour_profile(stored_events_with_keywords(spark, data_dir))


def keyword_uptake_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the repositories that have adopted each technology, by day."""
    return uptake.adoption_curve(stored_mentions(spark, data_dir))


def keyword_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention for repositories after their first mention of a technology."""
    return uptake.retention_cohorts(stored_mentions(spark, data_dir))


def keyword_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repository transitions between technologies and how often the first is abandoned."""
    return uptake.transitions(stored_mentions(spark, data_dir))


def keyword_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each technology's mentions are in a few repositories and bots."""
    return uptake.concentration(stored_mentions(spark, data_dir))


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence and lift for technologies mentioned in the same event."""
    return combinations.cooccurrence(stored_events_with_keywords(spark, data_dir))


def frequent_technology_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent technology itemsets used by at least five and at least 2% of AI repos."""
    return combinations.frequent_keyword_sets(stored_mentions(spark, data_dir))
