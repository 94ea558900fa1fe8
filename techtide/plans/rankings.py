"""Rankings and headline metrics computed directly from stored events."""

from pyspark.sql import DataFrame, SparkSession

from techtide.operators import cube, rankings
from techtide.operators.mentions import find_mentions
from techtide.plans.inputs import (
    stored_events,
    stored_mentions,
    stored_events_with_keywords,
)
from techtide.sources.tables import read_keywords

SELECTIONS = {"all": (), "picked": ("rag", "openai", "ollama", "rlhf")}


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned technologies."""
    return rankings.top_keywords(stored_mentions(spark, data_dir))


def top_technologies_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten technologies, both unfiltered and filtered to four selected keywords."""
    return rankings.apply_selections(top_keywords(spark, data_dir), SELECTIONS)


def top_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten repositories by mention count, with their URLs."""
    return rankings.top_repositories(stored_mentions(spark, data_dir))


def keyword_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all vocabulary keywords by mention count, with reach and occurrence statistics."""
    keywords = read_keywords(spark, data_dir)
    mentions = find_mentions(stored_events(spark, data_dir), keywords)
    return rankings.keyword_totals(mentions, keywords)


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row: mentions, distinct events and repositories, all-time and current leader."""
    return rankings.headline_metrics(stored_mentions(spark, data_dir))


def top_repos_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten repositories by mention count for each technology."""
    return rankings.top_repos_per_keyword(stored_mentions(spark, data_dir))


def daily_repo_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten repositories with their previous-day rank."""
    return rankings.daily_leaderboard(stored_mentions(spark, data_dir))


def repo_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all repositories, including their technology profiles and owner totals."""
    return rankings.repo_profiles(stored_events_with_keywords(spark, data_dir))


def mention_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions, events and repositories over a cube of day, event type and keyword."""
    return cube.mention_cube(stored_mentions(spark, data_dir))
