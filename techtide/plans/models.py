"""Machine learning jobs: relevance, clustering, forecasts, recommendations and related terms."""

from pyspark.sql import DataFrame, SparkSession

from techtide.operators.learning import forecast, recommendations, relevance, segments
from techtide.operators.learning.related_terms import related_terms
from techtide.operators.mentions import find_mentions, matched_events
from techtide.plans.inputs import stored_events
from techtide.sources.scratch import scratch_folder
from techtide.sources.tables import read_keywords, read_table


def relevance_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model with the last 72 hours of reviews held out, then score all reviews."""
    reviews = read_table(spark, data_dir, "reviewed_events")
    model_path = scratch_folder(spark, "relevance-model")
    return relevance.train_and_test(reviews, model_path, read_keywords(spark, data_dir))


def relevance_adjusted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank technologies, correcting for false positives with a model trained on all reviews."""
    keywords = read_keywords(spark, data_dir)
    reviews = read_table(spark, data_dir, "reviewed_events")
    matched = matched_events(stored_events(spark, data_dir), keywords)
    model = relevance.RelevanceModel.fit(reviews, keywords)
    return relevance.adjusted_totals(matched, model, reviews, keywords)


def repo_technology_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories into up to eight clusters by technology mix."""
    keywords = read_keywords(spark, data_dir)
    mentions = find_mentions(stored_events(spark, data_dir), keywords)
    return segments.cluster_repositories(mentions, keywords)


def keyword_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest hourly mention forecasts per keyword on the latest day, training on earlier days."""
    keywords = read_keywords(spark, data_dir)
    mentions = find_mentions(stored_events(spark, data_dir), keywords)
    return forecast.backtest_latest_day(mentions, keywords)


def recommend_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three technologies per repository, holding out the last 72 hours."""
    keywords = read_keywords(spark, data_dir)
    mentions = find_mentions(stored_events(spark, data_dir), keywords)
    return recommendations.recommend_before_holdout(mentions, keywords)


def related_terms_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten contextually similar words per keyword as vocabulary candidates."""
    return related_terms(stored_events(spark, data_dir), read_keywords(spark, data_dir))
