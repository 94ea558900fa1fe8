"""Keyword and repository rankings. Ties are always broken by name in descending order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    isnotnull,
    lit,
    max_by,
    posexplode_outer,
    struct,
    substring_index,
    when,
)

from techtide.functions.columns import zero_if_null
from techtide.functions.times import period_start, utc_day
from techtide.operators.joins import skew_aware_join
from techtide.operators.mentions import fill_missing_keywords
from techtide.operators.ordering import with_global_row_number, top_per_group, top_rows
from techtide.settings import NO_VALUE, RANKING_SIZE, REPOSITORY_URL, WINDOW
from techtide.sources.scratch import materialize


def count_mentions(mentions: DataFrame, *keys: str) -> DataFrame:
    """Count ``mentions`` per key."""
    return mentions.groupBy(*keys).agg(count("*").alias("mentions"))


def rank_keywords(counts: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Rank ``keyword`` rows by ``mentions`` and return the top ``size``."""
    return top_rows(counts, ["mentions", "keyword"], size)


def rank_repositories(counts: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Rank ``repository`` rows by ``mentions`` and return the top ``size`` with their URLs."""
    url = concat(lit(REPOSITORY_URL), "repository")
    return top_rows(counts, ["mentions", "repository"], size).withColumn("url", url)


def top_keywords(mentions: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return the most mentioned keywords."""
    return rank_keywords(count_mentions(mentions, "keyword"), size)


def top_repositories(mentions: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return the repositories with the most mentions."""
    counts = count_mentions(mentions, "repo_name").withColumnRenamed(
        "repo_name", "repository"
    )
    return rank_repositories(counts, size)


def apply_selections(
    ranking: DataFrame, selections: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Filter a keyword ranking by each named selection, preserving the original ranks.

    An empty selection keeps all rows.
    """
    labels = [
        when(F.col("keyword").isin(*keywords), name) if keywords else lit(name)
        for name, keywords in selections.items()
    ]
    return ranking.select(
        explode(array_compact(array(*labels))).alias("selection"), "*"
    )


def keyword_totals(mentions: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Rank every keyword in the vocabulary by mentions.

    Includes distinct event and repository counts, and the first and last mention times.
    """
    totals = mentions.groupBy("keyword").agg(
        count("*").alias("mentions"),
        count_distinct("event_id").alias("events"),
        count_distinct("repo_name").alias("repos"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    filled_totals = fill_missing_keywords(
        totals, keywords, ["mentions", "events", "repos"]
    )
    return rank_keywords(filled_totals, len(keywords)).select(*totals.columns, "place")


def headline_metrics(mentions: DataFrame) -> DataFrame:
    """Compute mention, distinct event and repo counts, and the all-time and current top keywords.

    The current top keyword comes from the latest window with a mention. Grouping sets aggregate
    events, repositories and keywords together, so the mentions are scanned only once.
    """
    windowed = mentions.withColumn("window_start", period_start("event_time", WINDOW))
    sets = [["event_id"], ["repo_name"], ["keyword", "window_start"]]
    counts = windowed.groupingSets(
        sets, "event_id", "repo_name", "keyword", "window_start"
    ).count()
    per_keyword = counts.groupBy("keyword").agg(
        F.sum(when(isnotnull("keyword"), F.col("count"))).alias("mentions"),
        count("event_id").alias("events"),
        count("repo_name").alias("repos"),
        F.max(struct("window_start", "count")).alias("latest"),
    )
    order_cols = {"top_technology": "mentions", "current_technology": "latest"}
    return per_keyword.agg(
        zero_if_null(F.sum("mentions")).alias("total_mentions"),
        zero_if_null(F.sum("events")).alias("ai_events"),
        zero_if_null(F.sum("repos")).alias("ai_repos"),
        *(
            coalesce(max_by("keyword", struct(col, "keyword")), lit(NO_VALUE)).alias(
                name
            )
            for name, col in order_cols.items()
        ),
    )


def top_repos_per_keyword(mentions: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return each keyword's top repositories and their ``share`` of its total mentions."""
    counts = materialize(count_mentions(mentions, "keyword", "repo_name"))
    totals = counts.groupBy("keyword").agg(F.sum("mentions").alias("total"))
    share = (F.col("mentions") / F.col("total")).alias("share")
    return (
        top_per_group(counts, ["keyword"], ["mentions", "repo_name"], size)
        .join(totals, "keyword")
        .select("keyword", "place", "repo_name", "mentions", share)
    )


def daily_leaderboard(mentions: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return each day's top repositories with their rank on the previous day.

    To avoid fully sorting each day, the previous rank is computed by counting the repositories
    with an equal or greater sort key, which tasks can do in parallel.
    """
    dated = mentions.withColumn("event_day", utc_day("event_time"))
    daily_counts = materialize(count_mentions(dated, "event_day", "repo_name"))
    previous_counts = daily_counts.select(
        date_add("event_day", 1).alias("event_day"),
        "repo_name",
        F.col("mentions").alias("previous_mentions"),
    )
    top_repos = top_per_group(
        daily_counts, ["event_day"], ["mentions", "repo_name"], size
    ).join(previous_counts, ["event_day", "repo_name"], "left")
    top_repos = materialize(top_repos)
    sort_key = struct("previous_mentions", "repo_name")
    previous_keys = previous_counts.select("event_day", sort_key.alias("rival"))
    previous_ranks = (
        skew_aware_join(
            previous_keys, top_repos.where(isnotnull("previous_mentions")), "event_day"
        )
        .where(F.col("rival") >= sort_key)
        .groupBy("event_day", "place")
        .agg(count("*").alias("previous_place"))
    )
    return top_repos.join(previous_ranks, ["event_day", "place"], "left").select(
        "event_day",
        "place",
        "repo_name",
        "mentions",
        "previous_place",
        zero_if_null("previous_mentions").alias("previous_mentions"),
    )


def repo_profiles(events: DataFrame) -> DataFrame:
    """Return the rank, technology profile and owner total for every repository with a mention."""
    per_keyword = (
        events.select(
            "repo_name", posexplode_outer("keywords").alias("position", "keyword")
        )
        .groupBy("repo_name", "keyword")
        .agg(
            count("keyword").alias("mentions"),
            count_if(zero_if_null("position") == 0).alias("usable_events"),
            count_if(F.col("position") == 0).alias("ai_events"),
        )
    )
    profiles = (
        per_keyword.groupBy("repo_name")
        .agg(
            F.sum("usable_events").alias("usable_events"),
            F.sum("ai_events").alias("ai_events"),
            F.sum("mentions").alias("mentions"),
            count("keyword").cast("int").alias("keywords"),
            max_by("keyword", struct("mentions", "keyword")).alias("top_keyword"),
        )
        .where(F.col("mentions") > 0)
        .withColumn("owner_name", substring_index("repo_name", "/", 1))
    )
    ranked = with_global_row_number(profiles, ["mentions", "repo_name"])
    owner_totals = ranked.groupBy("owner_name").agg(
        F.sum("mentions").alias("owner_mentions")
    )
    return skew_aware_join(ranked, owner_totals, "owner_name").select(
        "repo_name", "place", *profiles.drop("repo_name").columns, "owner_mentions"
    )
