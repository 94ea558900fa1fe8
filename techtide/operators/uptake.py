"""Technology adoption, retention and switching across repositories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    least,
    struct,
    when,
)

from techtide.functions.times import elapsed, utc_day
from techtide.settings import HOUR, BOT_SUFFIX


def _active_days(mentions: DataFrame) -> DataFrame:
    """Return distinct active days per keyword and repository, with the first as ``cohort_day``."""
    days = mentions.select(
        "keyword", "repo_name", utc_day("event_time").alias("event_day")
    )
    first_day = F.min("event_day").over(Window.partitionBy("keyword", "repo_name"))
    return days.distinct().withColumn("cohort_day", first_day)


def adoption_curve(mentions: DataFrame) -> DataFrame:
    """Count active, new and cumulative repositories per keyword and day."""
    cumulative_window = Window.partitionBy("keyword").orderBy("event_day")
    return (
        _active_days(mentions)
        .groupBy("keyword", "event_day")
        .agg(
            count("*").alias("active_repos"),
            count_if(col("event_day") == col("cohort_day")).alias("new_repos"),
        )
        .withColumn("total_repos", F.sum("new_repos").over(cumulative_window))
    )


def retention_cohorts(mentions: DataFrame) -> DataFrame:
    """Compute day-N retention for repositories grouped by the day they first used a keyword."""
    days_since = datediff("event_day", "cohort_day").alias("days_since")
    # Every member is active on day 0, so the maximum daily count equals the cohort size.
    cohort_size = F.max("active_repos").over(
        Window.partitionBy("keyword", "cohort_day")
    )
    return (
        _active_days(mentions)
        .groupBy("keyword", "cohort_day", days_since)
        .agg(count("*").alias("active_repos"))
        .withColumn("cohort_repos", cohort_size)
        .withColumn("retention", col("active_repos") / col("cohort_repos"))
    )


def usage_spans(mentions: DataFrame) -> DataFrame:
    """Return the first and last mention timestamps per repository and keyword."""
    return mentions.groupBy("repo_name", "keyword").agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")
    )


def transitions(mentions: DataFrame) -> DataFrame:
    """Count keyword-to-keyword transitions and switches, with the mean time between adoptions.

    Each repository is first aggregated to one span per keyword, so the vocabulary size bounds its
    number of pairs.
    """
    histories = (
        usage_spans(mentions)
        .groupBy("repo_name")
        .agg(collect_list(struct("keyword", "first_time", "last_time")).alias("spans"))
    )
    later = F.filter("spans", lambda span: span["first_time"] > col("old.first_time"))
    span_pairs = histories.withColumn("old", explode("spans")).withColumn(
        "new", explode(later)
    )
    return span_pairs.groupBy(
        col("old.keyword").alias("from_keyword"), col("new.keyword").alias("to_keyword")
    ).agg(
        count("*").alias("repos"),
        count_if(col("old.last_time") < col("new.first_time")).alias("switched"),
        avg(elapsed("old.first_time", "new.first_time", HOUR)).alias("mean_hours"),
    )


def concentration(mentions: DataFrame) -> DataFrame:
    """Measure how concentrated each keyword's mentions are among bots and top repositories.

    Repositories with equal mention counts are interchangeable, so only a histogram of the counts
    is sorted. It has fewer than sqrt(2 * mentions) rows per keyword.
    """
    histogram = (
        mentions.groupBy("keyword", "repo_name")
        .agg(
            count("*").alias("each"),
            count_if(col("actor_login").endswith(BOT_SUFFIX)).alias("by_robots"),
        )
        .groupBy("keyword", "each")
        .agg(count("*").alias("repos"), F.sum("by_robots").alias("by_robots"))
    )
    per_repo = col("each")
    repos = col("repos")
    total = col("total")
    window = Window.partitionBy("keyword")
    preceding_sum = (
        F.sum(per_repo * repos).over(window.orderBy(per_repo.desc())) - per_repo * repos
    )
    repos_needed = ceil((total - 2 * col("held_by_busier")) / (2 * per_repo))
    return (
        histogram.withColumns(
            {
                "total": F.sum(per_repo * repos).over(window),
                "held_by_busier": preceding_sum,
            }
        )
        .groupBy("keyword")
        .agg(
            F.max(total).alias("mentions"),
            F.sum("by_robots").alias("bot_mentions"),
            F.max(per_repo / total).alias("top_repo_share"),
            F.sum(repos * (per_repo / total) ** 2).alias("concentration"),
            F.sum(when(repos_needed > 0, least(repos_needed, repos))).alias(
                "repos_for_half"
            ),
        )
    )
