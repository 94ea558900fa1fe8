"""Co-occurrence of technology keywords within events and repositories."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    explode,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from techtide.sources.scratch import materialize


def cooccurrence(events: DataFrame) -> DataFrame:
    """For each keyword pair, count the events that mention both and compute the ``lift``.

    Events are pre-aggregated by keyword set, so only the distinct sets are exploded.
    """
    set_counts = materialize(events.groupBy("keywords").count())
    keyword_a = col("keyword_a")
    keyword_b = col("keyword_b")
    pairs = (
        set_counts.withColumn("keyword_a", explode("keywords"))
        .withColumn(
            "keyword_b", explode(F.filter("keywords", lambda x: x >= keyword_a))
        )
        .groupBy(keyword_a, keyword_b)
        .agg(F.sum("count").alias("together"))
    )
    # A keyword's self-pair holds the total number of events that mention it.
    keyword_count = F.max(when(keyword_a == keyword_b, col("together")))
    total_events = set_counts.agg(F.sum("count")).scalar()
    lift = col("together") / col("events_a") * total_events / col("events_b")
    return (
        pairs.withColumn("events_a", keyword_count.over(Window.partitionBy(keyword_a)))
        .withColumn("events_b", keyword_count.over(Window.partitionBy(keyword_b)))
        .where(keyword_a < keyword_b)
        .withColumn("lift", lift)
    )


def frequent_keyword_sets(
    mentions: DataFrame, min_repos: int = 5, min_support: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Mine frequent keyword itemsets of any size, treating each repository as a transaction."""
    repos = materialize(
        mentions.groupBy("repo_name").agg(collect_set("keyword").alias("items"))
    )
    total_repos = repos.count()
    min_count = max(min_repos, ceil(min_support * total_repos))
    # FPGrowth uses ceil(support * total_repos); subtract 0.5 so rounding error cannot raise it.
    support = min((min_count - 0.5) / max(total_repos, 1), 1.0)
    itemsets = FPGrowth(minSupport=support).fit(repos).freqItemsets
    return itemsets.where(col("freq") >= min_count).select(
        array_join(sort_array("items"), ",").alias("keywords"),
        size("items").alias("set_size"),
        col("freq").alias("repos"),
        try_divide("freq", lit(total_repos)).alias("support"),
    )
