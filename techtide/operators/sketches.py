"""Approximate aggregations using fixed-size data sketches."""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    date_add,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from techtide.functions.columns import prevent_inlining, null_if_empty
from techtide.functions.times import elapsed, parse_time, utc_day
from techtide.operators.mentions import explode_vocabulary
from techtide.settings import LATENESS, SECOND
from techtide.sources.scratch import materialize

# 2 ** 14 entries per distinct-count sketch give a standard error of about 0.8%.
_LOG2_SKETCH_SIZE = 14

# A frequent-items sketch with k counters has a maximum error of 3.5 / k of all mentions.
_TRACKED_REPOSITORIES = 10_000

# A key is hot if it has at least 1 / _MAX_HOT_KEYS of all rows, which caps the number of hot keys.
# The minimum row count avoids flagging insignificant keys in small tables.
_MAX_HOT_KEYS = 1000
_MIN_HOT_ROWS = 100

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_TASKS_PER_GROUP = 1000


def _task_group() -> Column:
    """Return a key for pre-merging per-task sketches, which reduces load on the final task."""
    return floor(spark_partition_id() / _TASKS_PER_GROUP).alias("task_group")


def daily_summaries(mentions: DataFrame) -> DataFrame:
    """Count mentions and build HyperLogLog sketches of repos and accounts per keyword and day."""
    return (
        mentions.groupBy(
            "keyword", utc_day("event_time").alias("event_day"), _task_group()
        )
        .agg(
            F.count("*").alias("mentions"),
            hll_sketch_agg(null_if_empty("repo_name"), _LOG2_SKETCH_SIZE).alias(
                "repos"
            ),
            hll_sketch_agg(null_if_empty("actor_login"), _LOG2_SKETCH_SIZE).alias(
                "accounts"
            ),
        )
        .groupBy("keyword", "event_day")
        .agg(
            F.sum("mentions").alias("mentions"),
            hll_union_agg("repos").alias("repos"),
            hll_union_agg("accounts").alias("accounts"),
        )
    )


def rolling_reach(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Estimate reach over a trailing window of ``days`` for each summarized keyword and day."""
    return (
        summaries.withColumn("age", explode(lit(list(range(days)))))
        .groupBy("keyword", date_add("event_day", "age").alias("event_day"))
        .agg(
            F.sum("mentions").alias("mentions"),
            hll_sketch_estimate(hll_union_agg("repos")).alias("repos"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("accounts"),
            F.min("age").alias("days_since_mention"),
        )
        .where(col("days_since_mention") == 0)
        .drop("days_since_mention")
    )


def find_heavy_hitters(mentions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the repositories with at least ``min_share`` of all mentions.

    The sketch never underestimates a tracked repository, so there are no false negatives.
    """
    max_tracked = lit(_TRACKED_REPOSITORIES)
    k = lit(ceil(2 / min_share))
    sketch = call_function("approx_top_k_accumulate", "repo_name", max_tracked)
    merged = call_function("approx_top_k_combine", "sketch", max_tracked)
    top_k = call_function("approx_top_k_estimate", "sketch", k)
    return (
        mentions.groupBy(_task_group())
        .agg(sketch.alias("sketch"), F.count("*").alias("mentions"))
        .groupBy(
            lit("all").alias("scope")
        )  # Unlike a global aggregate, handles empty input.
        .agg(merged.alias("sketch"), F.sum("mentions").alias("total_mentions"))
        .select(
            inline(top_k).alias("repo_name", "estimated_mentions"), "total_mentions"
        )
        .where(col("estimated_mentions") / col("total_mentions") >= min_share)
    )


class KeyProfile(NamedTuple):
    """A column's hot keys, with approximate row and distinct counts for the remaining keys."""

    hot_keys: list[str]
    other_rows: int
    other_keys: int


def profile_key(df: DataFrame, key: str) -> KeyProfile:
    """Estimate the skew of a non-null string ``key``. Triggers a Spark job over that column."""
    max_tracked = lit(10 * _MAX_HOT_KEYS)
    sketch = call_function("approx_top_k_accumulate", key, max_tracked)
    merged = call_function("approx_top_k_combine", "sketch", max_tracked)
    top_k = call_function("approx_top_k_estimate", merged, lit(_MAX_HOT_KEYS))
    summary = (
        df.groupBy(_task_group())
        .agg(
            sketch.alias("sketch"),
            F.count("*").alias("rows"),
            hll_sketch_agg(key, _LOG2_SKETCH_SIZE).alias("keys"),
        )
        .groupBy(lit("all").alias("scope"))
        .agg(top_k, F.sum("rows"), hll_sketch_estimate(hll_union_agg("keys")))
        .drop("scope")
        .first()
    )
    frequent_items, total_rows, distinct_keys = summary or ([], 0, 0)
    threshold = max(total_rows / _MAX_HOT_KEYS, _MIN_HOT_ROWS)
    hot = {value: count for value, count in frequent_items if count >= threshold}
    return KeyProfile(
        list(hot), total_rows - sum(hot.values()), distinct_keys - len(hot)
    )


def collection_lag(events: DataFrame) -> DataFrame:
    """Compute daily statistics of the lag, in seconds, from event creation to collection."""
    lag = elapsed("created", parse_time("collected_at"), SECOND)
    quantiles = percentile_approx("lag", list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        events.withColumn("created", prevent_inlining(parse_time("created_at")))
        .withColumn("lag", prevent_inlining(lag))
        .where(isnotnull("lag"))
        .groupBy(utc_day("created").alias("event_day"))
        .agg(
            F.count("*").alias("events"),
            count_if(col("lag") > LATENESS / SECOND).alias("over_two_minutes"),
            F.max("lag").alias("max_lag"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def audience_overlap(mentions: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Estimate the union and intersection of accounts per keyword pair using theta sketches.

    Mentions are aggregated to one sketch per keyword before the self-join.
    """
    audiences = materialize(
        mentions.where(col("actor_login") != "")
        .groupBy("keyword", _task_group())
        .agg(theta_sketch_agg("actor_login", _LOG2_SKETCH_SIZE).alias("audience"))
        .groupBy("keyword")
        .agg(theta_union_agg("audience", _LOG2_SKETCH_SIZE).alias("audience"))
    )
    union_size = theta_sketch_estimate(
        theta_union("audience_a", "audience", _LOG2_SKETCH_SIZE)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("audience_a", "audience")
    )
    return (
        audiences.toDF("keyword_a", "audience_a")
        .select("*", explode_vocabulary(keywords))
        .where(col("keyword_a") < col("keyword"))
        .join(audiences, "keyword")
        .withColumn("either_accounts", union_size)
        .withColumn("both_accounts", least(intersection_size, "either_accounts"))
        .withColumnRenamed("keyword", "keyword_b")
        .select("keyword_a", "keyword_b", "either_accounts", "both_accounts")
    )
