"""Exponentially decayed repository scores: a mention's weight halves every half-life.

Each score is stored as of the repository's own latest mention. Inactive repositories therefore
need no updates, and exponents do not grow with the age of the data.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from techtide.functions.columns import ColumnOrName
from techtide.functions.times import elapsed, period_start
from techtide.settings import DAY

HALF_LIFE = DAY


def _decay_factor(
    start: ColumnOrName, end: ColumnOrName, half_life: timedelta
) -> Column:
    return F.pow(0.5, elapsed(start, end, half_life))


def partial_decayed_scores(
    mentions: DataFrame, half_life: timedelta = HALF_LIFE
) -> DataFrame:
    """Compute a partial score per repository and half-life period, as of its ``last_time``."""
    score_at_period_start = F.sum(_decay_factor("event_time", "period", half_life))
    score = score_at_period_start * _decay_factor(
        "period", F.max("event_time"), half_life
    )
    return (
        mentions.withColumn("period", period_start("event_time", half_life))
        .groupBy("repo_name", "period")
        .agg(
            score.alias("score"),
            count("*").alias("mentions"),
            F.max("event_time").alias("last_time"),
        )
        .drop("period")
    )


def merge_decayed_scores(
    scores: DataFrame, half_life: timedelta = HALF_LIFE
) -> DataFrame:
    """Merge partial scores into one score per repository."""
    return (
        scores.withColumn(
            "latest", F.max("last_time").over(Window.partitionBy("repo_name"))
        )
        .groupBy("repo_name")
        .agg(
            F.sum(col("score") * _decay_factor("last_time", "latest", half_life)).alias(
                "score"
            ),
            F.sum("mentions").alias("mentions"),
            F.max("last_time").alias("last_time"),
        )
    )


def current_scores(scores: DataFrame, half_life: timedelta = HALF_LIFE) -> DataFrame:
    """Return one score per repository, decayed to the latest mention overall for comparability."""
    latest_time = scores.agg(F.max("last_time")).scalar()
    decayed_score = col("score") * _decay_factor("last_time", latest_time, half_life)
    return merge_decayed_scores(scores, half_life).withColumn("score", decayed_score)
