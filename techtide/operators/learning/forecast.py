"""Day-ahead forecast of hourly mentions from a daily level and hour-of-day seasonality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, median, pmod

from techtide.functions.columns import zero_if_null
from techtide.operators.trends import HOURS_PER_DAY, filled_hourly_counts, hour_start
from techtide.sources.scratch import materialize

# Prior weight of the global seasonality, expressed in daily mentions of a single keyword.
_GLOBAL_SEASONALITY_WEIGHT = 200

# Counts are right-skewed, so the forecast that minimizes absolute error is about this far below
# the mean. It is floored at a fraction of the mean so that rare keywords are not forecast as zero.
_SKEW_CORRECTION = 1 / 6
_MIN_SHARE = 0.6


def forecast_day(history: DataFrame) -> DataFrame:
    """Compute the next day's ``forecast`` per keyword and ``clock_hour`` from gap-filled counts.

    A keyword's level is the average of its mean and median daily totals. Its seasonality uses the
    median for each hour of the day, which is robust to spikes, and is shrunk toward the global
    seasonality for rare keywords.
    """
    levels = (
        history.groupBy("keyword", "day")
        .agg(F.sum("mentions").alias("mentions"))
        .groupBy("keyword")
        .agg(((avg("mentions") + median("mentions")) / 2).alias("level"))
    )
    hourly_stats = (
        history.groupBy("keyword", pmod("hour", lit(HOURS_PER_DAY)).alias("clock_hour"))
        .agg(F.sum("mentions").alias("mentions"), median("mentions").alias("typical"))
        .withColumn(
            "of_all_keywords", F.sum("mentions").over(Window.partitionBy("clock_hour"))
        )
    )
    keyword_window = Window.partitionBy("keyword")
    global_seasonality = col("of_all_keywords") / F.sum("of_all_keywords").over(
        keyword_window
    )
    seasonality = (col("typical") + _GLOBAL_SEASONALITY_WEIGHT * global_seasonality) / (
        F.sum("typical").over(keyword_window) + _GLOBAL_SEASONALITY_WEIGHT
    )
    mean = col("mean")
    forecast = greatest(mean - _SKEW_CORRECTION, _MIN_SHARE * mean)
    return (
        hourly_stats.join(levels, "keyword")
        .withColumn("mean", col("level") * seasonality)
        .select("keyword", "clock_hour", forecast.alias("forecast"))
    )


def backtest_latest_day(mentions: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return the latest day's ``actual`` hourly mentions and their forecast from earlier days."""
    counts = materialize(filled_hourly_counts(mentions, keywords))
    latest_day = lit(counts.agg(F.max("day")).first()[0])
    forecasts = forecast_day(counts.where(col("day") < latest_day))
    return (
        counts.where(col("day") == latest_day)
        .withColumn("clock_hour", pmod("hour", lit(HOURS_PER_DAY)))
        .join(forecasts, ["keyword", "clock_hour"], "left")
        .select(
            "keyword",
            hour_start(),
            col("mentions").alias("actual"),
            zero_if_null("forecast").alias("forecast"),
        )
    )
