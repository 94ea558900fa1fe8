"""Mention trends over time. Window functions run on one row per keyword and hour or week."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    map_from_entries,
    row_number,
    sequence,
    size,
    struct,
    timestamp_micros,
    try_divide,
    try_element_at,
    unix_date,
    weekday,
)

from techtide.functions.columns import zero_if_null
from techtide.functions.times import (
    to_micros,
    period_number,
    utc_day,
    utc_hour,
    utc_week_start,
)
from techtide.operators.mentions import (
    explode_vocabulary,
    has_mention,
    count_rows_and_mentions,
)
from techtide.operators.rankings import count_mentions
from techtide.settings import HOUR

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7


def hourly_counts(mentions: DataFrame) -> DataFrame:
    """Count mentions per keyword and ``hour`` (hours since the epoch)."""
    with_hour = mentions.withColumn("hour", period_number("event_time", HOUR))
    return count_mentions(with_hour, "keyword", "hour")


def hour_start() -> Column:
    """Convert the epoch ``hour`` to its start timestamp."""
    return timestamp_micros(col("hour") * to_micros(HOUR)).alias("hour_start")


def filled_hourly_counts(mentions: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return zero-filled counts per keyword and ``hour`` for each ``day`` with any mention."""
    daily_counts = (
        hourly_counts(mentions)
        .groupBy(floor(col("hour") / HOURS_PER_DAY).alias("day"), "keyword")
        .agg(
            map_from_entries(collect_list(struct("hour", "mentions"))).alias("by_hour")
        )
        .groupBy("day")
        .agg(
            map_from_entries(collect_list(struct("keyword", "by_hour"))).alias("counts")
        )
    )
    first_hour = col("day") * HOURS_PER_DAY
    return (
        daily_counts.select("day", "counts", explode_vocabulary(keywords))
        .withColumn("by_hour", try_element_at("counts", "keyword"))
        .withColumn(
            "hour", explode(sequence(first_hour, first_hour + HOURS_PER_DAY - 1))
        )
        .withColumn("mentions", zero_if_null(try_element_at("by_hour", "hour")))
        .select("keyword", "day", "hour", "mentions")
    )


def _mentions_between(start_offset: int, end_offset: int) -> Column:
    window = (
        Window.partitionBy("keyword")
        .orderBy("hour")
        .rangeBetween(start_offset, end_offset)
    )
    return zero_if_null(F.sum("mentions").over(window))


def hourly_series(mentions: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return zero-filled hourly counts per keyword with a 24h moving average and running total."""
    return filled_hourly_counts(mentions, keywords).select(
        "keyword",
        hour_start(),
        "mentions",
        (_mentions_between(1 - HOURS_PER_DAY, 0) / HOURS_PER_DAY).alias(
            "moving_average"
        ),
        _mentions_between(Window.unboundedPreceding, 0).alias("running_total"),
    )


def detect_bursts(
    mentions: DataFrame, min_mentions: int = 5, min_ratio: int = 4
) -> DataFrame:
    """Find hours in which a keyword reaches ``min_ratio`` times its prior 24-hour average."""
    projected_daily_mentions = HOURS_PER_DAY * col("mentions")
    return (
        hourly_counts(mentions)
        .withColumn("prior_mentions", _mentions_between(-HOURS_PER_DAY, -1))
        .where(col("mentions") >= min_mentions)
        .where(projected_daily_mentions >= min_ratio * col("prior_mentions"))
        .withColumn("ratio", try_divide(projected_daily_mentions, "prior_mentions"))
        .select(hour_start(), "keyword", "mentions", "prior_mentions", "ratio")
    )


def weekly_growth(tagged_events: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Compute each keyword's weekly mentions, week-over-week ``growth`` and ``rate`` per event."""
    weekly_counts = count_rows_and_mentions(
        tagged_events.withColumn("week_start", utc_week_start("event_time")),
        "week_start",
    )
    previous_week_window = (
        Window.partitionBy("keyword")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    rank_window = Window.partitionBy("week_start").orderBy(
        desc("mentions"), desc("keyword")
    )
    mentions = col("mentions")
    previous = col("previous_mentions")
    return (
        weekly_counts.select("*", explode_vocabulary(keywords))
        .withColumn("mentions", zero_if_null(try_element_at("mentions", "keyword")))
        .withColumn(
            "previous_mentions",
            zero_if_null(F.sum(mentions).over(previous_week_window)),
        )
        .select(
            "week_start",
            "keyword",
            mentions,
            previous,
            try_divide(mentions - previous, previous).alias("growth"),
            (mentions / col("rows")).alias("rate"),
            row_number().over(rank_window).alias("place"),
        )
    )


def weekday_hour_profile(tagged_events: DataFrame) -> DataFrame:
    """Compute event counts and the share with a mention for each of the week's 168 hours."""
    week_day = (weekday(utc_day("event_time")) + 1).alias("week_day")
    counts = tagged_events.groupBy(
        week_day, utc_hour("event_time").alias("hour_utc")
    ).agg(
        count("*").alias("usable_events"),
        count_if(has_mention()).alias("ai_events"),
        F.sum(size("keywords")).alias("mentions"),
    )
    spine = tagged_events.sparkSession.range(
        DAYS_PER_WEEK * HOURS_PER_DAY, numPartitions=1
    ).select(
        (floor(col("id") / HOURS_PER_DAY) + 1).cast("int").alias("week_day"),
        (col("id") % HOURS_PER_DAY).cast("int").alias("hour_utc"),
    )
    return (
        spine.join(counts, ["week_day", "hour_utc"], "left")
        .fillna(0)
        .withColumn("ai_share", try_divide("ai_events", "usable_events"))
    )
