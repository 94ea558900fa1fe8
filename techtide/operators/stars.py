"""Attribution of stars to recent pushes that mention a keyword."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    stack,
    timestamp_micros,
    when,
)

from techtide.functions.times import to_micros, period_number, period_start, shift_time
from techtide.operators.joins import skew_aware_join
from techtide.operators.mentions import has_mention
from techtide.settings import MINUTE, PUSH, SECOND, STAR

LOOKBACK = 10 * MINUTE


def stars_and_pushes(
    tagged_events: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return one row per star, plus counts of ``pushes`` with a mention per repo and timestamp.

    Only star rows have an ``event_id``. ``slot`` indexes time buckets of length ``lookback``.
    """
    is_star = col("event_type") == STAR
    return (
        tagged_events.where(is_star | ((col("event_type") == PUSH) & has_mention()))
        .groupBy(
            "repo_name", "event_time", when(is_star, col("event_id")).alias("event_id")
        )
        .agg(count_if(~is_star).alias("pushes"))
        .withColumn("slot", period_number("event_time", lookback))
    )


def _push_count_deltas(activity: DataFrame, lookback: timedelta) -> DataFrame:
    """Return timestamped deltas to the count of recent ``pushes``, plus a marker row per star.

    Each slot can be summed independently: a push is added to its own slot, carried over to the
    next slot, and subtracted there when it expires.
    """
    slot = col("slot")
    time = col("event_time")
    pushes = col("pushes")
    next_slot_start = timestamp_micros((slot + 1) * to_micros(lookback))
    expires_at = shift_time(time, lookback + timedelta.resolution)
    arrival = (slot, time, pushes)
    carryover = (slot + 1, next_slot_start, pushes)
    expiry = (slot + 1, expires_at, -pushes)
    return activity.select(
        "repo_name",
        when(pushes > 0, time).alias("last_push_time"),
        when(pushes == 0, slot).alias("star_slot"),
        stack(lit(3), *arrival, *carryover, *expiry).alias(
            "slot", "event_time", "pushes"
        ),
    ).where((pushes != 0) | (slot == col("star_slot")))


def _count_recent_pushes(deltas: DataFrame) -> DataFrame:
    """Return the running totals of the deltas at each star timestamp.

    Totals are computed in two stages: across the seconds of a slot, then within each second. This
    bounds the size of every window sort, even for a hot repository.
    """
    slot_keys = ["repo_name", "slot"]
    second = period_start("event_time", SECOND)
    totals = {"pushes": F.sum("pushes"), "last_push_time": F.max("last_push_time")}
    aggregates = [total.alias(name) for name, total in totals.items()]
    has_star = (count("star_slot") > 0).alias("has_star")

    slot_window = Window.partitionBy(*slot_keys).orderBy("event_time")
    preceding_window = slot_window.rowsBetween(Window.unboundedPreceding, -1)
    opening_totals = (
        deltas.groupBy(*slot_keys, second.alias("event_time"))
        .agg(*aggregates)
        .withColumns(
            {name: total.over(preceding_window) for name, total in totals.items()}
        )
    )
    per_second_window = Window.partitionBy(*slot_keys, second).orderBy("event_time")
    return (
        deltas.groupBy(*slot_keys, "event_time")
        .agg(*aggregates, has_star)
        .unionByName(opening_totals.where(col("pushes") > 0), allowMissingColumns=True)
        .withColumns(
            {name: total.over(per_second_window) for name, total in totals.items()}
        )
        .where("has_star")
    )


def attribute_stars_to_pushes(
    activity: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Count the pushes to each star's repository within the preceding ``lookback``.

    Stars with no such pushes are dropped. Uses a running sum of push arrivals and expirations,
    since an interval join would pair every star of a hot repository with every recent push.
    """
    join_keys = ["repo_name", "slot", "event_time"]
    counts = _count_recent_pushes(_push_count_deltas(activity, lookback)).where(
        col("pushes") > 0
    )
    stars = (
        activity.where(isnotnull("event_id")).select("event_id", *join_keys).distinct()
    )
    return skew_aware_join(stars, counts, join_keys).select(
        "event_id",
        "repo_name",
        col("event_time").alias("star_time"),
        "pushes",
        "last_push_time",
    )
