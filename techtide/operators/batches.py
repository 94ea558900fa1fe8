"""Replay stored mentions as micro-batches to measure what each batch adds, emits and drops.

Each mention is assigned to the trigger interval in which it was collected. All operators work on
counts per batch, window and keyword, so the row count does not depend on batch volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    greatest,
    inline,
    isnotnull,
    lit,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
)

from techtide.functions.columns import prevent_inlining, zero_if_null
from techtide.functions.times import parse_time, period_number, shift_time
from techtide.operators.joins import skew_aware_join
from techtide.operators.scores import compute_scores
from techtide.operators.windows import (
    BY_KEYWORD_AND_REPO,
    MINUTE_WINDOWS,
    Windowing,
    count_windows,
)
from techtide.settings import LATENESS, TRIGGER
from techtide.sources.scratch import materialize

# Running maxima are computed within blocks of 2 ** 12 batches, then across blocks.
_BLOCK_BITS = 12


def with_batch_id(df: DataFrame, trigger: timedelta = TRIGGER) -> DataFrame:
    """Add a ``batch_id`` column, dropping rows without a valid collection time."""
    return (
        df.withColumn("_collected", prevent_inlining(parse_time("collected_at")))
        .where(isnotnull("_collected"))
        .withColumn("batch_id", period_number("_collected", trigger))
        .drop("_collected")
    )


def _batch_counts(mentions: DataFrame, windowing: Windowing) -> DataFrame:
    return count_windows(mentions, ["batch_id", "matched_keyword"], windowing)


def metrics_per_batch(mentions: DataFrame) -> DataFrame:
    """Count the mentions in each batch by keyword, by repository and in total."""
    counts = compute_scores(
        mentions, ("keyword", "repository", "total"), within=["batch_id"]
    )
    return counts.withColumnsRenamed({"metric": "kind", "score": "mentions"})


def running_counts(
    mentions: DataFrame, windowing: Windowing = MINUTE_WINDOWS
) -> DataFrame:
    """Return the window count changelog: each batch's increment (``added``) and running totals."""
    cumulative = Window.partitionBy("window_start", "matched_keyword").orderBy(
        "batch_id"
    )
    return _batch_counts(mentions, windowing).withColumns(
        {
            "added": col("event_count"),
            "event_count": F.sum("event_count").over(cumulative),
            "own_count": F.sum("own_count").over(cumulative),
            "last_time": F.max("last_time").over(cumulative),
        }
    )


def measure_overcount(changelog: DataFrame) -> DataFrame:
    """Compare each keyword's exact total with the sum of all its running counts."""
    return (
        changelog.groupBy(col("matched_keyword").alias("keyword"))
        .agg(
            F.sum("added").alias("exact_total"),
            F.sum("event_count").alias("additive_total"),
        )
        .withColumn("inflation", col("additive_total") / col("exact_total"))
    )


def additive_scores(
    mentions: DataFrame, windowing: Windowing = MINUTE_WINDOWS
) -> DataFrame:
    """Reproduce the scores of a sink that sums running counts, for comparison with legacy metrics.

    In each of a mention's windows, such a sink counts it once for every batch, from its own
    onwards, that updates the window's count for its keyword.
    """
    counts = materialize(
        count_windows(mentions, ["batch_id", *BY_KEYWORD_AND_REPO], windowing)
    )
    join_keys = ["window_start", "matched_keyword", "batch_id"]
    newest_first = Window.partitionBy("window_start", "matched_keyword").orderBy(
        desc("batch_id")
    )
    updates = counts.select(join_keys).distinct()
    weights = updates.withColumn("times", row_number().over(newest_first))
    return compute_scores(
        skew_aware_join(counts, weights, join_keys).withColumnRenamed(
            "matched_keyword", "keyword"
        ),
        weight=col("event_count") * col("times"),
    )


def _max_preceding_time(order_col: str, *partition_cols: str) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    return F.max("last_time").over(window.rowsBetween(Window.unboundedPreceding, -1))


def _with_event_time_progress(mentions: DataFrame, windowing: Windowing) -> DataFrame:
    """Return batch counts with ``progress``, the maximum event time across all earlier batches."""
    counts = materialize(_batch_counts(mentions, windowing))
    batches = (
        counts.groupBy("batch_id")
        .agg(F.max("last_time").alias("last_time"))
        .withColumn("block", shiftright("batch_id", _BLOCK_BITS))
    )
    blocks = (
        batches.groupBy("block")
        .agg(F.max("last_time").alias("last_time"))
        .select("block", _max_preceding_time("block").alias("before_block"))
    )
    max_event_time = greatest("before_block", _max_preceding_time("batch_id", "block"))
    progress = batches.join(blocks, "block").select(
        "batch_id", max_event_time.alias("progress")
    )
    return skew_aware_join(counts, progress, "batch_id")


def _count_late_mentions(lateness: timedelta) -> Column:
    is_late = col("window_end") <= shift_time("progress", -lateness)
    return zero_if_null(F.sum(when(is_late, col("event_count"))))


def audit_lateness(
    mentions: DataFrame,
    lateness: timedelta = LATENESS,
    windowing: Windowing = MINUTE_WINDOWS,
) -> DataFrame:
    """Count the mentions accepted and dropped under a watermark delay, by window and keyword."""
    return (
        _with_event_time_progress(mentions, windowing)
        .groupBy("window_start", "matched_keyword")
        .agg(
            (F.sum("event_count") - _count_late_mentions(lateness)).alias("accepted"),
            _count_late_mentions(lateness).alias("dropped"),
        )
    )


def compare_lateness_limits(
    mentions: DataFrame,
    limits: Sequence[timedelta],
    windowing: Windowing = MINUTE_WINDOWS,
) -> DataFrame:
    """Return the number and share of mentions that each lateness limit would drop."""
    limit_stats = [
        struct(
            lit(int(limit.total_seconds())).alias("limit_seconds"),
            zero_if_null(F.sum("event_count")).alias("mentions"),
            _count_late_mentions(limit).alias("dropped"),
        )
        for limit in limits
    ]
    return (
        _with_event_time_progress(mentions, windowing)
        .agg(array(*limit_stats).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("dropped_share", try_divide("dropped", "mentions"))
    )
