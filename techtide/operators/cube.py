"""Mention counts for every combination of the day, event type and keyword dimensions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lag, posexplode, when

from techtide.functions.columns import empty_if_null
from techtide.functions.times import utc_day

ANY = "*"

# The bit set in the ``rolled_up`` grouping id when a dimension is aggregated away.
_GROUPING_FLAGS = {"event_day": 4, "event_type": 2, "keyword": 1}

# Every grouping set is a prefix of one of these sort orders.
_SORT_ORDERS = [
    ("event_day", "event_type", "keyword"),
    ("event_type", "keyword"),
    ("keyword", "event_day"),
]


def _first_in_group() -> list[Column]:
    """Return one flag per ``rolled_up`` value, marking a member's first cell in each group."""
    first_flags = {}
    for order in _SORT_ORDERS:
        window = Window.partitionBy("member", "is_repo").orderBy(*order)
        grouping_id, is_first = (
            sum(_GROUPING_FLAGS.values()),
            lag(order[0]).over(window).isNull(),
        )
        first_flags.setdefault(grouping_id, is_first)
        for dim in order:
            grouping_id -= _GROUPING_FLAGS[dim]
            is_first |= lag(dim).over(window) != col(dim)
            first_flags[grouping_id] = is_first
    return [first_flags[grouping_id] for grouping_id in sorted(first_flags)]


def mention_cube(mentions: DataFrame) -> DataFrame:
    """Count mentions and exact distinct events and repositories for all eight grouping sets.

    ``cube`` with two distinct counts would shuffle each mention sixteen times. Instead, each member
    (an event or repository) is counted in only one of its finest-grain cells per group. These
    counts are additive, so only the small table of finest-grain cells is expanded eightfold.
    """
    first_flags = {
        f"first_{index}": is_first for index, is_first in enumerate(_first_in_group())
    }
    base_cells = (
        mentions.select(
            utc_day("event_time").alias("event_day"),
            empty_if_null("event_type").alias("event_type"),
            "keyword",
            posexplode(array("event_id", "repo_name")).alias("is_repo", "member"),
        )
        .groupBy("is_repo", "member", *_GROUPING_FLAGS)
        .count()
        .withColumns(first_flags)
        .groupBy("is_repo", *_GROUPING_FLAGS)
        .agg(
            F.sum("count").alias("count"),
            array(*map(count_if, first_flags)).alias("members"),
        )
    )
    dimension_cols = {
        dim: when(col("rolled_up").bitwiseAND(flag) == 0, col(dim)).otherwise(ANY)
        for dim, flag in _GROUPING_FLAGS.items()
    }
    is_repo = col("is_repo") == 1
    return (
        base_cells.select("*", posexplode("members").alias("rolled_up", "distinct"))
        .withColumn("event_day", col("event_day").cast("string"))
        .withColumns(dimension_cols)
        .groupBy("rolled_up", *_GROUPING_FLAGS)
        .agg(
            F.sum(when(is_repo, col("count"))).alias("mentions"),
            F.sum(when(~is_repo, col("distinct"))).alias("events"),
            F.sum(when(is_repo, col("distinct"))).alias("repos"),
        )
    )
