"""Mention counts over event-time windows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    repeat,
    sort_array,
    struct,
    transform,
    window,
)

from techtide.functions.times import (
    to_interval_string,
    to_micros,
    period_start,
    shift_time,
)
from techtide.settings import LATENESS, WINDOW

WINDOW_BOUNDS = ("window_start", "window_end")
BY_KEYWORD = ("matched_keyword",)
BY_KEYWORD_AND_REPO = ("matched_keyword", "repo_name")

# Spark's initial watermark is the Unix epoch, so it drops rows from before 1970. Event times are
# shifted forward by at least this offset before windowing, which puts even year 0 after the epoch.
_CLOCK_OFFSET = 2000 * timedelta(days=365)


@dataclass(frozen=True)
class Windowing:
    """Configuration for sliding windows, or tumbling windows if ``slide`` is None.

    ``lateness`` is the watermark delay. Once the watermark passes a window's end, a stream evicts
    that window's state and drops its late mentions. If it is None, nothing is dropped.
    """

    length: timedelta = WINDOW
    slide: timedelta | None = None
    lateness: timedelta | None = LATENESS

    def __post_init__(self) -> None:
        if not timedelta(0) < self.step <= self.length:
            raise ValueError(
                "The slide must be positive and no longer than the window."
            )

    def __str__(self) -> str:
        return f"windows of {self.length} every {self.step}, lateness {self.lateness}"

    @property
    def step(self) -> timedelta:
        """The interval between the starts of consecutive windows."""
        return self.length if self.slide is None else self.slide

    def windows_of(self, time_column: str) -> Column:
        """Return the ``window`` column, with one row per window containing ``time_column``."""
        return window(
            time_column, to_interval_string(self.length), to_interval_string(self.step)
        )

    def assign(self, mentions: DataFrame) -> DataFrame:
        """Add the ``window`` column and apply the watermark, which only mentions advance."""
        shifted = mentions.withColumn("clock", shift_time("event_time", self._lead))
        if self.lateness is not None:
            shifted = shifted.withWatermark("clock", to_interval_string(self.lateness))
        return shifted.select(*mentions.columns, self.windows_of("clock"))

    def bounds(self) -> list[Column]:
        """Return the start and end of an assigned ``window`` with the clock offset removed."""
        start, end = (
            shift_time(bound, -self._lead) for bound in ("window.start", "window.end")
        )
        return [start.alias("window_start"), end.alias("window_end")]

    @property
    def _lead(self) -> timedelta:
        return -(-_CLOCK_OFFSET // self.step) * self.step


MINUTE_WINDOWS = Windowing()


def counts_schema(keys: Sequence[str]) -> str:
    """Return the DDL schema of stored counts per window and ``keys``."""
    columns = ", ".join(f"{key} STRING" for key in keys)
    return (
        f"window_start TIMESTAMP, window_end TIMESTAMP, {columns}, event_count BIGINT"
    )


def count_windows(
    mentions: DataFrame, keys: Sequence[str], windowing: Windowing = MINUTE_WINDOWS
) -> DataFrame:
    """Count mentions per window and ``keys`` in a batch or streaming DataFrame.

    ``event_count`` counts all mentions in the window and ``last_time`` is their latest event time.
    ``own_count`` excludes mentions that also fall in a later window, so it can be summed across
    overlapping windows without double-counting.
    """
    is_last_window = col("event_time") < shift_time(
        windowing.bounds()[0], windowing.step
    )
    return (
        windowing.assign(mentions.withColumnRenamed("keyword", "matched_keyword"))
        .groupBy("window", *keys)
        .agg(
            count("*").alias("event_count"),
            count_if(is_last_window).alias("own_count"),
            F.max("event_time").alias("last_time"),
        )
        .select(*windowing.bounds(), *keys, "event_count", "own_count", "last_time")
    )


def sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum partial counts into one row per window and ``keys``."""
    return counts.groupBy(*WINDOW_BOUNDS, *keys).agg(
        F.sum("event_count").alias("event_count")
    )


def list_repositories(repo_counts: DataFrame) -> DataFrame:
    """Roll up repository counts into a total and a list of ``repos`` per window and keyword.

    The list is sorted ascending and repeats a repository once per mention. Names are shuffled with
    their counts and only expanded in the final string, so a hot repository stays one small row.
    """
    runs = sort_array(collect_list(struct("repo_name", "event_count")))

    def expand_run(run: Column) -> Column:
        name = run["repo_name"]
        repeats = (run["event_count"] - 1).cast("int")
        return concat(name, repeat(concat(lit(","), name), repeats))

    return repo_counts.groupBy(*WINDOW_BOUNDS, "matched_keyword").agg(
        F.sum("event_count").alias("event_count"),
        array_join(transform(runs, expand_run), ",").alias("repos"),
    )


def count_with_repositories(
    mentions: DataFrame, windowing: Windowing = MINUTE_WINDOWS
) -> DataFrame:
    """Count mentions and list their repositories per window and keyword."""
    return list_repositories(count_windows(mentions, BY_KEYWORD_AND_REPO, windowing))


def count_sliding(mentions: DataFrame, windowing: Windowing) -> DataFrame:
    """Count mentions and distinct repositories per window and keyword.

    Mentions are pre-aggregated into panes (the GCD of the window length and slide), so overlapping
    windows replicate partial counts rather than individual mentions.
    """
    pane = timedelta(
        microseconds=gcd(to_micros(windowing.length), to_micros(windowing.step))
    )
    return (
        mentions.groupBy(
            period_start("event_time", pane).alias("pane"), "keyword", "repo_name"
        )
        .count()
        .groupBy(windowing.windows_of("pane"), col("keyword").alias("matched_keyword"))
        .agg(
            F.sum("count").alias("event_count"),
            count_distinct("repo_name").alias("repo_count"),
        )
        .select("window.*", "matched_keyword", "event_count", "repo_count")
        .withColumnsRenamed({"start": "window_start", "end": "window_end"})
    )
