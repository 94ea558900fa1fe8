"""Backfill mention history from archived feed events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from techtide.functions.columns import prevent_inlining
from techtide.functions.times import parse_time, utc_day
from techtide.operators.ingest import ARRIVAL_ORDER, filter_accepted_events, normalize
from techtide.operators.joins import skew_aware_join
from techtide.operators.mentions import (
    explode_mentions,
    has_mention,
    with_event_keywords,
)
from techtide.operators.ordering import first_per_key
from techtide.sources.folders import Folder
from techtide.sources.partitions import StagedPartitions
from techtide.sources.scratch import materialize, temporary_folder

_SCHEMA = (
    "event_id STRING, matched_keyword STRING, event_time TIMESTAMP, repo_name STRING, "
    "event_day DATE"
)
_COLUMNS = ["event_id", "matched_keyword", "event_day", "event_time", "repo_name"]


def _date_pushdown_filter(start_date: date, end_date: date) -> Column:
    """Build a coarse predicate on the raw ``created_at`` string to enable file skipping.

    Every event in the date range passes: a UTC offset shifts a timestamp by less than a day, and
    strings with leading whitespace sort before any digit.
    """
    created_at = col("created_at")
    earliest = date.fromordinal(max(start_date.toordinal() - 1, 1)).isoformat()
    latest = date.fromordinal(
        min(end_date.toordinal() + 1, date.max.toordinal())
    ).isoformat()
    return created_at.between(earliest, f"{latest}~") | (
        created_at < date.min.isoformat()
    )


def find_archived_mentions(
    raw_events: DataFrame,
    keywords: Sequence[str],
    start_date: date,
    end_date: date,
    temp_dir: str,
) -> DataFrame:
    """Find mentions in a date range, using the first accepted record for each archived event id.

    Only records in the range are searched. The matching ids are then checked against a narrow
    projection of the full archive to confirm that each record is the first occurrence. The result
    depends on a table materialized in ``temp_dir``.
    """
    in_range = (
        normalize(
            filter_accepted_events(
                raw_events.where(_date_pushdown_filter(start_date, end_date))
            )
        )
        .withColumn("event_time", parse_time("created_at"))
        .withColumn("event_day", prevent_inlining(utc_day("event_time")))
        .where(col("event_day").between(start_date.isoformat(), end_date.isoformat()))
    )
    matched = with_event_keywords(in_range, keywords).where(has_mention())
    candidates = materialize(
        matched.drop("text_content", "actor_login", "created_at"), temp_dir
    )
    occurrences = normalize(filter_accepted_events(raw_events)).select(
        "event_id", *ARRIVAL_ORDER
    )
    first_occurrences = (
        skew_aware_join(
            occurrences, candidates.select("event_id").distinct(), "event_id", "semi"
        )
        .groupBy("event_id")
        .agg(F.min(struct(*ARRIVAL_ORDER)).alias("first"))
    )
    deduplicated = (
        first_per_key(candidates, ["event_id"], ARRIVAL_ORDER)
        .join(first_occurrences, "event_id")
        .where(struct(*ARRIVAL_ORDER) <= col("first"))
    )
    mentions = explode_mentions(deduplicated)
    return mentions.withColumnRenamed("keyword", "matched_keyword").select(_COLUMNS)


def backfill_mentions(
    raw_events: DataFrame,
    keywords: Sequence[str],
    table_path: str,
    start_date: date = date.min,
    end_date: date = date.max,
) -> None:
    """Overwrite an inclusive date range in a plain Parquet table partitioned by ``event_day``.

    All new partitions are staged before any is published. Partitions that no longer have mentions
    are removed, and those outside the range are untouched. Replaced partitions are retained under
    ``_replaced``.
    """
    spark = raw_events.sparkSession
    with temporary_folder(spark, "backfill") as temp_dir:
        mentions = find_archived_mentions(
            raw_events, keywords, start_date, end_date, temp_dir
        )
        staged = StagedPartitions(
            mentions.hint("rebalance", "event_day"), table_path, "event_day"
        )
    first, last = (f"event_day={day.isoformat()}" for day in (start_date, end_date))
    staged.publish(
        name for name in Folder(spark, table_path).names() if first <= name <= last
    )


def read_mention_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the mention table. Filtering on ``event_day`` enables partition pruning."""
    return spark.read.schema(_SCHEMA).parquet(table_path).select(_COLUMNS)
