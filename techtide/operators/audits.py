"""Ingestion audits for the event collector and the message topic."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    create_map,
    every,
    explode,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    shiftright,
    struct,
    when,
)

from techtide.functions.columns import prevent_inlining, empty_if_null, zero_if_null
from techtide.functions.times import shift_time, utc_day
from techtide.operators.ingest import (
    FIRST_ERROR_STATUS,
    filter_accepted_events,
    has_id,
    has_type,
    parse_page_body,
)
from techtide.operators.joins import skew_aware_join

# Sort offsets in blocks of 2 ** 16 to spread a large topic partition across many tasks.
_BLOCK_BITS = 16


def audit_pages(pages: DataFrame) -> DataFrame:
    """Return each page's poll outcome and its counts of listed, accepted and first-seen events."""
    outcome = (
        when(isnull("http_status"), "no_response")
        .when(col("http_status") >= FIRST_ERROR_STATUS, "http_error")
        .when(isnull("events"), "unreadable")
        .otherwise("ok")
    )
    events = pages.withColumn("events", prevent_inlining(parse_page_body())).select(
        "page_id",
        "fetched_at",
        outcome.alias("outcome"),
        zero_if_null(array_size("events")).cast("long").alias("listed"),
        inline_outer("events"),
    )
    events = events.withColumn("admitted_id", when(has_id() & has_type(), col("id")))

    # Aggregate by page and by id in one pass, then attribute each id to its first page.
    page_cols = ["page_id", "outcome", "listed"]
    stats = events.groupingSets(
        [page_cols, ["admitted_id"]], *page_cols, "admitted_id"
    ).agg(
        count("admitted_id").alias("copies"),
        F.min(struct("fetched_at", "page_id")).alias("first"),
    )
    return stats.groupBy(col("first.page_id").alias("page_id")).agg(
        F.max("outcome").alias("outcome"),
        F.max("listed").alias("listed"),
        F.sum(when(isnotnull("outcome"), col("copies"))).alias("admitted"),
        count("admitted_id").alias("published"),
    )


def feed_health(pages: DataFrame) -> DataFrame:
    """Return daily poll and failure counts, minimum remaining rate limit, and page overlap.

    ``polls_without_overlap`` counts pages that list event ids (of any event type), none of which
    appear on an earlier page. Events may have been missed between such a page and the previous one,
    so a high count means polling should be more frequent.
    """
    events = pages.select(
        "page_id", "fetched_at", explode(parse_page_body()["id"]).alias("id")
    )
    events = events.where(has_id()).distinct()
    page_key = struct("fetched_at", "page_id")
    first_seen = events.groupBy("id").agg(F.min(page_key).alias("first"))
    all_new_flags = (
        skew_aware_join(events, first_seen, "id")
        .groupBy("page_id")
        .agg(every(col("first") == page_key).alias("all_new"))
    )
    return (
        pages.join(audit_pages(pages), "page_id")
        .join(all_new_flags, "page_id", "left")
        .groupBy(utc_day("fetched_at").alias("poll_day"))
        .agg(
            count("*").alias("polls"),
            count_if(col("outcome") != "ok").alias("failed_polls"),
            count_if("all_new").alias("polls_without_overlap"),
            F.sum("published").alias("published"),
            F.min("rate_remaining").alias("lowest_allowance"),
        )
    )


def compare_dedup_ttls(polled: DataFrame, ttls: Sequence[timedelta]) -> DataFrame:
    """Return the maximum number of duplicates the collector could miss for each deduplication TTL.

    A duplicate is ``at_risk`` if it was polled at least one TTL after its id was first seen.
    """
    counts = filter_accepted_events(polled).groupBy("id", "polled_at").count()
    first_seen = counts.groupBy("id").agg(F.min("polled_at").alias("first_seen"))
    is_first = col("polled_at") == col("first_seen")

    def build_ttl_stats(ttl: timedelta) -> Column:
        is_expired = col("polled_at") >= shift_time("first_seen", ttl)
        return struct(
            lit(int(ttl.total_seconds())).alias("memory_seconds"),
            (zero_if_null(F.sum("count")) - count_if(is_first)).alias("repeats"),
            zero_if_null(F.sum(when(is_expired, col("count")))).alias("at_risk"),
        )

    ttl_stats = array(*map(build_ttl_stats, ttls)).alias("outcomes")
    return (
        skew_aware_join(counts, first_seen, "id")
        .agg(ttl_stats)
        .select(inline("outcomes"))
    )


def audit_admission(polled: DataFrame) -> DataFrame:
    """Count published, duplicate and rejected events by poll day and event type.

    Every accepted occurrence is initially counted as a duplicate. A correction then reclassifies
    the first occurrence of each id as published, so no single task needs all rows for an id.
    """
    dims = [
        utc_day("polled_at").alias("poll_day"),
        empty_if_null("type").alias("event_type"),
    ]
    outcome = (
        when(~has_id(), "no_id").when(~has_type(), "other_type").otherwise("repeat")
    )
    occurrences = polled.select(*dims, outcome.alias("outcome"), lit(1).alias("change"))
    deltas = create_map(lit("repeat"), lit(-1), lit("published"), lit(1))
    corrections = (
        filter_accepted_events(polled)
        .groupBy("id")
        .agg(min_by(struct(*dims), struct("polled_at", "receipt_id")).alias("first"))
        .select("first.*", explode(deltas).alias("outcome", "change"))
    )
    return (
        occurrences.unionByName(corrections)
        .groupBy("poll_day", "event_type", "outcome")
        .agg(F.sum("change").alias("sightings"))
        .where(col("sightings") > 0)
    )


def _merge_offset_ranges(ranges: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge each group's offset ranges into one, counting the gaps within and between them."""
    prev_offset = lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    return (
        ranges.withColumn(
            "missing", zero_if_null(col("first_offset") - prev_offset - 1)
        )
        .groupBy(*keys)
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gaps") + count_if(col("missing") > 0)).alias("gaps"),
            F.max(greatest("largest_gap", "missing")).alias("largest_gap"),
        )
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report missing offsets and the maximum message count per key for each topic partition."""
    ranges = messages.select(
        "msg_partition",
        shiftright("msg_offset", _BLOCK_BITS).alias("block"),
        lit(1).alias("messages"),
        col("msg_offset").alias("first_offset"),
        col("msg_offset").alias("last_offset"),
        lit(0).alias("gaps"),
        lit(0).alias("largest_gap"),
    )
    partitions = _merge_offset_ranges(
        _merge_offset_ranges(ranges, "msg_partition", "block"), "msg_partition"
    )
    top_key_counts = (
        messages.where(isnotnull("msg_key"))
        .groupBy("msg_partition", "msg_key")
        .count()
        .groupBy("msg_partition")
        .agg(F.max("count").alias("top_key_messages"))
    )
    expected_count = col("last_offset") - col("first_offset") + 1
    return partitions.join(top_key_counts, "msg_partition", "left").select(
        "msg_partition",
        "messages",
        "first_offset",
        "last_offset",
        "gaps",
        (expected_count - col("messages")).alias("lost_offsets"),
        "largest_gap",
        zero_if_null("top_key_messages").alias("top_key_messages"),
    )
