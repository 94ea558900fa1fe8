"""Tests for the query plan properties that jobs need to handle large and skewed data."""

import re

import pytest
from pyspark.sql.functions import col, expr, timestamp_seconds

from techtide.operators.duplicates import deduplicate
from techtide.operators.joins import skew_aware_join, filter_by_batch_keys
from techtide.operators.matching import MAX_UNROLLED_KEYWORDS
from techtide.operators.mentions import find_mentions
from techtide.operators.messages import decode
from techtide.operators.ordering import (
    first_per_key,
    with_global_row_number,
    top_per_group,
    with_previous_row,
)
from techtide.plans.catalog import all_queries
from techtide.schemas import EVENT_FIELDS
from techtide.settings import DEFAULT_KEYWORDS
from techtide.sources.scratch import materialize
from techtide.sources.tables import read_table
from tests.comparison import rows

# The JVM does not JIT-compile methods whose bytecode exceeds this size in bytes.
JIT_METHOD_LIMIT = 8000

SINGLE_PASS_QUERIES = [
    "feed_page_audit",
    "dedup_event_records",
    "keyword_mentions",
    "window_keyword_counts",
    "window_repository_counts",
    "sliding_window_counts",
    "batch_metrics",
    "update_changelog",
    "top_technologies_filtered",
    "top_repositories",
    "keyword_totals",
    "headline_metrics",
    "mention_cube",
    "weekly_keyword_movers",
    "keyword_bursts",
    "hourly_keyword_series",
    "weekday_hour_profile",
    "keyword_uptake_curve",
    "keyword_retention_cohorts",
    "keyword_transitions",
    "keyword_concentration",
    "keyword_match_audit",
    "mention_source_fields",
    "document_keyword_scan",
    "approx_heavy_repositories",
    "approx_collection_lag",
]


@pytest.fixture
def explain(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    set_conf("spark.sql.debug.maxToStringFields", 1000)

    def get_plan(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_query_scans_once_without_python_udfs(spark, small_dir, explain, name):
    plan = explain(all_queries()[name](spark, small_dir))
    assert plan.count("FileScan") == 1
    assert not re.search(
        "Python|CartesianProduct|NestedLoopJoin|rangepartitioning", plan
    )


def test_ranking_prunes_columns_pushes_filters_and_normalizes_once(
    spark, small_dir, explain
):
    plan = explain(all_queries()["top_repositories"](spark, small_dir))
    assert (
        "struct<event_id:string,repo_name:string,created_at:string,text_content:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(event_id), IsNotNull(repo_name)]" in plan
    assert "TakeOrderedAndProject" in plan
    assert plan.count("regexp_replace(lower(text_content") == 1


def test_downstream_filters_do_not_repeat_json_parsing(spark, small_dir, explain):
    events = decode(read_table(spark, small_dir, "topic_messages"))
    mentions = find_mentions(events, DEFAULT_KEYWORDS)
    assert (
        explain(mentions).count("from_json") == explain(events).count("from_json") == 2
    )


def test_largest_unrolled_matcher_stays_under_jit_limit(
    spark, small_dir, explain, set_conf
):
    set_conf("spark.sql.adaptive.enabled", False)
    phrases = [f"some phrase{i}" for i in range(MAX_UNROLLED_KEYWORDS)]
    mentions = find_mentions(read_table(spark, small_dir, "event_records"), phrases)
    generated_code = explain(mentions.groupBy("keyword").count(), "codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", generated_code)
    assert 0 < max(map(int, method_sizes)) < JIT_METHOD_LIMIT


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    return spark.range(90_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )


def test_rank_limits_apply_before_shuffle(skewed, explain):
    first_df = first_per_key(skewed, ["key"], ["id"])
    top_df = top_per_group(skewed, ["key"], ["id"], 3)
    for df in (first_df, top_df):
        assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", explain(df))


def test_dedup_shuffles_and_sorts_once_at_low_duplicate_rate(spark, small_dir, explain):
    plan = explain(all_queries()["dedup_event_records"](spark, small_dir))
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def make_distinct_events(df, event_id_expr: str):
    """Build events with unique text by setting every field except ``event_id`` to the row's ``id``."""
    payload_columns = (
        col("id").cast("string").alias(name) for name in EVENT_FIELDS[1:]
    )
    return df.select(
        expr(event_id_expr).cast("string").alias("event_id"), *payload_columns
    )


def test_dedup_excludes_hot_event_id_from_repartition(skewed, explain):
    deduplicated_df = deduplicate(make_distinct_events(skewed, "key"))
    assert re.search(
        r"REPARTITION_BY_COL.*\n.*Project.*\n.*Filter.*NOT .* = 0\)",
        explain(deduplicated_df),
    )
    counts = deduplicated_df.groupBy("copies", "text_versions").count()
    assert rows(counts) == [(1, 1, 60_000), (30_000, 30_000, 1)]


def test_dedup_aggregates_before_each_shuffle_at_high_duplicate_rate(skewed, explain):
    plan = explain(deduplicate(make_distinct_events(skewed, "id DIV 3")))
    assert re.findall(r"Exchange .*\n\W*(\w+)", plan) == ["SortAggregate"] * 2


@pytest.fixture
def small_skew_limits(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1kb")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1kb")
    set_conf("spark.sql.shuffle.partitions", 64)


def test_skew_join_splits_hot_key_across_tasks(skewed, explain, small_skew_limits):
    joined = skew_aware_join(skewed, skewed.groupBy("key").count(), "key")
    assert joined.toArrow().num_rows == 90_000
    assert "skew=true" in explain(joined)


def test_skew_join_splits_hot_key_when_followed_by_group_by(
    skewed, explain, small_skew_limits
):
    joined = skew_aware_join(skewed, skewed.groupBy("key").count(), "key")
    totals = joined.groupBy("key").sum("id", "count")
    assert totals.toArrow().num_rows == 60_001
    assert "skew=true" in explain(totals)


def test_global_row_numbers_are_consecutive_across_partitions(skewed, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_rows = rows(
        with_global_row_number(skewed, ["key", "id"]).select("key", "id", "place")
    )
    assert [row_number for _, _, row_number in numbered_rows] == list(
        range(90_000, 0, -1)
    )


def test_previous_row_lookup_spans_blocks_and_gaps(spark):
    ids = [-70_000, -1, 0, 65_535, 65_536, 65_537, 2**40]
    df = spark.createDataFrame([(row_id,) for row_id in ids], "id BIGINT")
    actual = rows(with_previous_row(df, "id").selectExpr("id", "previous.id AS before"))
    assert actual == list(zip(ids, [None, *ids[:-1]], strict=True))


def test_batch_key_filter_selects_only_affected_windows(spark, explain):
    stored_df = materialize(
        spark.range(100).withColumn("window_start", timestamp_seconds("id"))
    )
    for batch_predicate, expected in [("id < 0", []), ("id IN (2, 92)", [(2,), (92,)])]:
        affected_df = filter_by_batch_keys(
            stored_df, materialize(stored_df.where(batch_predicate)), ["window_start"]
        )
        assert rows(affected_df.select("id")) == expected
    assert re.search("BroadcastHashJoin.*LeftSemi", explain(affected_df))
    assert "GreaterThanOrEqual(window_start" in explain(affected_df)
