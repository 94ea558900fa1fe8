"""Build dashboard panels from the serving metrics."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    format_string,
    from_json,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from techtide.functions.columns import zero_if_null, format_key_value_pairs
from techtide.functions.times import format_display_time
from techtide.operators.rankings import rank_keywords, rank_repositories
from techtide.settings import (
    KEYWORD_METRIC,
    NO_VALUE,
    RANKING_SIZE,
    REPOSITORY_METRIC,
    TOTAL_METRIC,
)


def _select_metric_scores(scores: DataFrame, metric: str, label_col: str) -> DataFrame:
    return scores.where(col("metric") == metric).select(
        col("member_name").alias(label_col), col("score").alias("mentions")
    )


def keyword_panel(scores: DataFrame, top_n: int = RANKING_SIZE) -> DataFrame:
    """Return the top keywords by mention count."""
    return rank_keywords(
        _select_metric_scores(scores, KEYWORD_METRIC, "keyword"), top_n
    )


def repository_panel(scores: DataFrame, top_n: int = RANKING_SIZE) -> DataFrame:
    """Return the top repositories by mention count, with their URLs."""
    return rank_repositories(
        _select_metric_scores(scores, REPOSITORY_METRIC, "repository"), top_n
    )


def total_panel(scores: DataFrame) -> DataFrame:
    """Return one row with the total number of ``mentions``, or 0 if the store is empty."""
    total = zero_if_null(F.sum("mentions")).alias("mentions")
    return _select_metric_scores(scores, TOTAL_METRIC, "label").agg(total)


def panel_rows(
    headline: DataFrame,
    keywords: DataFrame,
    repositories: DataFrame,
    timeline: DataFrame,
) -> DataFrame:
    """Union all four panels into rows of ``panel, place, label, amount, url, snapshot_time``."""
    blank, null = lit(""), lit(None)
    panels = [
        keywords.select(lit("keywords"), "place", "keyword", "mentions", null, null),
        repositories.select(
            lit("repositories"), "place", "repository", "mentions", "url", null
        ),
        headline.select(lit("total"), lit(1), blank, "total_events", null, null),
        timeline.select(
            lit("timeline"), "place", blank, "ai_event_count", null, "snapshot_time"
        ),
    ]
    columns = ["panel", "place", "label", "amount", "url", "snapshot_time"]
    return reduce(DataFrame.union, (panel.toDF(*columns) for panel in panels))


def store_consistency_stats(scores: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row of metric sums and counts for detecting a partially written batch."""
    metric, score = col("metric"), col("score")
    sums = {
        "keyword_sum": KEYWORD_METRIC,
        "repo_sum": REPOSITORY_METRIC,
        "total": TOTAL_METRIC,
    }
    latest_entry = from_json(max_by("entry_json", "entry_id"), "ai_event_count BIGINT")
    return scores.unionByName(entries, allowMissingColumns=True).agg(
        *(
            zero_if_null(F.sum(when(metric == sums[name], score))).alias(name)
            for name in sums
        ),
        count_if(metric == REPOSITORY_METRIC).alias("repos"),
        count("entry_id").alias("snapshots"),
        latest_entry["ai_event_count"].alias("latest_count"),
    )


def _ranking_text(label_col: str) -> Column:
    entry = struct("place", col(label_col).alias("key"), col("mentions").alias("value"))
    return format_key_value_pairs(
        sort_array(collect_list(when(isnotnull(label_col), entry)))
    )


def headline_panel(
    total: DataFrame, keywords: DataFrame, repositories: DataFrame, timeline: DataFrame
) -> DataFrame:
    """Aggregate the other panels into the summary row shown at the top of the dashboard."""
    panels = [total.toDF("total"), keywords, repositories, timeline]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), panels)
    top_keyword = F.max(when(col("place") == 1, col("keyword")))
    latest_count = zero_if_null(
        max_by("ai_event_count", struct("snapshot_time", "entry_id"))
    )
    return combined.agg(
        F.max("total").alias("total_events"),
        _ranking_text("keyword").alias("top_keywords"),
        _ranking_text("repository").alias("top_repositories"),
        coalesce(top_keyword, lit(NO_VALUE)).alias("top_technology"),
        count("entry_id").alias("timeline_points"),
        latest_count.alias("latest_count"),
        when(latest_count > 0, format_string("+%d events", latest_count)).alias(
            "latest_label"
        ),
        coalesce(format_display_time(F.max("snapshot_time")), lit(NO_VALUE)).alias(
            "last_update"
        ),
        ((F.max("total") == 0) & (count("place") == 0)).alias("is_empty"),
    )
