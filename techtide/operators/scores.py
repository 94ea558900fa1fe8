"""Serving-layer scores: mention counts per keyword, per repository and in total."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, stack

from techtide.functions.columns import zero_if_null
from techtide.settings import KEYWORD_METRIC, RANKINGS, REPOSITORY_METRIC, TOTAL_METRIC

SCORE_KEY = ["metric", "member_name"]


class Metrics(NamedTuple):
    """Input DataFrames for a dashboard."""

    scores: DataFrame
    timeline: DataFrame


def compute_scores(
    mentions: DataFrame,
    metrics: tuple[str, str, str] = (KEYWORD_METRIC, REPOSITORY_METRIC, TOTAL_METRIC),
    *,
    within: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Aggregate mentions by keyword, by repository and in total, with a single shuffle.

    ``metrics`` names the three aggregates; the total has a single member with an empty name. Each
    row counts as ``weight`` mentions, 1 by default.
    """
    by_keyword, by_repository, total = map(lit, metrics)
    members = stack(
        lit(3), by_keyword, "keyword", by_repository, "repo_name", total, lit("")
    )
    weight = lit(1) if weight is None else weight
    return (
        mentions.select(*within, weight.alias("weight"), members.alias(*SCORE_KEY))
        .groupBy(*within, *SCORE_KEY)
        .agg(F.sum("weight").alias("score"))
    )


def sum_scores(scores: DataFrame) -> DataFrame:
    """Sum partial scores into one row per metric and member."""
    return scores.groupBy(SCORE_KEY).agg(F.sum("score").alias("score"))


def top_scores(scores: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` highest-scoring members of each metric."""

    def get_top_members(metric: str) -> DataFrame:
        members = scores.where(col("metric") == metric)
        top_members = members.orderBy(desc("score"), desc("member_name")).limit(size)
        # A literal metric name lets the optimizer prune union branches filtered out downstream.
        return top_members.withColumn("metric", lit(metric))

    return reduce(DataFrame.union, map(get_top_members, [*RANKINGS, TOTAL_METRIC]))


def with_total(scores: DataFrame) -> DataFrame:
    """Add a total row with a score of 0 if it is missing."""
    zero_total = scores.sparkSession.range(1, numPartitions=1).select(
        lit(TOTAL_METRIC).alias("metric"),
        lit("").alias("member_name"),
        lit(0).alias("score"),
    )
    return sum_scores(scores.unionByName(zero_total))


def score_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each member of ``after`` with its ``old_score`` (null if new) and ``added`` delta."""
    old_scores = before.withColumnRenamed("score", "old_score")
    delta = (col("score") - zero_if_null("old_score")).alias("added")
    return after.join(old_scores, SCORE_KEY, "left").select(
        *SCORE_KEY, "old_score", delta, "score"
    )


def audit_scores(scores: DataFrame) -> DataFrame:
    """Report each metric's member count, score sum and difference from the total (``surplus``).

    A mention adds 1 to each metric, so a nonzero surplus indicates lost or duplicate writes.
    All three metrics are always reported; a missing metric has no members and a sum of 0.
    """
    total = (
        scores.where(col("metric") == TOTAL_METRIC)
        .agg(zero_if_null(F.sum("score")))
        .scalar()
    )
    metric_names = explode(lit([*RANKINGS, TOTAL_METRIC])).alias("metric")
    expected_metrics = scores.sparkSession.range(1, numPartitions=1).select(
        metric_names
    )
    return (
        scores.unionByName(expected_metrics, allowMissingColumns=True)
        .groupBy("metric")
        .agg(
            count("score").alias("members"),
            zero_if_null(F.sum("score")).alias("score_sum"),
        )
        .withColumn("surplus", col("score_sum") - total)
    )
