"""Recommend technologies that a repository is likely to adopt next."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    explode,
    sort_array,
)

from techtide.operators.joins import skew_aware_join
from techtide.operators.learning.holdout import HOLDOUT_PERIOD, holdout_cutoff
from techtide.operators.mentions import explode_vocabulary
from techtide.operators.ordering import top_per_group
from techtide.operators.uptake import usage_spans
from techtide.sources.scratch import materialize

# Pseudo-count that smooths each conditional probability towards the keyword's overall popularity.
_PRIOR_USERS = 20


def _conditional_probabilities(stacks: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Estimate the smoothed probability P(``keyword`` | ``used``) as the ``chance`` column."""
    cooccurrences = F.sum(
        array_contains("stack", col("keyword")).cast("int") * col("repos")
    )
    total_repos = stacks.agg(F.sum("repos")).scalar()
    popularity = F.max("both").over(Window.partitionBy("keyword")) / total_repos
    probability = (col("both") + _PRIOR_USERS * popularity) / (
        col("users") + _PRIOR_USERS
    )
    return (
        stacks.withColumn("used", explode("stack"))
        .select("*", explode_vocabulary(keywords))
        .groupBy("used", "keyword")
        .agg(cooccurrences.alias("both"), F.sum("repos").alias("users"))
        .select("used", "keyword", probability.alias("chance"))
    )


def recommend(usage: DataFrame, keywords: Sequence[str], size: int = 3) -> DataFrame:
    """Return each repository's top ``size`` unused keywords by co-occurrence with its stack.

    Recommendations are computed once per distinct stack and joined back to the repositories.
    """
    stack = sort_array(collect_set("keyword")).alias("stack")
    repos = materialize(usage.groupBy("repo_name").agg(stack))
    stacks = repos.groupBy("stack").agg(count("*").alias("repos"))
    stack_keywords = stacks.withColumn("used", explode("stack"))
    scores = (
        skew_aware_join(
            stack_keywords, _conditional_probabilities(stacks, keywords), "used"
        )
        .where(~array_contains("stack", col("keyword")))
        .groupBy("stack", "keyword")
        .agg(F.round(F.sum("chance"), 12).alias("score"))
    )
    recommendations = top_per_group(scores, ["stack"], ["score", "keyword"], size)
    return skew_aware_join(repos, recommendations, "stack").select(
        "repo_name", "place", "keyword"
    )


def recommend_before_holdout(
    mentions: DataFrame,
    keywords: Sequence[str],
    holdout_period: timedelta = HOLDOUT_PERIOD,
) -> DataFrame:
    """Run :func:`recommend` with the latest mentions held out for evaluation."""
    usage = materialize(usage_spans(mentions))
    cutoff = holdout_cutoff(usage, "last_time", holdout_period)
    return recommend(usage.where(col("first_time") <= cutoff), keywords)
