"""Cluster repositories into segments with similar technology usage."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    lit,
    sqrt,
    transform,
    try_element_at,
    zip_with,
)

from techtide.functions.columns import zero_if_null, collect_sorted_map
from techtide.operators.learning import convergence
from techtide.operators.rankings import count_mentions
from techtide.sources.scratch import materialize

_SEED = 7


def build_keyword_vectors(mentions: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Build each repository's L2-normalized vector of mention counts per keyword as ``mix``."""
    counts = (
        count_mentions(mentions, "repo_name", "keyword")
        .groupBy("repo_name")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.sum(col("mentions") ** 2).alias("squares"),
            collect_sorted_map("keyword", "mentions").alias("counts"),
        )
    )
    # Divide before taking the square root so that proportional counts yield identical floats.
    unit_vector = transform(
        lit(list(keywords)).cast("array<string>"),
        lambda name: sqrt(
            zero_if_null(try_element_at("counts", name)) ** 2 / col("squares")
        ),
    )
    return counts.select("repo_name", "mentions", unit_vector.alias("mix"))


def cluster_repositories(
    mentions: DataFrame,
    keywords: Sequence[str],
    num_clusters: int = 8,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Return each repository's k-means cluster and its squared ``distance`` to the centroid.

    Training stops when no centroid moves by more than ``tolerance``.
    """
    vectors = materialize(build_keyword_vectors(mentions, keywords))
    if vectors.isEmpty():
        return vectors.drop("mix").withColumns(
            {"cluster_id": lit(0), "distance": lit(0.0)}
        )
    features_df = vectors.withColumn("features", array_to_vector("mix"))

    # Many repositories share a vector, so train on distinct vectors weighted by their count.
    train_df = (
        features_df.groupBy("mix")
        .count()
        .withColumn("features", array_to_vector("mix"))
    )
    estimator = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="cluster_id",
        maxIter=convergence.ITERATION_LIMIT,
        tol=tolerance,
        seed=_SEED,
        solver="row",  # The block solver fails when there are fewer points than clusters.
    )
    model = estimator.fit(train_df)
    convergence.warn_if_not_converged("segmentation", model.summary.numIter)
    predictions = model.transform(features_df)

    centroid = vector_to_array(Summarizer.mean(col("features")))
    centroids = predictions.groupBy("cluster_id").agg(centroid.alias("mean"))
    squared_diffs = zip_with("mix", "mean", lambda x, y: (x - y) ** 2)
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    # Safe to broadcast: one row per cluster, regardless of input size.
    return predictions.join(broadcast(centroids), "cluster_id").select(
        "repo_name", "mentions", "cluster_id", squared_distance.alias("distance")
    )
