"""Classify whether an event is AI-related, using human reviews as training labels."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    least,
    lit,
    lower,
    size,
)

from techtide.functions.columns import empty_if_null, zero_if_null, string_array_literal
from techtide.functions.text import words
from techtide.operators.learning import convergence
from techtide.operators.learning.holdout import HOLDOUT_PERIOD, holdout_cutoff
from techtide.operators.mentions import explode_mentions, with_event_keywords
from techtide.settings import DEFAULT_KEYWORDS
from techtide.sources.folders import Folder

_NUM_FEATURES = 2**16
_KEYWORDS_FILE = "keywords.json"

# L2 regularization strength. Divided by the training set size, so it decays as reviews accumulate.
_PRIOR_STRENGTH = 3.0


def _with_features(events: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Hash each event's words, repository name, type and keyword count into a fixed-size vector.

    The keyword count lets the model generalize to rare keywords from reviews of other keywords.
    """
    keyword_count = size(array_intersect("_words", string_array_literal(keywords)))
    categoricals = {
        "name": empty_if_null("repo_name"),
        "type": empty_if_null("event_type"),
        "keywords": least(keyword_count, lit(3)).cast("string"),
    }
    tags = array(
        *(concat(lit(f"{name}="), value) for name, value in categoricals.items())
    )
    tokenized = events.withColumn(
        "_words", words(lower(concat_ws(" ", "text_content", "repo_name")))
    ).withColumn("tokens", concat("_words", tags))
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hasher.transform(tokenized)


def _filter_labeled(reviews: DataFrame) -> DataFrame:
    return reviews.where(isnotnull("is_ai"))


@dataclass(frozen=True)
class RelevanceModel:
    """Logistic regression on ``text_content``, ``repo_name`` and ``event_type``."""

    regression: LogisticRegressionModel
    keywords: Sequence[str]

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        keywords: Sequence[str] = DEFAULT_KEYWORDS,
        tolerance: float = 1e-6,
    ) -> "RelevanceModel":
        """Train on the labeled reviews until the loss improves by less than ``tolerance``.

        One placeholder example per class allows training on empty or single-class input.
        """
        placeholders = reviews.sparkSession.range(2, numPartitions=1).toDF("label")
        labeled = _filter_labeled(reviews).withColumn(
            "label", col("is_ai").cast("long")
        )
        train_df = labeled.unionByName(placeholders, allowMissingColumns=True)
        train_df = (
            _with_features(train_df, keywords).select("features", "label").persist()
        )
        try:
            estimator = LogisticRegression(
                regParam=_PRIOR_STRENGTH / train_df.count(),
                standardization=False,
                maxIter=convergence.ITERATION_LIMIT,
                tol=tolerance,
            )
            regression = estimator.fit(train_df)
        finally:
            train_df.unpersist()
        convergence.warn_if_not_converged(
            "relevance model", regression.summary.totalIterations
        )
        return cls(regression, keywords)

    @classmethod
    def load(cls, path: str) -> "RelevanceModel":
        """Load a saved model from ``path``."""
        keywords = json.loads(
            Folder(SparkSession.active(), path).read_text(_KEYWORDS_FILE)
        )
        return cls(LogisticRegressionModel.load(path), keywords)

    def save(self, path: str) -> None:
        """Save the model and its vocabulary to a new folder."""
        self.regression.save(path)
        Folder(SparkSession.active(), path).publish_text(
            _KEYWORDS_FILE, json.dumps(self.keywords)
        )

    def score(self, events: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each event is AI-related."""
        scored = self.regression.transform(_with_features(events, self.keywords))
        return scored.select(
            *events.columns, vector_to_array("probability")[1].alias("score")
        )


def train_and_test(
    reviews: DataFrame,
    model_path: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    holdout_period: timedelta = HOLDOUT_PERIOD,
) -> DataFrame:
    """Train on the reviews before the holdout period, save the model, and score all reviews."""
    is_holdout = col("reviewed_at") > holdout_cutoff(
        reviews, "reviewed_at", holdout_period
    )
    model = RelevanceModel.fit(reviews.where(~is_holdout), keywords)
    model.save(model_path)
    return model.score(reviews).select(
        "review_id",
        is_holdout.alias("held_out"),
        "score",
        (col("score") >= 0.5).alias("predicted"),
    )


def adjusted_totals(
    matched_df: DataFrame,
    model: RelevanceModel,
    reviews: DataFrame,
    keywords: Sequence[str],
) -> DataFrame:
    """Count mentions, expected relevant mentions and labeled reviews for each keyword."""
    totals = (
        explode_mentions(model.score(matched_df))
        .groupBy("keyword")
        .agg(count("*").alias("mentions"), F.sum("score").alias("relevant_mentions"))
    )
    labeled_mentions = explode_mentions(
        with_event_keywords(_filter_labeled(reviews), keywords)
    )
    return totals.join(
        labeled_mentions.groupBy("keyword").count(), "keyword", "left"
    ).select(
        "keyword",
        "mentions",
        zero_if_null("count").alias("reviews"),
        "relevant_mentions",
    )
