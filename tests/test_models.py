"""Tests for the machine learning jobs, evaluated on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from techtide.operators.learning import forecast, recommendations, relevance, segments
from techtide.operators.learning.related_terms import related_terms
from techtide.operators.mentions import find_mentions
from techtide.plans import models
from techtide.schemas import TABLES
from techtide.settings import DEFAULT_KEYWORDS
from techtide.sources.tables import read_table
from tests.builders import at, event, make_dataframe, aware_timestamp
from tests.comparison import rows, run_sql


def read_mentions(data_dir: str) -> pd.DataFrame:
    sql = "WITH ${stored_mentions} SELECT repo_name, keyword, event_time FROM mentions"
    return run_sql(data_dir, sql).to_pandas()


def make_mentions(spark, events: list[dict]):
    return find_mentions(make_dataframe(spark, events), DEFAULT_KEYWORDS)


@pytest.mark.parametrize(
    ("folder", "least_area"), [("small_dir", 0.7), ("large_dir", 0.88)]
)
def test_classifier_meets_min_auc_on_held_out_reviews(
    spark, request, folder, least_area
):
    data_dir = request.getfixturevalue(folder)
    reviews = read_table(spark, data_dir, "reviewed_events").toArrow().to_pandas()
    scored = (
        models.relevance_classifier(spark, data_dir)
        .toPandas()
        .merge(reviews, validate="1:1")
    )
    age = scored.reviewed_at.max() - scored.reviewed_at
    assert len(scored) == len(reviews)
    assert (scored.held_out == (age < pd.Timedelta(hours=72))).all()
    assert (scored.predicted == (scored.score >= 0.5)).all()

    holdout = scored[scored.held_out]
    positive_scores, negative_scores = (
        holdout.score[holdout.is_ai.eq(label)].to_numpy() for label in (True, False)
    )
    assert (
        1 + np.sign(positive_scores[:, None] - negative_scores).mean()
    ) / 2 >= least_area


def test_held_out_labels_do_not_leak_into_saved_model(spark, dirty_dir, tmp_path):
    reviews = read_table(spark, dirty_dir, "reviewed_events")
    is_recent = col("reviewed_at") > aware_timestamp(days=20)
    flipped_reviews = reviews.withColumn("is_ai", col("is_ai") != is_recent)
    scores = relevance.train_and_test(reviews, f"{tmp_path}/first").select(
        "review_id", "score"
    )
    relevance.train_and_test(flipped_reviews, f"{tmp_path}/second")
    reloaded_scores = relevance.RelevanceModel.load(f"{tmp_path}/second").score(reviews)
    assert dict(rows(reloaded_scores.select("review_id", "score"))) == pytest.approx(
        dict(rows(scores))
    )


def test_fit_converges_or_warns_at_iteration_limit(spark, large_dir, monkeypatch):
    reviews = read_table(spark, large_dir, "reviewed_events")
    *_, previous_loss, final_loss = relevance.RelevanceModel.fit(
        reviews
    ).regression.summary.objectiveHistory
    assert final_loss == pytest.approx(previous_loss, rel=1e-6)
    monkeypatch.setattr("techtide.operators.learning.convergence.ITERATION_LIMIT", 3)
    with pytest.warns(RuntimeWarning, match="not converged in 3 iterations"):
        relevance.RelevanceModel.fit(reviews)


def test_saved_model_generalizes_to_unlabeled_vocabulary_keyword(spark, tmp_path):
    keywords = [f"key{letter}" for letter in "abcdefghij"]
    reviews = [event(text=word, is_ai=True) for word in keywords[1:]]
    reviews += [event(text=f"not{word}", is_ai=False) for word in keywords[1:]]
    train_df = make_dataframe(spark, reviews, TABLES["reviewed_events"])
    relevance.RelevanceModel.fit(train_df, keywords).save(f"{tmp_path}/model")
    test_df = make_dataframe(spark, [event(text="keya"), event(text="llm")])
    scored = relevance.RelevanceModel.load(f"{tmp_path}/model").score(test_df)
    assert rows(scored.where("score > 0.5").select("text_content")) == [("keya",)]


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (True, 0.5, 1), (False, 0, 0.5)]
)
def test_fit_handles_missing_or_single_class_labels(spark, label, low, high):
    reviews = make_dataframe(spark, [event(is_ai=label)] * 5, TABLES["reviewed_events"])
    assert (
        low
        <= relevance.RelevanceModel.fit(reviews).score(reviews).first().score
        <= high
    )


def test_repositories_with_same_keyword_distribution_share_cluster(spark):
    events = [event(text="llm rag", repo=name) for name in "abbb"] + [
        event(text="gpt", repo="c")
    ]
    a, b, c = rows(
        segments.cluster_repositories(make_mentions(spark, events), DEFAULT_KEYWORDS)
    )
    assert a[2] == b[2] != c[2]
    assert a[3] == b[3] == c[3] == 0


def test_target_day_does_not_leak_into_forecast(spark):
    def run_backtest(latest_day_events: list[dict]) -> list[tuple]:
        mentions = make_mentions(spark, [event(minutes=60)] * 10 + latest_day_events)
        result = forecast.backtest_latest_day(mentions, ["llm", "gpt"])
        return rows(result.where("forecast > 0").drop("actual"))

    low_volume = [event(minutes=1500)]
    high_volume = [event(text="gpt llm", minutes=2000)] * 50
    assert (
        run_backtest(low_volume)
        == run_backtest(high_volume)
        == [("llm", at(1500), pytest.approx(10 - 1 / 6))]
    )


def test_recommendations_are_limited_to_unused_vocabulary_keywords(spark):
    events = [event(text="llm gpt rag", repo="all"), event(text="llm gpt", repo="two")]
    events += [event(repo="one"), event(text="rag", repo="one", minutes=72 * 60)]
    events += [event(repo="only held out", minutes=1)]
    keywords = ["llm", "gpt", "rag"]
    recommendations_df = recommendations.recommend_before_holdout(
        make_mentions(spark, events), keywords
    )
    assert rows(recommendations_df) == [
        ("one", 1, "gpt"),
        ("one", 2, "rag"),
        ("two", 1, "rag"),
    ]


def test_words_with_shared_context_are_related(spark):
    texts = [
        f"{verb} {name} weights"
        for verb in ("load", "prune")
        for name in ("llama", "falcon")
    ]
    texts += [f"index the {name} nightly" for name in ("vector_database", "milvus")]
    texts += ["fix typo in readme", "load test", None]
    events = make_dataframe(spark, [event(text=text) for text in texts * 3])
    related = related_terms(events, ["llama", "vector database", "rlhf"], size=1)
    assert rows(related.select("keyword", "term", "occurrences")) == [
        ("llama", "falcon", 6),
        ("vector database", "milvus", 3),
    ]


def test_related_terms_exclude_keywords_and_are_ranked_by_similarity(spark, data_dir):
    related = (
        models.related_terms_by_context(spark, data_dir).toPandas().sort_values("place")
    )
    assert len(related) > 0
    assert not related.term.isin(DEFAULT_KEYWORDS).any()
    assert related.similarity.between(0, 1).all()
    assert related.groupby("keyword").similarity.is_monotonic_decreasing.all()
