"""Tests for language identification."""

import random

import numpy as np
import pytest

from techtide.llm import queries
from techtide.llm.language_id import identify_languages, train_language_model
from techtide.llm.sampling import stratified_sample
from tests.comparison import rows
from tests.llm.corpora import make_documents, read_table_rows, table

# Two synthetic languages that share an alphabet and differ only in their subwords.
SYLLABLES = {"aa": ["kal", "mer", "tön"], "bb": ["lök", "ram", "net"]}


def generate_language_text(language: str, seed: int, num_words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    examples = [
        (n, generate_language_text(language, n), language)
        for n, language in enumerate(["aa", "bb"] * 40)
    ]
    edge_cases = [
        (None, None, "aa"),
        (1, "", "cc"),
        (2, "kal", None),
        (3, "?!", "bb"),
        examples[0],
    ]
    return make_documents(spark, examples + edge_cases, "lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_classifies_full_text_and_rejects_unrecognized_input(spark, model):
    long_text = f"{generate_language_text('aa', 1, 5000)} {generate_language_text('bb', 2, 100_000)}"
    texts = [
        generate_language_text("aa", 100).upper(),
        "lökram",
        long_text,
        None,
        "",
        "12 + 3 🙂",
        "Привет мир",
    ]
    docs_df = make_documents(
        spark, [*enumerate(texts), (None, "lökram"), (1, "lökram")]
    )
    result_df = identify_languages(docs_df.withColumnRenamed("label", "score"), model)
    predictions_df = result_df.where("doc_id IS DISTINCT FROM 6").select(
        "doc_id", "lang_pred", "rejected"
    )
    assert model.languages == ("aa", "bb")
    assert rows(predictions_df) == [
        (None, "bb", False),
        (0, "aa", False),
        (1, "bb", False),
        (1, "bb", False),
        (2, "bb", False),
        *[(n, "und", True) for n in (3, 4, 5)],
    ]
    unseen_language_row = result_df.where("doc_id = 6").first()
    assert (
        unseen_language_row.rejected
        and unseen_language_row.lang_pred in model.languages
    )


def test_model_is_independent_of_partitioning(labelled, model):
    assert np.array_equal(
        train_language_model(labelled.repartition(3)).output, model.output
    )


def test_predicts_undetermined_when_trained_without_labels(spark):
    docs_df = make_documents(spark, [(1, "some words", None)], "lang string")
    result_df = identify_languages(docs_df, train_language_model(docs_df))
    assert rows(result_df.select("lang_pred", "score")) == [("und", 0.0)]


def test_stratified_sample_is_bounded_and_keeps_rare_labels(spark):
    records = [(n, "common") for n in range(5000)] + [(-1, "rare")] * 300 + [(-2, None)]
    sample_df, label_counts = stratified_sample(
        table(spark, records, "key long, label string"), "key", 40
    )
    assert label_counts == {"common": 5000, "rare": 1}
    assert rows(sample_df.groupBy("label").count()) == [("common", 20), ("rare", 1)]


def test_held_out_predictions_are_accurate_and_calibrated(spark, small_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(small_dir, "documents")
    }
    predictions = queries.document_languages(spark, small_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert len(predictions) == len(true_labels)
    assert accuracy >= 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)
