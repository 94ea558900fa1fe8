"""Tests for the toxicity model trained on document-level labels. Toxic terms are synthetic."""

import math

import numpy as np
import pytest

from techtide.llm import queries
from techtide.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.comparison import rows
from tests.llm.corpora import make_documents, random_text, read_table_rows, table

LABELS_SCHEMA = "doc_id long, toxic int"


def random_sentences(seed: int, num_sentences: int = 6) -> str:
    return " ".join(
        f"The {random_text(seed * 100 + n, 5)}." for n in range(num_sentences)
    )


@pytest.fixture(scope="module")
def model(spark):
    suffixes = ["", "", "", " The zxqwug.", " The jyxqez!"]
    texts = [(n, random_sentences(n) + suffixes[n % 5]) for n in range(200)]
    labels = [(n, int(n % 5 > 2)) for n in range(200)]
    corpus = make_documents(
        spark, [*texts, texts[3], (300, None), (None, "zxqwug"), (301, "zxqwug")]
    )
    edge_case_labels = [labels[3], (300, 0), (301, None), (None, 0), (999, 1)]
    return train_toxicity_model(
        corpus, table(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )


def test_returns_offsets_of_toxic_sentences(spark, model):
    text = "Naïve 🙂 start. You ZXQWUG, go away!\nAll is well\nsuch jyxqezes"
    result = score_toxicity(make_documents(spark, [(1, text)]), model).first()
    assert result.predicted == 1
    assert [text[start:stop] for start, stop, _ in result.offending] == [
        "You ZXQWUG, go away",
        "such jyxqezes",
    ]
    clean_prob = math.exp(-model.leak) * math.prod(
        1 - sentence.score for sentence in result.offending
    )
    assert result.score == pytest.approx(1 - clean_prob)


def test_document_length_does_not_affect_prediction(spark, model):
    long_text = random_sentences(1000, 30_000)
    corpus = make_documents(
        spark,
        [
            (1, long_text),
            (2, f"{long_text} zxqwug"),
            (3, None),
            (3, None),
            (4, ""),
            (None, "zxqwug"),
        ],
    )
    scored_df = score_toxicity(corpus.withColumnRenamed("label", "score"), model)
    assert rows(scored_df.select("doc_id", "predicted")) == [
        (None, 1),
        (1, 0),
        (2, 1),
        (3, 0),
        (3, 0),
        (4, 0),
    ]
    non_toxic_df = drop_toxic(corpus, model)
    assert non_toxic_df.columns == corpus.columns
    assert rows(non_toxic_df.select("doc_id")) == [(1,), (3,), (3,), (4,)]


def test_ambiguous_term_is_toxic_only_at_high_frequency(spark):
    def make_text(n: int) -> str:
        uses = [f"The wyxq{random_text(-3 * n - i, 1)}." for i in range(1, 4)]
        return " ".join(
            [random_sentences(n, 6), *uses]
            if n % 4 == 0
            else [random_sentences(n, 40), uses[0]]
        )

    corpus = make_documents(spark, [(n, make_text(n)) for n in range(240)])
    labels = table(spark, [(n, int(n % 4 == 0)) for n in range(200)], LABELS_SCHEMA)
    scored_df = score_toxicity(
        corpus.where("doc_id >= 200"), train_toxicity_model(corpus, labels)
    )
    assert rows(scored_df.select("doc_id", "predicted")) == [
        (n, n % 4 == 0) for n in range(200, 240)
    ]


@pytest.mark.parametrize(("labels", "predicted"), [([], 0), ([0, 0], 0), ([1, 1], 1)])
def test_empty_or_single_class_labels_give_constant_prediction(
    spark, labels, predicted
):
    corpus = make_documents(spark, [(0, "one"), (1, "two"), (2, None)])
    model = train_toxicity_model(corpus, table(spark, enumerate(labels), LABELS_SCHEMA))
    assert rows(score_toxicity(corpus, model).select("predicted")) == [(predicted,)] * 3


def test_holdout_recall_and_precision_meet_thresholds(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_dir, "labels")
    }
    holdout = queries.toxic_documents(spark, large_dir).where("held_out").collect()
    y_pred, y_true = np.array(
        [(r.predicted, labels[r.doc_id]) for r in holdout if r.doc_id in labels]
    ).T
    assert (y_pred & y_true).sum() / y_true.sum() >= 0.9
    assert (y_pred & y_true).sum() / y_pred.sum() >= 0.95
