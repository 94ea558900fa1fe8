"""Tests for substring deduplication."""

import random

import pytest

from techtide.llm import parcels, recurring_passages, substring_dedup
from techtide.llm.substring_dedup import remove_repeated_passages
from tests.comparison import rows
from tests.llm.corpora import make_documents, random_text, random_words


def reference_substring_dedup(texts: list[str], window: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, words in enumerate(map(str.split, texts)):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append((doc_id, deduped_text, len(words), len(removed_positions)))
    return result


def test_removes_only_later_occurrences_of_full_windows(spark):
    records = [
        (2, "x a b c\nd y"),
        (1, "a  b c d"),
        (1, "a  b c d"),
        (3, "A b c, aa b c"),
        (4, "é \0 🙂 é \0 🙂 é"),
        (5, None),
        (6, " "),
        (None, "b c d e"),
    ]
    result_df = remove_repeated_passages(make_documents(spark, records), window=3)
    assert rows(result_df.drop("removed")) == [
        (None, "e", 4, 3),
        (1, "a b c d", 4, 0),
        (1, "a b c d", 4, 0),
        (2, "x y", 6, 4),
        (3, "A b c, aa b c", 6, 0),
        (4, "é \0 🙂", 7, 4),
        (5, "", 0, 0),
        (6, "", 0, 0),
    ]
    assert result_df.where("doc_id = 2").first().removed == [(1, 5)]


@pytest.mark.parametrize("window", [1, 9, 20])
def test_overlapping_repeats_match_brute_force(
    spark, monkeypatch, many_partitions, window
):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(substring_dedup, "LANE_REGIONS", 15)
    monkeypatch.setattr(parcels, "BUCKET_RECORDS", 500)
    monkeypatch.setattr(recurring_passages, "CENSUS_STEP", 2)
    monkeypatch.setattr(recurring_passages, "COMMON_FROM", 3)
    rng = random.Random(window)
    source_words = random_words(1, 30_000)

    def sample_excerpt() -> list[str]:
        start = rng.randrange(300)
        return [*source_words[start : start + rng.randint(5, 60)], str(rng.random())]

    excerpt_docs = [
        [word for _ in range(4) for word in sample_excerpt()] for _ in range(80)
    ]
    small_vocab_docs = [
        rng.choices("ab", [9, 1], k=rng.randint(0, 90)) for _ in range(60)
    ]
    texts = [
        *excerpt_docs,
        *small_vocab_docs,
        source_words,
        source_words[700:4000],
        ["echo"] * 2500,
    ]
    rng.shuffle(texts)
    texts = list(map(" ".join, texts))
    result_df = remove_repeated_passages(
        make_documents(spark, enumerate(texts)), window=window
    )
    assert rows(result_df.drop("removed")) == reference_substring_dedup(texts, window)


def test_corpus_without_repeats_is_unchanged(spark):
    texts = [random_text(seed, 50) for seed in range(3)]
    result_df = remove_repeated_passages(make_documents(spark, enumerate(texts)))
    assert rows(result_df.select("doc_id", "text")) == list(enumerate(texts))
