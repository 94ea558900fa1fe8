"""Tests for sort-based exact deduplication."""

from collections import Counter
from hashlib import sha256

from pyspark.sql.functions import spark_partition_id

from techtide.llm import exact_dedup, steps
from techtide.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparison import rows
from tests.llm.corpora import make_documents, random_text


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = [
        "a b",
        "a \t\r\n\x0b\x0cb",
        "a\nb",
        "a b ",
        "a b\n\n",
        "A b",
        "a\xa0b",
        "",
        None,
        " ",
    ]
    result_df = find_exact_duplicates(make_documents(spark, enumerate(texts)))
    assert rows(result_df.drop("digest")) == [
        (0, 0, 3, True),
        (1, 0, 3, False),
        (2, 0, 3, False),
        (3, 3, 2, True),
        (4, 3, 2, False),
        (5, 5, 1, True),
        (6, 6, 1, True),
        (7, 7, 2, True),
        (8, 7, 2, False),
        (9, 9, 1, True),
    ]
    assert result_df.where("doc_id = 1").first().digest == sha256(b"a b").digest()


def test_long_texts_are_compared_in_full(spark):
    prefix = random_text(1, 200_000)
    result_df = find_exact_duplicates(
        make_documents(spark, [(1, prefix + "x"), (2, prefix + "y"), (3, prefix + "x")])
    )
    assert rows(result_df.select("doc_id", "keep_id")) == [(1, 1), (2, 2), (3, 1)]


def test_skewed_group_is_split_across_partitions_and_merged(spark, many_partitions):
    texts = [
        "hot" if n % 2 else "warm" if n % 3 else f"text {n % 50}" for n in range(3000)
    ]
    docs_df = make_documents(spark, enumerate(texts))
    group_sizes = Counter(texts)
    expected = [
        (n, texts.index(t), group_sizes[t], n == texts.index(t))
        for n, t in enumerate(texts)
    ]
    assert rows(find_exact_duplicates(docs_df).drop("digest")) == expected
    partition_sizes_df = (
        exact_dedup._sort_by_content(docs_df).groupBy(spark_partition_id()).count()
    )
    assert max(count for _, count in partition_sizes_df.collect()) < 750


def test_groups_are_merged_across_partition_segments(spark, set_conf, monkeypatch):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    monkeypatch.setitem(
        steps._STEP_SETTINGS, "spark.sql.execution.arrow.maxBytesPerBatch", "300"
    )
    monkeypatch.setattr(exact_dedup, "SEGMENT_ROWS", 7)
    texts = ["hot" if n % 3 == 0 else f"text {n % 70}" for n in range(300)]
    group_sizes = Counter(texts)
    expected = [
        (n, texts.index(t), group_sizes[t], n == texts.index(t))
        for n, t in enumerate(texts)
    ]
    result_df = find_exact_duplicates(make_documents(spark, enumerate(texts)))
    assert rows(result_df.drop("digest")) == expected
    assert (
        spark.read.parquet(*result_df.inputFiles()).select("border").distinct().count()
        > 30
    )


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(
    spark, many_partitions
):
    docs_df = make_documents(
        spark, [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c"), (None, "c")]
    )
    assert rows(find_exact_duplicates(docs_df).drop("digest")) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 1, 3, False),
        (1, 1, 1, True),
        (1, 1, 3, False),
        (1, 1, 3, True),
    ]
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df.select("doc_id", "text")) == [
        (None, "c"),
        (1, "a"),
        (1, "b"),
    ]
