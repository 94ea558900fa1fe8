"""Tests for the corpus queries (reference SQL parity, empty inputs) and the pipeline."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from techtide.llm import queries, sql_definitions
from techtide.llm.steps import checkpoint_step
from tests.comparison import assert_same_table, rows
from tests.llm.corpora import make_documents, random_text

TABLES = ("documents", "embeddings", "labels", "pages")
EXPECTED_COLUMNS = {
    queries.exact_copies: "doc_id keep_id group_size kept text_sha256",
    queries.document_languages: "doc_id held_out lang_pred score",
    queries.packed_sequences: "doc_id piece start length ids_crc32 sequence_id offset",
    queries.near_copies: "doc_id fingerprint component_id",
    queries.nearest_vectors: "query_id rank vec_id score",
    queries.toxic_documents: "doc_id held_out score predicted",
    queries.source_mix: "doc_id size source_size target taken",
    queries.license_notices: "doc_id license coverage",
    queries.repeated_passages: "doc_id n_words n_removed kept_sha256",
    queries.page_texts: "page_id url text n_chars",
    corpus_pipeline.run: "doc_id piece start length ids_crc32 sequence_id offset",
}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, sql_definitions.EXACT_DUPLICATES),
        (queries.nearest_vectors, sql_definitions.NEAREST_VECTORS),
        (queries.repeated_passages, sql_definitions.REPEATED_PASSAGES),
    ],
    ids=["exact_copies", "nearest_vectors", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, small_dir, query, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{small_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(query(spark, small_dir).toArrow(), expected)


@pytest.mark.parametrize("query", EXPECTED_COLUMNS, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, small_dir, tmp_path, query):
    for filename in (f"{name}.parquet" for name in TABLES):
        pq.write_table(
            pq.read_schema(Path(small_dir, filename)).empty_table(), tmp_path / filename
        )
    result_df = query(spark, str(tmp_path))
    assert " ".join(result_df.columns).startswith(EXPECTED_COLUMNS[query])
    assert result_df.collect() == []


def test_each_pipeline_stage_outputs_expected_documents(spark, tmp_path):
    # "zxqwug" is a synthetic toxic word.
    texts = [random_text(n, 40) + " zxqwug" * (n >= 30) for n in range(40)]
    labels = {"doc_id": range(40), "toxic": [int(n >= 30) for n in range(40)]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    long_text = random_text(99, 5000)
    extra_texts = {
        50: texts[1].replace(" ", "\n"),
        51: long_text,
        52: f"{long_text} too",
        53: None,
        54: "",
        55: " ",
    }
    docs_df = make_documents(
        spark,
        [
            *((n, text, "small") for n, text in enumerate(texts)),
            *((n, text, None) for n, text in extra_texts.items()),
            (0, texts[0], "small"),
            (None, "You zxqwug", None),
        ],
        "source string",
    )
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage(spark, docs_df, str(tmp_path))
        assert output_df.dtypes == docs_df.dtypes
        docs_df = checkpoint_step(output_df)
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in rows(docs_df.select("doc_id"))
        ]
    assert doc_ids_by_stage == {
        "toxicity": [0, *range(30), *extra_texts],
        "exact_dedup": [*range(30), 51, 52, 53, 55],
        "simhash_near_dedup": [*range(30), 51, 53],
        "source_mixing": sorted([*range(30)] * 3 + [51]),
    }
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)).where(
        "piece = 0"
    )
    assert [
        doc_id for (doc_id,) in rows(packed_df.select("doc_id"))
    ] == doc_ids_by_stage["source_mixing"]
