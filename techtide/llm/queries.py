"""Predefined corpus queries, each applying one operator to a full table in a data directory."""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    col,
    crc32,
    floor,
    get,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from techtide.llm.exact_dedup import find_exact_duplicates
from techtide.llm.language_id import identify_languages, train_language_model
from techtide.llm.licenses import scan_licenses
from techtide.llm.mixing import cyclic_weights, plan_mix
from techtide.llm.packing import pack_pieces
from techtide.llm.page_differencing import extract_main_text
from techtide.llm.simhash import find_near_duplicates
from techtide.llm.substring_dedup import remove_repeated_passages
from techtide.llm.tokenization import tokenize_into_pieces
from techtide.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from techtide.llm.vector_search import top_inner_products
from techtide.sources.tables import repartition_if_small, table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 4096
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
REPEAT_WORDS = 20
SOURCE_WEIGHTS = (5, 2, 1)
NEIGHBOURS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning it if small to parallelise expensive per-row work."""
    return repartition_if_small(spark.read.parquet(table_path(data_dir, table_name)))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its exact-duplicate group size and the document to keep."""
    duplicates = find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def sequence_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum."""
    pieces = tokenize_into_pieces(
        documents,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        end_id=END_OF_DOCUMENT_ID,
        max_length=SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return one row per piece."""
    return sequence_layout(read_corpus_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word windows and return word counts and a hash of each remaining text."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=REPEAT_WORDS
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, folds=3)
    model = train_language_model(documents.where(~held_out))
    return identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def train_toxicity_with_holdout(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out one of five folds."""
    labels = documents.sparkSession.read.parquet(table_path(data_dir, "labels"))
    return train_toxicity_model(documents, labels.where(~_in_fold(0, folds=5)))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, offending sentence count and most toxic span."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scores = col("offending.score")
    most_toxic = try_element_at(
        "offending", array_position(scores, array_max(scores)).cast("int")
    )
    return score_toxicity(
        documents, train_toxicity_with_holdout(documents, data_dir)
    ).select(
        "doc_id",
        _in_fold(0, folds=5).alias("held_out"),
        "score",
        "predicted",
        size("offending").alias("offending_sentences"),
        most_toxic["start"].alias("worst_start"),
        most_toxic["stop"].alias("worst_stop"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th vector by fixed-point inner product."""

    def to_fixed_point(x: Column) -> Column:
        return when(F.abs(x) < math.inf, floor(256 * x.cast("double")))

    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", transform("embedding", to_fixed_point).alias("embedding")
    )
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), NEIGHBOURS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words to take from each document, with source weights cycling through 5, 2, 1."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(documents, cyclic_weights(documents, SOURCE_WEIGHTS))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary license notice, if any, and all its detected licenses."""
    primary_notice = get("notices", 0)
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "license",
        "coverage",
        primary_notice["start"].alias("start"),
        primary_notice["stop"].alias("stop"),
        array_join(sort_array(array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))
