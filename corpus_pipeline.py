"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Null text is treated as empty, ids may be null or duplicated, text is never truncated, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from techtide.llm import queries
from techtide.llm.exact_dedup import drop_exact_duplicates
from techtide.llm.mixing import cyclic_weights, mix_sources
from techtide.llm.simhash import drop_near_duplicates
from techtide.llm.steps import checkpoint_step
from techtide.llm.toxicity import drop_toxic
from techtide.sources.scratch import temporary_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``.

    Duplicate rows get the same prediction.
    """
    return drop_toxic(docs, queries.train_toxicity_with_holdout(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents toward the target source weights.

    Each document appears at most three times. Documents with no words are dropped.
    """
    return mix_sources(docs, cyclic_weights(docs, queries.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks, including duplicates, into training sequences."""
    return queries.sequence_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each to scratch storage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with temporary_folder(spark, "corpus") as temp_dir:
        for stage in filter_stages:
            docs = checkpoint_step(stage(spark, docs, sf_dir), temp_dir)
        return checkpoint_step(final_stage(spark, docs, sf_dir))
