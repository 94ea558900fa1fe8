"""Queries for auditing and extending the vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from techtide.jobs.history import MentionHistory
from techtide.operators import vocabulary
from techtide.operators.watch_terms import count_terms, normalize_watch_terms
from techtide.plans.inputs import stored_events
from techtide.sources.scratch import scratch_folder
from techtide.sources.tables import read_keywords, read_table, repartition_if_small

# Keywords that mostly match as substrings of ordinary words.
RETIRED_KEYWORDS = ("rag", "chroma")


def keyword_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count substring-only matches and matches missed due to punctuation for each keyword."""
    return vocabulary.audit_matching(
        stored_events(spark, data_dir), read_keywords(spark, data_dir)
    )


def mention_source_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down mentions by source field: repository name, commit, description or pull request."""
    raw_events = repartition_if_small(read_table(spark, data_dir, "raw_events"))
    return vocabulary.source_fields(raw_events, read_keywords(spark, data_dir))


def watch_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and repositories matching each term in the user-defined watch lists."""
    return count_terms(
        stored_events(spark, data_dir), read_table(spark, data_dir, "watch_terms")
    )


def restate_vocabulary_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score changes after adding watch terms to the vocabulary and retiring two keywords."""
    events = stored_events(spark, data_dir)
    old_vocab = read_table(spark, data_dir, "vocabulary")
    history = MentionHistory(spark, scratch_folder(spark, "history"))
    history.start_from(events, old_vocab)
    terms = normalize_watch_terms(read_table(spark, data_dir, "watch_terms")).select(
        "term"
    )
    new_vocab = (
        old_vocab.select("keyword")
        .union(terms)
        .where(~col("keyword").isin(*RETIRED_KEYWORDS))
    )
    return history.restate(events, new_vocab)


def emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 fastest-growing terms of the last week as vocabulary candidates."""
    return vocabulary.emerging_terms(
        stored_events(spark, data_dir), read_keywords(spark, data_dir)
    )


def document_keyword_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the keyword matcher on full documents and count matches by source."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    return vocabulary.scan_documents(documents, read_keywords(spark, data_dir))
