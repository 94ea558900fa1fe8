"""Find terms related to each keyword by distributional similarity.

Each word is represented as a sparse vector of positive pointwise mutual information (PPMI) with
its adjacent words (Levy, Goldberg and Dagan 2015). The vectors are stored as DataFrame rows, so no
single node holds the full vocabulary, and only keywords are compared with other words.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    col,
    concat,
    expr,
    inline,
    lit,
    log,
    regexp_extract_all,
    sqrt,
    stack,
)

from techtide.functions.text import LETTERS, clean_text
from techtide.operators.joins import skew_aware_join
from techtide.operators.mentions import (
    has_mention,
    searchable_events,
    with_text_keywords,
)
from techtide.operators.ordering import top_per_group
from techtide.sources.scratch import materialize

# Smoothing the context distribution reduces the bias of PMI towards rare contexts.
_CONTEXT_SMOOTHING = 0.75


def _tokens(keywords: Sequence[str]) -> Column:
    """Tokenize the event text, keeping each multi-word keyword as a single token."""
    phrases = [
        re.escape(keyword) for keyword in keywords if keyword and not keyword.isalpha()
    ]
    patterns = [f"{phrase}(?![{LETTERS}])" for phrase in phrases] + [f"[{LETTERS}]+"]
    return regexp_extract_all(clean_text("text_content"), lit("|".join(patterns)), 0)


def _context_counts(events: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Count (``word``, ``context``) pairs, where a context is the preceding or following word."""
    bigrams = materialize(
        searchable_events(events)
        .select(_tokens(keywords).alias("tokens"))
        .select(
            inline(arrays_zip(array_prepend("tokens", ""), array_append("tokens", "")))
        )
        .toDF("first", "second")
        .groupBy("first", "second")
        .count()
    )
    preceding = concat("first", lit(" _"))
    following = concat(lit("_ "), "second")
    pairs = stack(lit(2), "first", following, "second", preceding).alias(
        "word", "context"
    )
    return bigrams.select(pairs, "count").where(col("word") != "")


def _word_vectors(counts: DataFrame, min_occurrences: int) -> DataFrame:
    words = counts.groupBy("word").agg(
        (F.sum("count") / 2).cast("long").alias("occurrences")
    )
    contexts = counts.groupBy("context").agg(
        (F.sum("count") ** _CONTEXT_SMOOTHING).alias("mass")
    )
    context_probability = col("mass") / contexts.agg(F.sum("mass")).scalar()
    pmi = log(col("count") / (2 * col("occurrences")) / context_probability)
    frequent = skew_aware_join(
        counts, words.where(col("occurrences") >= min_occurrences), "word"
    )
    return materialize(
        skew_aware_join(frequent, contexts, "context")
        .select("word", "occurrences", "context", pmi.alias("weight"))
        .where(col("weight") > 0)
    )


def related_terms(
    events: DataFrame, keywords: Sequence[str], size: int = 10, min_occurrences: int = 3
) -> DataFrame:
    """Return the top ``size`` terms for each keyword by cosine similarity.

    Terms that already match a keyword are excluded.
    """
    vectors = _word_vectors(_context_counts(events, keywords), min_occurrences)
    norms = vectors.groupBy("word").agg(sqrt(F.sum(col("weight") ** 2)).alias("length"))
    normalized = skew_aware_join(vectors, norms, "word").withColumn(
        "weight", expr("weight / length")
    )

    keyword_vectors = normalized.where(col("word").isin(*keywords)).select(
        "context", col("word").alias("keyword"), col("weight").alias("target")
    )
    candidates = with_text_keywords(normalized, "word", keywords).where(~has_mention())
    similarities = (
        skew_aware_join(candidates, keyword_vectors, "context")
        .groupBy("keyword", col("word").alias("term"), "occurrences")
        .agg(F.round(F.sum(col("weight") * col("target")), 9).alias("similarity"))
    )
    return top_per_group(
        similarities, ["keyword"], ["similarity", "term"], size
    ).select("keyword", "place", "term", "similarity", "occurrences")
