"""Vocabulary quality analysis: match sources, matching errors and candidate keywords."""

import re
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    contains,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    inline,
    isnotnull,
    lit,
    rank,
    regexp_replace,
)

from techtide.functions.columns import prevent_inlining, empty_if_null
from techtide.functions.text import (
    LETTERS,
    SEPARATOR,
    lowercase_text,
    search_text,
    words,
)
from techtide.functions.times import shift_time
from techtide.operators.ingest import filter_accepted_events, text_parts
from techtide.operators.matching import with_keywords
from techtide.operators.mentions import (
    explode_mentions,
    fill_missing_keywords,
    has_mention,
    matched_events,
    count_rows_and_mentions,
    valid_events,
    with_text_keywords,
)
from techtide.operators.ordering import top_rows
from techtide.settings import DAY
from techtide.sources.scratch import materialize


def _mark_word_boundaries(column: str) -> Column:
    """Insert ``|`` at every word boundary so that a substring match becomes a whole-word match."""
    return concat(lit("|"), regexp_replace(column, SEPARATOR, "|$0|"), lit("|"))


def audit_matching(events: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Count each keyword's mentions, partial-word matches and misses caused by punctuation.

    Texts are scanned once, with consecutive separators collapsed to a single space. This finds all
    mentions and near misses, so only those candidates need the exact checks.
    """
    normalized_text = regexp_replace(lowercase_text(), f"{SEPARATOR}+", " ")
    normalize_term = partial(re.sub, f"{SEPARATOR}+", " ")
    tagged = with_keywords(
        events, keywords, normalized_text, lowercase_text(), normalize_term
    )
    candidates = explode_mentions(
        valid_events(tagged.where(has_mention()))
        .withColumn("text", prevent_inlining(search_text()))
        .withColumn("bordered", prevent_inlining(_mark_word_boundaries("text")))
    )
    is_mention = contains("text", "keyword")
    is_whole_word = contains("bordered", _mark_word_boundaries("keyword"))
    counts = candidates.groupBy("keyword").agg(
        count_if(is_mention).alias("mentions"),
        count_if(is_mention & ~is_whole_word).alias("inside_word"),
        count_if(~is_mention).alias("missed"),
    )
    return fill_missing_keywords(
        counts, keywords, ["mentions", "inside_word", "missed"]
    )


def source_fields(raw_events: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Count matching ``texts`` and ``events`` per keyword and source field of the nested event.

    Only the first occurrence of an event counts. Matching runs before deduplication to avoid
    shuffling text; the repository name row is retained so occurrences with no match still rank.
    """
    texts = filter_accepted_events(raw_events).select(
        "id", "polled_at", "receipt_id", inline(text_parts())
    )
    occurrence_rank = rank().over(
        Window.partitionBy("id").orderBy("polled_at", "receipt_id")
    )
    deduplicated = (
        with_text_keywords(texts, "text", keywords)
        .where(has_mention() | (col("source_field") == "repo_name"))
        .withColumn("copy_number", occurrence_rank)
        .where(col("copy_number") == 1)
    )
    return (
        explode_mentions(deduplicated)
        .groupBy("keyword", "source_field")
        .agg(count("*").alias("texts"), count_distinct("id").alias("events"))
    )


def scan_documents(documents: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Count matching documents per source and keyword, with their ``share`` of the source."""
    tagged = with_text_keywords(documents, "text", keywords)
    return (
        count_rows_and_mentions(
            tagged.withColumn("source", empty_if_null("source")), "source"
        )
        .select("source", "rows", explode("mentions").alias("keyword", "mentions"))
        .select(
            "source",
            "keyword",
            "mentions",
            (col("mentions") / col("rows")).alias("share"),
        )
    )


def emerging_terms(
    events: DataFrame,
    keywords: Sequence[str],
    lookback: timedelta = 7 * DAY,
    min_repos: int = 3,
    limit: int = 50,
) -> DataFrame:
    """Return the fastest-growing words, by repository count, in events with a mention.

    Candidates have at least four letters and contain no keyword. ``growth`` compares a word's
    repository count in the ``lookback`` period before the latest mention with its earlier count.
    """
    # The outer explode keeps events without words, since they may contain the latest mention.
    word = explode_outer(array_distinct(words(lowercase_text(), LETTERS, min_length=4)))
    usage = materialize(
        matched_events(events, keywords)
        .withColumn("word", word)
        .groupBy("word", "repo_name")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .drop("repo_name")
    )
    cutoff = usage.agg(shift_time(F.max("last_time"), -lookback)).scalar()
    word_growth = (
        usage.where(isnotnull("word"))
        .withColumn("border", cutoff)
        .groupBy("word")
        .agg(
            count_if(col("last_time") > col("border")).alias("recent_repos"),
            count_if(col("first_time") <= col("border")).alias("earlier_repos"),
        )
        .where(col("recent_repos") >= min_repos)
        .withColumn("growth", (col("recent_repos") + 1) / (col("earlier_repos") + 1))
    )
    new_words = with_text_keywords(word_growth, "word", keywords).where(~has_mention())
    return top_rows(new_words.drop("keywords"), ["growth", "word"], limit)
