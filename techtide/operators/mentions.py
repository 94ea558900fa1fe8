"""Extract keyword mentions from events. Extraction is stateless, so it also runs on streams.

A mention is one keyword in one event, regardless of how often it occurs in that event. Events are
not deduplicated here, so each duplicate is counted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    size,
    when,
)

from techtide.functions.columns import (
    prevent_inlining,
    zero_if_null,
    collect_sorted_map,
    string_array_literal,
)
from techtide.functions.text import (
    clean_repo_name,
    clean_text,
    lowercase_text,
    search_text,
)
from techtide.functions.times import parse_time, utc_hour
from techtide.operators.matching import with_keywords


def valid_events(events: DataFrame) -> DataFrame:
    """Filter to events with an ID, a repository and a valid timestamp, added as ``event_time``."""
    return (
        events.where(isnotnull("event_id") & isnotnull("repo_name"))
        .withColumn("event_time", prevent_inlining(parse_time("created_at")))
        .where(isnotnull("event_time"))
    )


def searchable_events(events: DataFrame) -> DataFrame:
    """Filter to valid events with non-null text."""
    return valid_events(events.where(isnotnull("text_content")))


def cleaned_events(events: DataFrame) -> DataFrame:
    """Return valid events with their text and repository name normalized for matching."""
    return (
        valid_events(events)
        .withColumn("text_clean", clean_text("text_content"))
        .withColumn("repo_clean", clean_repo_name("repo_name"))
        .withColumn("combined_text", concat("text_clean", lit(" "), "repo_clean"))
    )


def with_event_keywords(events: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Add the array of ``keywords`` found in the text and repository name, without validation."""
    return with_keywords(events, keywords, search_text(), lowercase_text())


def with_text_keywords(
    df: DataFrame, text_col: str, keywords: Sequence[str]
) -> DataFrame:
    """Add the array of ``keywords`` found in ``text_col``."""
    return with_keywords(df, keywords, clean_text(text_col), lower(text_col))


def searched_events(events: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return searchable events with their array of matched ``keywords``, which may be empty."""
    return with_event_keywords(searchable_events(events), keywords)


def matched_events(events: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return valid events that match a keyword. Timestamps are parsed only for matching rows."""
    return valid_events(with_event_keywords(events, keywords).where(has_mention()))


def has_mention() -> Column:
    """Return a predicate that is true when the ``keywords`` array is non-empty."""
    return size("keywords") > 0


def explode_mentions(df: DataFrame) -> DataFrame:
    """Explode the ``keywords`` array into one row per event and ``keyword``."""
    return df.withColumn("keyword", explode("keywords")).drop("keywords")


def find_mentions(events: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return one row per mention, with the event columns, ``event_time`` and ``keyword``."""
    return explode_mentions(matched_events(events, keywords))


def mention_facts(mentions: DataFrame) -> DataFrame:
    """Project mentions onto the schema of the published fact table."""
    return mentions.select(
        "event_id",
        "event_type",
        "repo_name",
        "actor_login",
        "event_time",
        col("keyword").alias("matched_keyword"),
        lit(True).alias("is_ai_related"),
        utc_hour("event_time").alias("hour_utc"),
    )


def explode_keywords_with_null() -> Column:
    """Explode ``keywords`` with an extra null sentinel that represents the source row."""
    return explode(concat("keywords", array(lit(None).cast("string"))))


def count_rows_and_mentions(df: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's ``rows`` count and map of ``mentions`` by keyword in a single pass."""
    return (
        df.select(group_col, explode_keywords_with_null().alias("keyword"))
        .groupBy(group_col, "keyword")
        .count()
        .groupBy(group_col)
        .agg(
            F.sum(when(isnull("keyword"), col("count"))).alias("rows"),
            collect_sorted_map("keyword", "count").alias("mentions"),
        )
    )


def explode_vocabulary(keywords: Sequence[str]) -> Column:
    """Explode each row into one row per ``keyword`` in the vocabulary."""
    return explode(string_array_literal(keywords)).alias("keyword")


def fill_missing_keywords(
    per_keyword: DataFrame, keywords: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add a row for each missing keyword, filling ``count_cols`` with 0."""
    vocabulary = per_keyword.sparkSession.range(1, numPartitions=1).select(
        explode_vocabulary(keywords)
    )
    joined = vocabulary.join(per_keyword, "keyword", "left")
    return joined.withColumns({name: zero_if_null(name) for name in count_cols})
