"""Matching of events against arbitrarily large term tables.

The table is split into shards of bounded size. Each shard is compiled into an Aho-Corasick
automaton, for which Spark has no built-in, to find all its terms in a single pass over each text.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    trim,
    xxhash64,
)

from techtide.functions.columns import empty_if_null, zero_if_null
from techtide.functions.text import search_text
from techtide.operators.mentions import searchable_events

# Target size of the terms in one broadcast shard. Its automaton uses about 60x as much memory.
SHARD_BYTES = 4 * 1024 * 1024


def normalize_watch_terms(watch_terms: DataFrame) -> DataFrame:
    """Lowercase and trim terms, drop empty ones and deduplicate within each ``list_name``."""
    term = trim(lower("term")).alias("term")
    normalized = watch_terms.select(empty_if_null("list_name").alias("list_name"), term)
    return normalized.where(col("term") != "").distinct()


def match_watch_terms(
    events: DataFrame, terms: DataFrame, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return one row per searchable event and matching ``keyword``. ``terms`` must be distinct."""
    total_bytes = terms.agg(F.sum(octet_length("keyword"))).first()[0] or 1
    num_shards = ceil(total_bytes / shard_bytes)
    shard_id = pmod(xxhash64("keyword"), lit(num_shards))
    matches = (
        _match_shard(searchable_events(events), terms.where(shard_id == i))
        for i in range(num_shards)
    )
    return reduce(DataFrame.union, matches)


def _match_shard(events: DataFrame, shard: DataFrame) -> DataFrame:
    terms = shard.select("keyword").dropna().toArrow()["keyword"].to_pylist()
    if not terms:
        return events.withColumn("keyword", lit("")).limit(0)
    broadcast_terms = events.sparkSession.sparkContext.broadcast(terms)

    @arrow_udf("array<string>")
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in broadcast_terms.value:
            # Index the empty term under a space, since every search text contains both.
            automaton.add_word(term or " ", (*automaton.get(term or " ", ()), term))
        automaton.make_automaton()
        for texts in batches:
            scans = map(automaton.iter, texts.to_pylist())
            matches = ({term for _, match in scan for term in match} for scan in scans)
            yield pa.array(map(sorted, matches), pa.list_(pa.string()))

    return events.withColumn(
        "keyword", explode(find_terms(empty_if_null(search_text())))
    )


def count_terms(
    events: DataFrame, watch_terms: DataFrame, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Count matching ``events`` and distinct ``repos`` per list and term.

    Terms are lowercased and trimmed but keep their punctuation, so a term containing a dot appears
    in the output but never matches.
    """
    normalized = normalize_watch_terms(watch_terms)
    counts = (
        match_watch_terms(
            events, normalized.selectExpr("term AS keyword").distinct(), shard_bytes
        )
        .groupBy(col("keyword").alias("term"))
        .agg(count("*").alias("events"), count_distinct("repo_name").alias("repos"))
    )
    return normalized.join(counts, "term", "left").select(
        "list_name",
        "term",
        zero_if_null("events").alias("events"),
        zero_if_null("repos").alias("repos"),
    )
