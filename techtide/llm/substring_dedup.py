"""Substring deduplication using sharded Aho-Corasick automata.

Recurring passages are partitioned into shards of bounded size, and each shard is compiled into an
automaton. Documents are streamed through the automata to find every exact occurrence, and all but
the earliest are removed. Scanning every document with every shard would be quadratic in corpus
size, so each document region is routed only to the shards that can match it.
"""

import math
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    explode,
    flatten,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from techtide.functions.columns import prevent_inlining
from techtide.llm.batches import text_udf
from techtide.llm.documents import row_key, utf8
from techtide.llm.recurring_passages import (
    find_candidate_regions,
    extract_passages,
    link_to_sources,
    merge_spans,
)
from techtide.llm.steps import checkpoint_step
from techtide.operators.joins import skew_aware_join
from techtide.sources.scratch import temporary_folder

# Target bytes of text per automaton. The compiled automaton uses about 60 times as much memory.
SHARD_BYTES = 1 << 18
# Target regions per salt bucket ("lane") of a shard. Each bucket compiles its own automaton.
LANE_REGIONS = 2000


def remove_repeated_passages(documents: DataFrame, *, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier.

    Earlier means in a document with a smaller id, or starting at a lower offset in the same one;
    windows are matched on the original input. Words are split on ASCII whitespace and compared
    exactly. Returns one row per input row: ``doc_id``, the remaining words joined by single spaces
    as ``text``, ``n_words``, ``n_removed``, and the ``removed`` spans as ``start`` and ``stop``
    word offsets.

    Null and empty texts have no words, and texts shorter than a window keep all their words. Rows
    with the same id and text count as one document and get the same result. Other id ties are
    broken by text hash, and null ids sort last. Other columns are ignored; empty input produces
    empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    spark = documents.sparkSession
    texts = documents.select(row_key().alias("row"), utf8().alias("text"))
    with temporary_folder(spark, "repeats") as scratch_dir:
        regions = find_candidate_regions(texts, window, scratch_dir)
        runs = link_to_sources(regions, window, scratch_dir)
        passages = extract_passages(regions, runs, window, scratch_dir)
        occurrences = checkpoint_step(
            _find_occurrences(passages, regions, runs), scratch_dir
        )
        duplicate_spans = checkpoint_step(_later_occurrences(occurrences))
    result_schema = "text binary, n_words long, n_removed long, removed array<struct<start: long, stop: long>>"
    remove_spans_udf = text_udf(
        spark, lambda *columns: list(map(_remove_spans, *columns)), result_schema
    )
    return (
        texts.join(duplicate_spans, "row", "left")
        .select(
            "row.doc_id",
            prevent_inlining(remove_spans_udf("text", "edges")).alias("cut"),
        )
        .select("doc_id", "cut.*")
        .withColumn("text", col("text").cast("string"))
    )


def _find_occurrences(
    passages: DataFrame, regions: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the ``row``, ``start`` and ``stop`` of every occurrence of each ``passage``."""
    total_bytes = passages.agg(F.sum(length("text"))).first()[0] or 1
    shard = pmod(xxhash64("source"), lit(math.ceil(total_bytes / SHARD_BYTES))).alias(
        "shard"
    )
    region_shards = (
        runs.select("region", shard).union(runs.select("source", shard)).distinct()
    )
    salt_counts = region_shards.groupBy("shard").agg(
        ceil(count("*") / LANE_REGIONS).alias("lanes")
    )
    salted_regions = (
        skew_aware_join(region_shards, salt_counts, "shard")
        .select("region", "shard", pmod(F.hash("region"), "lanes").alias("lane"))
        .join(regions, "region")
    )
    replicated_passages = skew_aware_join(
        passages.select("passage", "text", shard), salt_counts, "shard"
    ).withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
    row_type = regions.schema["row"].dataType.simpleString()
    return (
        replicated_passages.groupBy("shard", "lane")
        .cogroup(salted_regions.groupBy("shard", "lane"))
        .applyInArrow(
            _search_shard, f"passage long, row {row_type}, start int, stop int"
        )
    )


def _search_shard(passages: pa.Table, regions: pa.Table) -> pa.Table:
    automaton = ahocorasick.Automaton()
    for passage_id, text in zip(
        passages["passage"].to_pylist(), _letters(passages), strict=True
    ):
        automaton.add_word(text, (passage_id, text.count(" ") - 1))
    automaton.make_automaton()
    passage_ids = []
    region_indices = []
    starts = []
    stops = []
    region_starts = regions["start"].to_pylist()
    for region_index, text in enumerate(_letters(regions)):
        position, stop = 0, region_starts[region_index]
        for match_end, (passage_id, num_words) in automaton.iter(text):
            position, stop = match_end, stop + text.count(" ", position, match_end)
            passage_ids.append(passage_id)
            region_indices.append(region_index)
            starts.append(stop - num_words)
            stops.append(stop)
    return pa.table(
        {
            "passage": pa.array(passage_ids, pa.int64()),
            "row": regions["row"].take(pa.array(region_indices, pa.int64())),
            "start": pa.array(starts, pa.int32()),
            "stop": pa.array(stops, pa.int32()),
        }
    )


def _letters(table: pa.Table) -> Iterator[str]:
    """Decode texts as Latin-1 so that the automata see one character per byte."""
    return (text.decode("latin-1") for text in table["text"].to_pylist())


def _later_occurrences(occurrences: DataFrame) -> DataFrame:
    """Collect each row's duplicate spans into ``edges`` as sorted, flattened start/stop pairs."""
    location = struct("row", "start")
    earliest = occurrences.groupBy("passage").agg(F.min(location).alias("earliest"))
    return (
        skew_aware_join(occurrences, earliest, "passage")
        .where(location != col("earliest"))
        .groupBy("row")
        .agg(flatten(sort_array(collect_set(array("start", "stop")))).alias("edges"))
    )


def _remove_spans(text: bytes, edges: list[int] | None) -> tuple:
    words = text.split()
    removed_spans = merge_spans(edges or [])
    remaining_words, position = [], 0
    for start, stop in removed_spans:
        remaining_words += words[position:start]
        position = stop
    remaining_words += words[position:]
    return (
        b" ".join(remaining_words),
        len(words),
        len(words) - len(remaining_words),
        removed_spans,
    )
