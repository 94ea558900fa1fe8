"""Sort-based exact deduplication on the full text.

Normalised texts are range-partitioned on sampled bounds. Spark's external sort makes equal texts
adjacent, and each is compared in full with its neighbour. The id is part of the partition key, so
a large duplicate group is spread over many partitions. Each partition is read in bounded-size
segments, and the runs at segment boundaries are merged in a second pass.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    regexp_replace,
    sha2,
    substring,
    unhex,
)

from techtide.llm.batches import Batches, map_batches
from techtide.llm.documents import select_kept_documents, row_key, utf8
from techtide.llm.steps import checkpoint_step
from techtide.operators.joins import skew_aware_join

# Approximate number of row keys a task buffers at a time, regardless of partition size.
SEGMENT_ROWS = 1 << 18
# A segment id is the partition id followed by this many bits for the index within the partition.
_SEGMENT_BITS = 24

# Whitespace other than a single plain space. In Java, \s matches only ASCII whitespace.
_IRREGULAR_SPACE = r"\s(?:\s+|(?<! ))"

# Range bounds use a text prefix of this many bytes plus the digest, so the sample stays small even
# for long texts. The digest is only used for ordering, never to establish equality.
_SPLITTER_BYTES = 64


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row: ``doc_id``, the ``keep_id`` of the retained row (the lowest id),
    ``group_size``, a ``kept`` flag, and the SHA-256 ``digest`` of the normalised text. Null and
    empty texts form one group. Duplicate rows are all counted, and exactly one row per group is
    kept even if ids tie or are null. Other columns are ignored; empty input gives an empty result.
    """
    return _mark_duplicates(documents).select(
        "row.doc_id", "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents kept by :func:`find_exact_duplicates`, with all columns unchanged."""
    return select_kept_documents(documents, _mark_duplicates(documents))


def _mark_duplicates(documents: DataFrame) -> DataFrame:
    sorted_docs = _sort_by_content(documents)
    schema = (
        f"row {sorted_docs.schema['row'].dataType.simpleString()}, digest binary, kept boolean, "
        "keep_id long, group_size long, border long, content binary"
    )
    find_runs = partial(_find_duplicate_runs, segment_rows=SEGMENT_ROWS)
    runs = checkpoint_step(map_batches(sorted_docs, find_runs, schema))
    is_boundary = isnotnull("border")
    merged = skew_aware_join(
        runs.where(is_boundary).drop("keep_id", "group_size"),
        _merge_boundary_runs(runs),
        "border",
    ).withColumn("kept", col("kept") & col("opens_group"))
    columns = "row", "digest", "keep_id", "group_size", "kept"
    return runs.where(~is_boundary).select(*columns).union(merged.select(*columns))


def _sort_by_content(documents: DataFrame) -> DataFrame:
    content = utf8(regexp_replace("text", _IRREGULAR_SPACE, " "))
    keyed = documents.select(
        row_key().alias("row"), content.alias("content")
    ).withColumns(
        {
            "head": substring("content", 1, _SPLITTER_BYTES),
            "digest": unhex(sha2("content", 256)),
        }
    )
    return (
        keyed.repartitionByRange("head", "digest", "row")
        .sortWithinPartitions("head", "digest", "content", "row")
        .drop("head")
    )


def _find_duplicate_runs(batches: Batches, *, segment_rows: int) -> Iterator[tuple]:
    """Split a sorted partition into segments and find the runs of equal texts in each."""
    for segment_id, first in enumerate(
        batches, TaskContext.get().partitionId() << _SEGMENT_BITS
    ):
        yield _next_segment(chain([first], batches), segment_id, segment_rows)


def _next_segment(batches: Batches, segment_id: int, remaining_rows: int) -> tuple:
    """Read batches until ``remaining_rows`` is reached and find their runs, buffering only keys."""
    keys = []
    change_masks = []
    first_text = None
    last_text = None
    for batch in batches:
        texts = batch["content"]
        if first_text is None:
            first_text = texts[0].as_py()
        change_masks += [
            [texts[0].as_py() != last_text],
            pc.not_equal(texts[1:], texts[:-1]),
        ]
        last_text = texts[-1].as_py()
        # Force a copy: a zero-copy selection would keep the batch's texts in memory.
        keys.append(batch.select(["row", "digest"]).take(np.arange(batch.num_rows)))
        remaining_rows -= batch.num_rows
        if remaining_rows <= 0:
            break
    rows, digests = pa.concat_batches(keys).columns
    is_run_start = np.concatenate(change_masks)
    run = np.cumsum(is_run_start) - 1
    run_starts = np.flatnonzero(is_run_start)
    is_interior = (run > 0) & (run < run[-1])
    boundary_id = pa.array(2 * segment_id + (run > 0), mask=is_interior)
    boundary_texts = np.full(len(run), None)
    boundary_texts[0], boundary_texts[run_starts[-1]] = first_text, last_text
    keep_ids = rows.field("doc_id").take(run_starts[run])
    return (
        rows,
        digests,
        is_run_start,
        keep_ids,
        np.bincount(run)[run],
        boundary_id,
        boundary_texts,
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Merge the first and last runs of all segments where their full texts are equal."""
    boundaries = runs.where(isnotnull("content"))
    groups = boundaries.groupBy("content").agg(
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.min("border").alias("opening"),
    )
    return skew_aware_join(
        boundaries.select("content", "border"), groups, "content"
    ).select(
        "border", "keep_id", "group_size", expr("border = opening").alias("opens_group")
    )
