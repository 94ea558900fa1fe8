"""Find duplicate passages in a corpus without shuffling every window.

A *window* is a fixed number of consecutive words. Two passes narrow down the candidates:

1. Each window is represented by its *seed*, the minimum hash of the shorter n-grams inside it
   (winnowing). Adjacent windows tend to share a seed, so there are few to count, and a window can
   recur only if its seed does. These candidate windows are extracted as *regions*.
2. Every window in the regions is hashed in full and linked to one canonical *source* occurrence.

Sources are then split wherever a run of links starts or stops. This yields *passages* such that
each recurring window belongs to exactly one, and occurs only within occurrences of that passage.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    flatten,
    lit,
    sort_array,
    stack,
    xxhash64,
)

from techtide.llm.batches import (
    Batches,
    change_mask,
    map_batches,
    concat_ranges,
    chunk_texts,
)
from techtide.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    bucket_count,
    shuffle_by_bucket,
    unpack_records,
    pack_records,
)
from techtide.llm.steps import checkpoint_step
from techtide.llm.words import WordBatch, hash_pair

# A window id (the "place" column) is its region id followed by this many bits of position.
_POSITION_BITS = 10
# Leave one position unused so that a run of consecutive window ids never spans two regions.
REGION_WINDOWS = (1 << _POSITION_BITS) - 1
# A region id is the partition id followed by this many bits of a per-partition counter.
_REGION_BITS = 30

# A window is frequent if it occurs at least COMMON_FROM times in a 1-in-CENSUS_STEP region sample.
# The sources of the most frequent ones are broadcast (16 MB at most) to avoid shuffle skew.
CENSUS_STEP = 64
COMMON_FROM = 8
_MAX_FREQUENT_WINDOWS = 1 << 20


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


class _Windows:
    """All sliding windows in a batch of texts, each with a ``text`` index and ``start`` offset."""

    def __init__(self, texts: list[bytes], window: int):
        words = WordBatch(texts)
        window_counts = np.maximum(np.diff(words.borders) - window + 1, 0)
        self.text = np.repeat(np.arange(len(texts)), window_counts)
        self.start = concat_ranges(np.zeros_like(window_counts), window_counts)
        self._window = window
        self._words = words.hashes()
        self._first_word = words.borders[self.text] + self.start

    def hashes(self) -> np.ndarray:
        return _rolling_reduce(self._words, self._window, hash_pair)[
            self._first_word
        ].view(np.int64)

    def seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's seed and a mask marking where a new seed occurrence begins."""
        ngram_size = max(1, 2 * self._window // 5)
        ngram_hashes = _rolling_reduce(self._words, ngram_size, hash_pair)
        min_hashes = _rolling_reduce(
            ngram_hashes, self._window - ngram_size + 1, np.minimum
        )
        seeds = min_hashes[self._first_word].view(np.int64)
        # In repetitive text, a seed can slide out and be replaced by its own next occurrence.
        seed_evicted = (ngram_hashes[: len(min_hashes)] == min_hashes)[
            self._first_word - 1
        ]
        return seeds, change_mask(self.text, seeds) | seed_evicted


def find_candidate_regions(
    texts: DataFrame, window: int, scratch_dir: str
) -> DataFrame:
    """Find regions of ``texts`` (a ``row`` key and its bytes) that cover all recurring windows.

    Returns a table in ``scratch_dir``: a unique ``region`` id, its ``row``, its ``start`` word
    offset in that row, its number of ``windows``, and its ``text`` with a space around every word.
    """
    seeds = map_batches(
        texts.select("row.content_hash", "text"),
        partial(_find_seed_spans, window=window),
        "seed long, content_hash long, start int, stop int",
    )
    duplicate_seeds = checkpoint_step(
        seeds.groupBy("seed").count().where("count > 1").drop("count"), scratch_dir
    )
    candidate_spans = checkpoint_step(
        seeds.join(duplicate_seeds, "seed", "left_semi")
        .groupBy("content_hash")
        .agg(sort_array(collect_set(array("start", "stop"))).alias("stretches")),
        scratch_dir,
    )
    candidates = texts.withColumn("content_hash", col("row.content_hash")).join(
        candidate_spans.select("content_hash", flatten("stretches").alias("edges")),
        "content_hash",
    )
    row_type = texts.schema["row"].dataType.simpleString()
    schema = f"region long, row {row_type}, start int, windows int, text binary"
    return checkpoint_step(
        map_batches(candidates, partial(_extract_regions, window=window), schema),
        scratch_dir,
    )


def _find_seed_spans(batches: Batches, *, window: int) -> Iterator[tuple]:
    """Emit one row per run of windows that share the same seed occurrence."""
    for batch in batches:
        content_hashes = batch["content_hash"].to_numpy()
        for chunk in chunk_texts(batch["text"]):
            windows = _Windows(batch["text"][chunk].to_pylist(), window)
            seeds, is_new = windows.seeds()
            run_starts = np.flatnonzero(is_new)
            start = windows.start[run_starts]
            stop = start + np.diff(run_starts, append=len(seeds))
            yield seeds[run_starts], content_hashes[chunk][
                windows.text[run_starts]
            ], start, stop


def _extract_regions(batches: Batches, *, window: int) -> Iterator[tuple]:
    region_id = TaskContext.get().partitionId() << _REGION_BITS
    for rows in (
        batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"])
    ):
        regions = []
        for row_index, text in enumerate(rows["text"].to_pylist()):
            words = text.split()
            for start, stop in merge_spans(rows["edges"][row_index].values.to_numpy()):
                for offset in range(start, stop, REGION_WINDOWS):
                    num_windows = min(REGION_WINDOWS, stop - offset)
                    content = _join_and_pad(
                        words[offset : offset + num_windows + window - 1]
                    )
                    regions.append((region_id, row_index, offset, num_windows, content))
                    region_id += 1
        if regions:
            region_ids, row_indices, *other_columns = map(
                list, zip(*regions, strict=True)
            )
            yield region_ids, rows["row"].take(row_indices), *other_columns


def merge_spans(bounds: Sequence[int]) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping spans, given as flattened start/stop pairs sorted by start."""
    if len(bounds) == 0:
        return []
    starts = np.asarray(bounds[::2])
    max_stops = np.maximum.accumulate(bounds[1::2])
    is_new = np.append(True, starts[1:] > max_stops[:-1])
    return list(
        zip(
            starts[is_new].tolist(),
            max_stops[np.roll(is_new, -1)].tolist(),
            strict=True,
        )
    )


def _join_and_pad(words: list[bytes]) -> bytes:
    return b" %b " % b" ".join(words)


def link_to_sources(regions: DataFrame, window: int, scratch_dir: str) -> DataFrame:
    """Find runs of windows in each ``region`` that match ``start`` to ``stop`` of a ``source``.

    Windows are matched by 64-bit hash here. On a hash collision, the automata will not confirm the
    link: a duplicate window may be missed, but no text is removed incorrectly.
    """
    spark = regions.sparkSession
    texts = regions.select("region", "text")
    common = spark.sparkContext.broadcast(_FrequentWindows(texts, window))
    num_buckets = bucket_count(regions.agg(F.sum("windows")).first()[0] or 0)
    window_blocks = map_batches(
        texts,
        lambda batches: pack_records(
            _partition_by_hash(batches, window, common), num_buckets
        ),
        SHUFFLE_BLOCK_SCHEMA,
    )
    link_blocks = map_batches(
        shuffle_by_bucket(window_blocks),
        lambda batches: pack_records(
            _assign_window_sources(batches, common), num_buckets
        ),
        SHUFFLE_BLOCK_SCHEMA,
    )
    schema = "region long, source long, start int, stop int"
    return checkpoint_step(
        map_batches(shuffle_by_bucket(link_blocks), _merge_into_runs, schema),
        scratch_dir,
    )


class _FrequentWindows:
    """Source lookup for the most frequent windows. Reduces skew without affecting results."""

    def __init__(self, regions: DataFrame, window: int):
        sample = regions.where(xxhash64("region") % CENSUS_STEP == 0)
        frequent_windows = (
            map_batches(
                sample, partial(_hash_windows, window=window), "hash long, place long"
            )
            .groupBy("hash")
            .agg(F.min("place").alias("source"), count("*").alias("count"))
            .where(col("count") >= COMMON_FROM)
            .orderBy(desc("count"))
            .limit(_MAX_FREQUENT_WINDOWS)
            .toArrow()
            .sort_by("hash")
        )
        self._hashes = np.append(frequent_windows["hash"], np.iinfo(np.int64).max)
        self._sources = np.append(frequent_windows["source"], -1)

    def sources(self, hashes: np.ndarray) -> np.ndarray:
        """Return the source of each window, or -1 if the window is not frequent."""
        position = np.searchsorted(self._hashes, hashes)
        return np.where(self._hashes[position] == hashes, self._sources[position], -1)


def _hash_windows(batches: Batches, *, window: int) -> Iterator[tuple]:
    for batch in batches:
        base_ids = batch["region"].to_numpy() << _POSITION_BITS
        for chunk in chunk_texts(batch["text"]):
            windows = _Windows(batch["text"][chunk].to_pylist(), window)
            yield windows.hashes(), base_ids[chunk][windows.text] + windows.start


def _partition_by_hash(
    batches: Batches, window: int, common: Broadcast
) -> Iterator[tuple]:
    """Key windows by hash to co-locate duplicates, or by region if frequent to avoid skew."""
    for hashes, window_ids in _hash_windows(batches, window=window):
        shuffle_keys = np.where(
            common.value.sources(hashes) < 0, hashes, window_ids >> _POSITION_BITS
        )
        yield shuffle_keys, np.column_stack([hashes, window_ids])


def _assign_window_sources(batches: Batches, common: Broadcast) -> Iterator[tuple]:
    """Link each window to its source and key the links by region.

    Frequent windows use the broadcast source. Others use the lowest window id with the same hash.
    """
    for records in unpack_records(batches, fields=2):
        hashes, window_ids = records.take(np.argsort(records[0]), axis=1)
        is_new = change_mask(hashes)
        min_ids = np.minimum.reduceat(window_ids, np.flatnonzero(is_new))[
            np.cumsum(is_new) - 1
        ]
        broadcast_ids = common.value.sources(hashes)
        links = np.column_stack(
            [window_ids, np.where(broadcast_ids < 0, min_ids, broadcast_ids)]
        )
        links = links[window_ids != links[:, 1]]
        yield links[:, 0] >> _POSITION_BITS, links


def _merge_into_runs(batches: Batches) -> Iterator[tuple]:
    for records in unpack_records(batches, fields=2):
        window_ids, source_ids = records.take(np.argsort(records[0]), axis=1)
        run_starts = np.flatnonzero(
            change_mask(
                window_ids - np.arange(len(window_ids)), window_ids - source_ids
            )
        )
        start = source_ids[run_starts] & REGION_WINDOWS
        stop = start + np.diff(run_starts, append=len(window_ids))
        yield window_ids[run_starts] >> _POSITION_BITS, source_ids[
            run_starts
        ] >> _POSITION_BITS, start, stop


def extract_passages(
    regions: DataFrame, runs: DataFrame, window: int, scratch_dir: str
) -> DataFrame:
    """Return each recurring passage's unique ``passage`` id, ``source`` region and ``text``."""
    boundaries = stack(lit(2), "start", lit(1), "stop", lit(-1)).alias(
        "position", "change"
    )
    split_points = (
        runs.select(col("source").alias("region"), boundaries)
        .groupBy("region", "position")
        .agg(F.sum("change").alias("change"))
        .groupBy("region")
        .agg(
            flatten(sort_array(collect_list(array("position", "change")))).alias("cuts")
        )
    )
    sources = regions.select("region", "text").join(split_points, "region")
    schema = "passage long, source long, text binary"
    return checkpoint_step(
        map_batches(sources, partial(_extract_source_passages, window=window), schema),
        scratch_dir,
    )


def _extract_source_passages(batches: Batches, *, window: int) -> Iterator[Iterator]:
    for rows in (
        batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"])
    ):
        passages = []
        for region_id, text, splits in zip(*rows.to_pydict().values(), strict=True):
            words, active_runs = text.split(), 0
            for start, delta, stop in zip(
                splits[::2], splits[1::2], splits[2::2], strict=False
            ):
                active_runs += delta
                if active_runs:
                    passage = _join_and_pad(words[start : stop + window - 1])
                    passages.append(
                        (region_id << _POSITION_BITS | start, region_id, passage)
                    )
        yield zip(*passages, strict=True)
